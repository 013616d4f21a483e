"""Edge lists: parse text lines of ``src dst [more fields]`` into edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.text import split_whitespace


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line on Unicode white space; keep lines with two or more fields.

    ``src`` is the first field and ``dst`` the second; further fields are ignored.
    There is no comment syntax, so ``# a b`` gives the edge (``#``, ``a``).
    Other columns of ``lines`` (such as a line number) pass through.
    """
    keep = [c for c in lines.columns if c != line_col]
    fields = split_whitespace(line_col)
    return (lines.select(*keep, fields.alias("_f"))
            .filter(F.size("_f") >= 2)
            .select(*keep, F.col("_f")[0].alias("src"), F.col("_f")[1].alias("dst")))


def read_edge_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text edge file (one edge per line) into ``(src, dst)``."""
    return parse_edge_lines(spark.read.text(path).withColumnRenamed("value", "line"))

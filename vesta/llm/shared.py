"""Helpers shared by the corpus operators: table access, written intermediate tables, broadcasts."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.session import scratch_path
from vesta.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table (``documents``, ``labels``, ``pages``, ...) of a folder."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a reader of that table.

    Cuts the lineage in a way that outlives lost executors, and gives the reader
    plain files, so later joins shuffle both sides and can split hot keys.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RoundTable:
    """A working table that an iterative job replaces as a whole in every round.

    Its versions are files in the shared work folder, so a round outlives lost
    executors. A version is dropped with its files once the next one is complete.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.database, self.version = spark, f"{name}_{uuid.uuid4().hex[:12]}", 0
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{scratch_path(spark, name)}'")

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the next version, drop the one before, and return a reader of the new one."""
        writer = df.write.format("parquet")
        (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(f"{self.database}.v{self.version + 1}")
        self.version += 1
        if self.version > 1:
            self.spark.sql(f"DROP TABLE {self.database}.v{self.version - 1}")
        return self.spark.table(f"{self.database}.v{self.version}")


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model may learn from: crc32 of the id as text, mod 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, most: int, seed: int = 7) -> DataFrame:
    """A sample of about ``most`` rows at most, at any table size.

    Rows are picked by a hash of ``key`` and so repeatably; rows without a key are drawn at random.
    """
    rows = df.count()
    if rows <= most:
        return df
    share = most / rows
    by_key = F.xxhash64(F.lit(seed), F.col(key)) < int(share * 2 ** 64) - 2 ** 63
    # The hash has a filter of its own: Spark applies it before joins in ``df``, so that these shuffle the sample alone.
    return df.where(F.col(key).isNull() | by_key).where(F.col(key).isNotNull() | (F.rand(seed) < share))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps; it does so once the driver's garbage is collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()

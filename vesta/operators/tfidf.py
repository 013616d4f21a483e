"""Term weighting: term counts, smoothed IDF, and unit-length TF-IDF vectors.

A document-term matrix is kept as a long table ``(id, term, weight)``. The IDF
is ``ln((1 + n) / (1 + df)) + 1`` with ``n`` counting every document, even one
with no terms. Vectors weight raw counts by ``idf ** power`` and are scaled to
unit Euclidean length after unknown terms are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.functions.text import terms


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, term, tf)`` for every distinct term of each row's text."""
    return (df.select(F.col(id_col), F.explode(terms(text_col)).alias("term"))
              .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_idf(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """``(term, df, idf)`` from term counts and the number of documents."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                  .withColumn("idf", F.log((F.lit(1) + n) / (F.lit(1) + F.col("df"))) + F.lit(1.0)))


def weigh(counts: DataFrame, idf: DataFrame, id_col: str, power: int = 1) -> DataFrame:
    """``(id, term, weight)``: ``tf * idf**power`` scaled to unit length per id.

    Terms missing from ``idf`` are dropped before the norm is taken.
    """
    factor = F.col("idf") if power == 1 else F.pow(F.col("idf"), F.lit(float(power)))
    raw = (counts.join(idf.select("term", "idf"), "term")
                 .select(id_col, "term", (F.col("tf") * factor).alias("_w")))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_w") / norm).alias("weight"))


def vectorize(df: DataFrame, id_col: str, text_col: str, idf: DataFrame, power: int = 1) -> DataFrame:
    """Term counts and weighting in one step."""
    return weigh(term_counts(df, id_col, text_col), idf, id_col, power)

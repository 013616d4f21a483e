"""Repeatable train/holdout split by seeded hash rank."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the hash used as a histogram bucket: 16**4 = 65,536 buckets at most,
# so the cut-off search runs on a table of bounded size whatever the input size.
BUCKET_HEX_DIGITS = 4


def holdout_split(df: DataFrame, id_col: str = "faq_id", seed: int = 42,
                  test_share: str = "0.2", side_col: str = "side") -> DataFrame:
    """Mark each row ``'test'`` or ``'train'``.

    Rows are ranked by the lower-case hex MD5 of ``'<seed>:<id>'`` (ties by id);
    the first ``ceil(n * test_share)`` rows are the holdout side. The exact cut-off
    is found without a global sort: a histogram of hash prefixes locates the one
    bucket that straddles it, and only that bucket's rows are ranked.
    The result does not depend on row order or partitioning.
    """
    keyed = df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))) \
              .withColumn("_b", F.substring("_h", 1, BUCKET_HEX_DIGITS))
    hist = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    share = F.lit(Decimal(test_share))
    hist = (hist.withColumn("_cum", F.sum("_cnt").over(ordered))
                .withColumn("_n", F.sum("_cnt").over(everything))
                .withColumn("_n_test", F.ceil(F.col("_n").cast("decimal(38,0)") * share).cast("long"))
                .withColumn("_before", F.col("_cum") - F.col("_cnt"))
                .withColumn("_partial", (F.col("_before") < F.col("_n_test")) & (F.col("_cum") > F.col("_n_test"))))
    joined = keyed.join(F.broadcast(hist), "_b")
    whole = (joined.filter(~F.col("_partial"))
             .withColumn(side_col, F.when(F.col("_cum") <= F.col("_n_test"), "test").otherwise("train")))
    in_bucket = Window.partitionBy("_b").orderBy("_h", id_col)
    part = (joined.filter(F.col("_partial"))
            .withColumn("_r", F.row_number().over(in_bucket))
            .withColumn(side_col, F.when(F.col("_r") <= F.col("_n_test") - F.col("_before"), "test")
                        .otherwise("train"))
            .drop("_r"))
    drop = ["_h", "_b", "_cnt", "_cum", "_n", "_n_test", "_before", "_partial"]
    return whole.unionByName(part).drop(*drop)

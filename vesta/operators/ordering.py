"""Global running totals without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Here the rows are range-partitioned instead; each range sums its own
rows, and the per-range totals (one row per partition, so their size is bounded
by the partition count) give every range its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order_cols: list[str], value: Column, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over all rows up to and including this one.

    Rows are ordered by ``order_cols``, which must order them totally. The range
    partitioning is checkpointed once, since its sampled bounds must be the same
    for the per-range sums and the per-range totals.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_v", value)
              .repartitionByRange(n, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.sum("_v").alias("_t"))
               .select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off")))
    return (ranged.withColumn(out_col, F.sum("_v").over(upto))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col(out_col) + F.col("_off"))
            .drop("_v", "_pid", "_off"))


def dense_rank_global(df: DataFrame, order_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ascending ``order_col`` (its values must be distinct)."""
    return running_total(df, [order_col], F.lit(1).cast("long"), out_col, partitions)

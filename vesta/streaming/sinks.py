"""Keyed output tables for micro-batches: idempotent per batch, latest revision wins.

Each micro-batch writes its rows into its own folder with ``overwrite``, so a batch
replayed after a failure rewrites the same folder and leaves the output unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own revision folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything is written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class KeyedTable:
    """A table with one current row per key, kept as a base and the batches since.

    Writing a batch costs as much as the batch: it becomes a folder of its own and
    nothing else is read. Readers take, per key, the row with the highest ``order``
    (the batch number, unless rows carry an order of their own). After every
    ``compact_after`` batches the current rows are written as a new base, so that
    readers never meet more than that many batches, however long the history is.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str = "batch_id", compact_after: int = 50):
        self.spark, self.path, self.keys, self.order, self.compact_after = spark, path, keys, order, compact_after

    def _parts(self) -> tuple[DataFrame | None, int, DataFrame]:
        """The newest base, the last batch in it, and the batches since."""
        batches = self.spark.read.parquet(f"{self.path}/batches")
        bases = read_if_written(self.spark, f"{self.path}/bases")
        if bases is None:
            return None, -2, batches
        last = bases.agg(F.max("up_to")).first()[0]
        return bases.where(F.col("up_to") == last).drop("up_to"), last, batches.where(F.col("batch_id") > last)

    def _current(self) -> DataFrame:
        base, _, batches = self._parts()
        rows = batches if base is None else base.unionByName(batches)
        # An aggregate keeps one row per key in each task before anything is shuffled.
        latest = F.max_by(F.struct(*[c for c in rows.columns if c not in self.keys]), F.struct(self.order, "batch_id"))
        return rows.groupBy(*self.keys).agg(latest.alias("_row")).select(*self.keys, "_row.*")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one batch; -1 is the number for rows there from the start."""
        write_batch(rows, f"{self.path}/batches", batch_id)
        due = batch_id >= 0 and (batch_id + 1) % self.compact_after == 0
        if due and self._parts()[1] < batch_id:  # not if a repeated batch has its base already
            self._current().write.mode("overwrite").parquet(f"{self.path}/bases/up_to={batch_id}")

    def writer(self, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that upserts the transformed rows of each batch."""
        return lambda batch, batch_id: self.write(transform(batch), batch_id)

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._current().drop("batch_id")


def run_available(writer) -> None:
    """Process everything available now, then stop (resumes from the checkpoint next time)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

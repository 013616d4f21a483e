"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A new
batch is reduced to one row per digest, anti-joined with the index bucket by
bucket, and what is new is appended; texts themselves are never shuffled. Each
entry names the batch that brought it, so that a batch can be repeated after a
failure with the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.llm.shared import written

BUCKET_ROWS = 5_000_000


def buckets_for(n_rows: int) -> int:
    """A bucket count for an index that is to hold about ``n_rows`` texts."""
    return 16 + n_rows // BUCKET_ROWS


class DigestIndex:
    """Digests of every text kept so far, stored as a bucketed table at ``path``.

    Opening an existing path continues the index there: its table definition is
    declared anew in the session's catalog, the files stay. ``buckets`` must be
    the same each time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, n_rows BIGINT, batch STRING) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add entries whose digests the index lacks, one file for each bucket."""
        entries.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                batch_id: str | None = None) -> DataFrame:
    """Decide for every row of a batch whether its text stays, and add the new texts to ``index``.

    Texts are equal when identical; a null text counts as empty. Of equal texts in
    the batch the row with the largest id stays, unless an earlier batch already
    brought that text: then none does, and ``keep_id`` names the earlier row. Rows
    that repeat both id and text share one verdict; a row without an id stays only
    if no row with an id has its text. An empty batch gives an empty result.

    A batch that is repeated, after a failure at whatever point, gets the verdicts of
    its first run. It is known by ``batch_id``, or else by its ids and texts.

    Returns doc_id, keep_id, group_size (rows that had the text when it was first
    indexed), kept, and text_sha256.
    """
    digests = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"))
    batch = written(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n_rows")),
                    "batch-digests")
    if batch_id is None:
        marks = F.xxhash64("digest", "keep_id", "n_rows").cast("decimal(20,0)")
        batch_id = "-".join(map(str, batch.agg(F.count("*"), F.sum(marks), F.bit_xor(F.xxhash64("n_rows", "digest", "keep_id"))).first()))
    known = written(index.entries().join(batch.hint("merge"), "digest", "left_semi"), "known-digests")
    fresh = written(batch.join(known.hint("merge"), "digest", "left_anti").withColumn("batch", F.lit(batch_id)), "fresh-digests")
    index.append(fresh)
    verdicts = fresh.unionByName(known).withColumn("fresh", F.col("batch") == batch_id)
    # Neither side has a layout by digest here, so that Spark can split a digest that many rows share.
    return (digests.join(verdicts, "digest")
            .select("doc_id", "keep_id", F.col("n_rows").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("fresh")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))

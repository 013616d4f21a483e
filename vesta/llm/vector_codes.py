"""Vector compression: short codes from one trained codebook for each part of the vectors.

Codebooks are trained by rounds of nearest entries and means over all parts. The
parts live with the owner of their entry: rows are laid out by (position, entry,
salt), the salt spreading an entry that very many parts share over several owners.
Owners take means over the members that reside with them, and after each round only
parts whose entry changed migrate; all others stay in the files where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.shared import RoundTable, written
from vesta.llm.vectors import as_text, is_finite, matrix, scaled, squared_distances, sums_by_group

OWNER_ROWS = 500_000  # parts of one entry beyond this number get a further owner


def with_nearest_entry(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Move every part to its position's nearest entry (ties: the lower one); ``moved`` tells if that is another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before, salt, vectors = batch.columns
            nearest = np.empty(len(position), np.int32)
            for p in np.unique(position):
                here = position.to_numpy() == p
                nearest[here] = squared_distances(matrix(vectors.filter(pa.array(here))), codebooks[p]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([position, pa.array(nearest), salt, vectors, pa.array(nearest != before.to_numpy())],
                                             names=["position", "entry", "salt", "vector", "moved"])

    return (members.select("position", "entry", "salt", "vector")
            .mapInArrow(run, "position int, entry int, salt int, vector array<int>, moved boolean"))


def train_codebooks(vectors: DataFrame, start: np.ndarray, rounds: int, owner_rows: int) -> np.ndarray:
    """Refine codebooks (position, entry, component) over all ``vector`` rows, whose length they cover."""
    n_parts, n_entries, size = start.shape
    owners = 1 + vectors.count() // owner_rows
    cut = F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), lambda p: F.slice("vector", p * size + 1, F.lit(size)))
    parts = vectors.select(F.posexplode(cut).alias("position", "vector"), F.lit(-1).alias("entry"),
                           F.pmod(F.monotonically_increasing_id(), F.lit(owners)).cast("int").alias("salt"))
    codebooks, table = start.copy(), RoundTable(vectors.sparkSession, "codebook_members")
    residents = table.replace(with_nearest_entry(parts, codebooks).withColumn("moved", F.lit(False))
                              .repartition("position", "entry", "salt"), "moved")
    for number in range(rounds):
        members = residents.where("not moved").unionByName(residents.where("moved").repartition("position", "entry", "salt"))
        counts, sums = sums_by_group(members.select((F.col("position") * n_entries + F.col("entry")).alias("group"),
                                                    F.lit(1).alias("sign"), "vector"), n_parts * n_entries, size)
        used = counts > 0
        codebooks.reshape(-1, size)[used] = sums[used] // counts[used, None]
        if number < rounds - 1:
            residents = table.replace(with_nearest_entry(members, codebooks), "moved")
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add to id, label and vector rows the ``code`` of their nearest entries and its ``error``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(matrix(batch.column(2)), len(codebooks), axis=1)
            distances = [squared_distances(part, entries) for part, entries in zip(parts, codebooks)]
            codes = np.column_stack([d.argmin(axis=1) for d in distances])
            error = sum(d.min(axis=1) for d in distances)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(["".join(f"{e:02x}" for e in code) for code in codes]),
                                              pa.array(error)], names=["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, "vec_id long, label string, code string, error long")


def compress_vectors(df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     owner_rows: int = OWNER_ROWS) -> DataFrame:
    """Code every vector by the nearest entry of each of its parts, from codebooks trained on all vectors.

    Null vectors and those with null or non-finite components are dropped. Vectors
    shorter than the longest, or than a multiple of ``parts``, count as filled up with
    zeros. The codebooks start as the parts of the vectors with the smallest ids (at
    most 256; repeated rows count separately, rows without an id come last); with fewer
    vectors than ``entries`` they are smaller. An empty table gives an empty result.

    Returns vec_id, code (two hex digits for each part), error (squared distance to
    the coded vector, scaled), label_error (its sum over all rows with an equal label,
    nulls together) and codebooks_sha256.
    """
    whole = written(df.where(is_finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
        scaled(F.col(vector_col), scale).alias("vector")), "whole-vectors")
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    size = -(-max(longest, 1) // parts)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(size * parts) - F.size("vector")))
    whole = whole.withColumn("vector", F.when(F.size("vector") == size * parts, F.col("vector")).otherwise(filled))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], np.int64).reshape(-1, parts, size).transpose(1, 0, 2)
    codebooks = train_codebooks(whole, start, rounds, owner_rows) if first else start
    coded = written(encode_vectors(whole, codebooks), "coded-vectors")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(as_text(codebooks).encode()).hexdigest()).alias("codebooks_sha256")))

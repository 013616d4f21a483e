"""Embedding vectors as integers: scaling, exact distances and sums by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 2 ** 24  # scaled components beyond this are taken as it, so that sums of squares stay exact


def is_finite(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def scaled(vector: Column, scale: int) -> Column:
    """Every component as floor(scale * component), an integer between -LIMIT and LIMIT."""
    return F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LIMIT)), F.lit(LIMIT)).cast("int"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) and centres (columns)."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * int(largest) ** 2 * vectors.shape[1] < 2 ** 53:  # floats hold all numbers met on the way exactly
        vectors, centres = vectors.astype(float), centres.astype(float)
    squares = (vectors ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
    return (squares - 2 * (vectors @ centres.T)).astype(np.int64)


def sums_by_group(members: DataFrame, n_groups: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Signed counts and componentwise sums of integer vectors by group.

    ``members`` holds ``group`` (0 to ``n_groups`` - 1), ``sign`` (1 or -1) and
    ``vector``. Tasks add up their own rows, so that only one row of each group
    leaves a task, however many members the group has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_groups, size + 1), np.int64)  # the count stands behind the components
        for batch in batches:
            if batch.num_rows:
                group, sign = (batch.column(i).to_numpy().astype(np.int64) for i in range(2))
                np.add.at(total, group, np.column_stack([matrix(batch.column(2)), np.ones_like(group)]) * sign[:, None])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["group", "sums"])

    rows = (members.select("group", "sign", "vector").mapInArrow(run, "group long, sums array<long>")
            .select("group", F.posexplode("sums").alias("position", "part"))
            .groupBy("group", "position").agg(F.sum("part").alias("total")).collect())
    total = np.zeros((n_groups, size + 1), np.int64)
    for row in rows:
        total[row["group"], row["position"]] = row["total"]
    return total[:, size], total[:, :size]


def as_text(numbers: np.ndarray) -> str:
    return ",".join(str(int(n)) for n in numbers.ravel())

"""Centroid clustering that skips most distance calculations but gives exact results.

A vector keeps its distances to the nearest and the second nearest centroid, and the
round they are from. All earlier centroids are kept too, so that these distances can be
loosened by how far each centroid has moved in all since then, which is less than
the sum of its single moves. Only where the loosened distances no longer prove which
centroid is nearest are all distances calculated anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.shared import RoundTable
from vesta.llm.vectors import as_text, is_finite, matrix, scaled, squared_distances, sums_by_group

STATE = "vec_id long, vector array<int>, cluster int, previous int, seen int, near double, far double"
MARGIN = 1e-9  # relative; far above the rounding errors of the bounds


def bounds_hold(history: np.ndarray, cluster: np.ndarray, seen: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Which vectors provably still have their centroid as the only nearest one.

    ``history`` holds the centroids of each round (round, centroid, component), the current ones last.
    """
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2).astype(float))  # by round and centroid
    others = np.stack([np.delete(moved, c, axis=1).max(axis=1, initial=0) for c in range(moved.shape[1])], axis=1)
    return (near + moved[seen, cluster]) * (1 + MARGIN) < (far - others[seen, cluster]) * (1 - MARGIN)


def assign(states: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector's nearest current centroid (ties: the smaller number); ``previous`` is the one before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column(1))
            previous, _, seen, near, far = (column.to_numpy().copy() for column in batch.columns[2:])
            cluster = previous.copy()
            open_ = seen < 0
            open_[~open_] = ~bounds_hold(history, cluster[~open_], seen[~open_], near[~open_], far[~open_])
            distances = squared_distances(vectors[open_], history[-1])
            cluster[open_] = distances.argmin(axis=1)
            nearest = np.sort(np.column_stack([distances, np.full(len(distances), np.iinfo(np.int64).max)]), axis=1)
            near[open_], far[open_], seen[open_] = np.sqrt(nearest[:, 0]), np.sqrt(nearest[:, 1]), len(history) - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, (cluster, previous, seen, near, far))],
                                             names=batch.schema.names)

    return states.mapInArrow(run, STATE)


def with_distance(states: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and the exact squared distance to its centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gap = matrix(batch.column(2)) - centroids[batch.column(1).to_numpy()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((gap ** 2).sum(axis=1))],
                                                 names=["vec_id", "cluster", "distance"])

    return states.select("vec_id", "cluster", "vector").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(df: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of means.

    Only vectors with exactly ``size`` components, none null or non-finite, take part.
    The first centroids are the vectors whose seeded id hashes are smallest; repeated
    rows count separately, rows without an id come last. With fewer vectors than
    ``clusters`` there are fewer centroids; an empty table gives an empty result.

    Returns vec_id, cluster, distance (squared, of scaled components), cluster_inertia
    and inertia (distances summed over the cluster and over all), and centroid_sha256.
    """
    spark, table = df.sparkSession, RoundTable(df.sparkSession, "cluster_states")
    states = table.replace(df.where(F.size(vector_col) == size).where(is_finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), scaled(F.col(vector_col), scale).alias("vector"), F.lit(-1).alias("cluster"),
        F.lit(-1).alias("previous"), F.lit(-1).alias("seen"), F.lit(0.0).alias("near"), F.lit(0.0).alias("far")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = states.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    history = np.array([[row["vector"] for row in first]], np.int64).reshape(1, -1, size)
    n = len(first)
    counts, sums = np.zeros(n, np.int64), np.zeros((n, size), np.int64)
    for _ in range(rounds if n else 0):
        states = table.replace(assign(states, history))
        # Only vectors that changed their cluster change the sums: they join one and leave another.
        changed = states.where("cluster != previous")
        both = changed.select(F.col("cluster").alias("group"), F.lit(1).alias("sign"), "vector").unionByName(
            changed.where("previous >= 0").select(F.col("previous").alias("group"), F.lit(-1).alias("sign"), "vector"))
        counts, sums = (a + b for a, b in zip((counts, sums), sums_by_group(both, n, size)))
        centroids = history[-1].copy()
        centroids[counts > 0] = sums[counts > 0] // counts[counts > 0, None]
        history = np.concatenate([history, centroids[None]])
    found = table.replace(with_distance(assign(states, history), history[-1]))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    hashes = spark.createDataFrame([(i, hashlib.sha256(as_text(c).encode()).hexdigest()) for i, c in enumerate(history[-1])],
                                   "cluster int, centroid_sha256 string")
    # One row for each centroid, at most ``clusters``.
    described = F.broadcast(inertia.join(F.broadcast(hashes), "cluster").withColumn(
        "inertia", found.agg(F.sum("distance")).scalar()))
    return found.join(described, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

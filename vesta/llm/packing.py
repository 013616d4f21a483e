"""Packing of tokenised documents into fixed-length sequences by column generation.

Documents are cut into full sequences and a remainder. Remainders are counted by
length: short ones exactly, long ones in steps of a few tokens. A linear program over
patterns (how many remainders of each length share a sequence) is solved by column
generation: a knapsack over the current prices finds the next useful pattern. Patterns
are then handed to the documents by their rank within each length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.shared import written
from vesta.llm.tokens import make_encoding

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, part long, "
          "rank_in_part long")


def is_short(length: int, capacity: int) -> bool:
    return 8 * length <= capacity


def room_for(length: int, capacity: int, step: int) -> int:
    return length if is_short(length, capacity) else -(-length // step) * step


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int, step: int,
                  with_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    ``size`` is the room that a piece gets: its length, in long pieces rounded up to
    whole steps. ``rank_in_part`` numbers the pieces of one size within the task ``part``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    names = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
             "doc_tokens": pa.int64(), "size": pa.int32(), "part": pa.int64(), "rank_in_part": pa.int64()}
    schema = pa.schema([*names.items(), *[("ids", pa.binary())] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, seen = make_encoding(vocabulary.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    size = room_for(len(piece) // 4, capacity, step)
                    row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), size, part, seen[size])
                    rows.append(row + (piece,) * with_ids)
                    seen[size] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(run, PIECES + ", ids binary" * with_ids)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``capacity``: an unbounded knapsack.

    Each size is added to all rooms at once: rooms that are equal modulo the size form
    a column, and taking the size k times moves k rows down in it.
    """
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i in np.flatnonzero(prices > 1e-12):
        size = sizes[i]
        rows = -(-(capacity + 1) // size)
        paid = np.arange(rows)[:, None] * prices[i]
        table = np.append(value, np.full(rows * size - capacity - 1, -np.inf)).reshape(rows, size)
        better = (np.maximum.accumulate(table - paid, axis=0) + paid).ravel()[:capacity + 1]
        last[better > value + 1e-12] = i
        value = np.maximum(value, better)
    pattern, room = np.zeros(len(sizes)), capacity
    while last[room] >= 0:
        pattern[last[room]] += 1
        room -= sizes[last[room]]
    return float(prices @ pattern), pattern


def greedy_patterns(amounts: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern (column) for each size, which together use up all pieces: the start of column generation.

    Fills sequences largest first, repeats each pattern until a size runs out, and leaves that size out after.
    """
    left, open_sizes, columns = amounts.copy(), np.ones(len(sizes), bool), []
    while open_sizes.any():
        room, pattern = capacity, np.zeros(len(sizes))
        for i in np.flatnonzero(open_sizes)[::-1]:
            pattern[i], room = room // sizes[i], room % sizes[i]
        times = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        left -= times.min() * pattern
        open_sizes[times.argmin()] = False
        columns.append(pattern)
    return np.array(columns).T


def plan_patterns(counts: dict[int, int], capacity: int, excess: float = 0.002, max_columns: int = 300) -> list[tuple[int, dict[int, int]]]:
    """Patterns that cover ``counts`` (pieces by size) exactly, as (number of sequences, pieces by size).

    Solves the linear program by column generation, until it needs at most ``excess``
    more sequences than the best solution or has tried ``max_columns`` new patterns, and
    rounds it down. What is left over, less than one sequence for each pattern, is packed
    largest first.
    """
    sizes = np.array(sorted(counts))
    if not len(sizes):
        return []
    amounts = np.array([counts[s] for s in sizes], float)
    patterns = greedy_patterns(amounts, sizes, capacity)
    inverse = np.linalg.inv(patterns)
    uses = np.maximum(inverse @ amounts, 0)
    for _ in range(max_columns):
        worth, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + excess:  # no solution needs fewer sequences than this one's number / worth
            break
        change = (inverse * column).sum(axis=1)
        limits = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        uses -= limits[out] * change
        uses[out] = limits[out]
        patterns[:, out] = column
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    whole = np.floor(np.maximum(uses, 0) + 1e-6).astype(int)
    left = amounts.astype(int) - (patterns.astype(int) * whole).sum(axis=1)
    for i in np.flatnonzero(left < 0):  # only if rounding errors gave one sequence too many
        while left[i] < 0:
            k = int(np.flatnonzero((patterns[i] > 0) & (whole > 0))[0])
            whole[k] -= 1
            left += patterns[:, k].astype(int)
    plan = [(int(n), {int(s): int(c) for s, c in zip(sizes, patterns[:, k]) if c}) for k, n in enumerate(whole) if n]
    while left.any():
        room, pattern = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            if n := int(min(left[i], room // sizes[i])):
                pattern[int(sizes[i])] = n
                room -= n * sizes[i]
                left[i] -= n
        plan.append((1, pattern))
    return plan


def pack(docs: DataFrame, ranks: dict[bytes, int], end_id: int, length: int = 2048, step: int = 16,
         with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row for each piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (its place there, without gaps), and with ``with_ids``
    the ids themselves in that form. A null or empty text is the end id alone.
    Rows that repeat a document are packed as often as they occur.
    """
    spark, capacity = docs.sparkSession, length // step * step
    pieces = written(cut_documents(docs, ranks, end_id, capacity, step, with_ids, id_col, text_col), "token-pieces")
    by_part = pieces.groupBy("part", "size").count()
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("part", "size", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("count").alias("n")).collect()}

    slots, used, first_sequence = [], Counter(), 0
    for repeats, pattern in plan_patterns(counts, capacity):
        place = 0
        for size, n in pattern.items():
            slots.append((size, used[size], used[size] + n * repeats, first_sequence, n, place))
            used[size] += n * repeats
            place += n
        first_sequence += repeats
    # At most one row for each size of each pattern, however many documents there are.
    slots = F.broadcast(spark.createDataFrame(
        slots, "slot_size int, low long, high long, first_sequence long, n long, first_place long"))
    rank = F.col("before") + F.col("rank_in_part")
    placed = (pieces.join(starts, ["part", "size"])
              .join(slots, (F.col("size") == F.col("slot_size")) & (rank >= F.col("low")) & (rank < F.col("high")))
              .withColumn("sequence_id", F.expr("first_sequence + (before + rank_in_part - low) div n"))
              .withColumn("place", F.expr("first_place + (before + rank_in_part - low) % n")))
    in_order = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(in_order), F.lit(0)).alias("offset"), *["ids"] * with_ids)

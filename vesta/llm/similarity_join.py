"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Hashing deals the universe of shingles into segments, more of them than two
linked sets can differ in. By the pigeonhole principle linked sets then agree on
a whole segment, so only sets that share one are compared:

* Sets are banded by size; a set is indexed in its own band and in the next one
  if a linked set may lie there. A band has its own number of segments.
* In bands where linked sets differ in one shingle at most, there is one segment,
  indexed with its one-deletion neighbourhood. In all others that costs more
  entries than whole segments do.
* A segment that very many sets share is left out where a set has enough others.
  Sets made up mostly of such segments are indexed by their rarest shingles.

Each set is first compared with the leader of most of its index entries. Sets that
share an entry but are not yet in one component are then compared with the entry's
leader and, if they stay in other components than the leader, with the rest; the join that
pairs these compares outlines of their sets and returns only pairs that may be linked.
Every link is verified on the whole sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.components import connected_components
from vesta.llm.shared import free_shuffles, written

WORDS = 5  # to a shingle
OUTLINE = 16  # 64-bit numbers in the outline of a set
# Sets are linked from 80 % on: they then differ in a ninth of their joint size at most.
GOLDEN, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def size_bands(largest: int = 2 ** 40) -> list[int]:
    """Smallest set size of each band; a band's sets link with those of the next at most."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(-(-starts[-1] * 5 // 4))
        starts[-1] = max(starts[-1], starts[-2] + 1)
    return starts


BANDS = size_bands()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * SPREAD
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text; of all its words if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(len(words), WORDS)
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mix(shingles * GOLDEN + numbers[i:i + len(shingles)])
    return np.unique(shingles)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number of a set; equal sets have the same."""
    return int(np.frombuffer(xxhash.xxh3_64_digest(shingles.tobytes()), np.int64)[0])


def index_entries(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each band of a set: its index entries, and how many of them can be spared.

    The lowest bit of an entry tells whether its band is even. A negative number to
    spare means that too many segments are empty for the entries to be relied on.
    """
    own = bisect_right(BANDS, len(shingles)) - 1
    for band in (own, own + 1)[:1 + (len(shingles) * 5 // 4 >= BANDS[own + 1])]:
        differences = 2 * (BANDS[band + 1] - 1) // 9
        mixed = mix(shingles)
        if differences <= 1:
            total = mixed.sum(dtype=np.uint64)
            entries, spare = np.append(total - mixed, total) if differences else np.array([total]), 0
        else:
            segments = differences + 2 + differences // 10  # some stay empty, so there are a few more than needed
            place = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
            sums = np.zeros(segments, np.uint64)
            np.add.at(sums, place, mixed)
            filled = np.flatnonzero(np.bincount(place, minlength=segments))
            entries, spare = sums[filled] + filled.astype(np.uint64) * GOLDEN, len(filled) - differences - 1
        entries = mix(entries * GOLDEN + np.uint64(band)) >> np.uint64(1) << np.uint64(1) | np.uint64(band % 2)
        yield entries.view(np.int64), spare


def describe_sets(docs: DataFrame) -> DataFrame:
    """One row for each document: the number, size and sketch of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([set_number(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.binary())],
                names=["doc_id", "node", "n_shingles", "sketch"])

    return docs.mapInArrow(run, "doc_id long, node long, n_shingles long, sketch binary")


def list_entries(docs: DataFrame) -> DataFrame:
    """Index entries of every distinct set, with how many the set can spare; a task lists copies once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, done = WordHashes(), set()
        for batch in batches:
            entries, nodes, spares = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int16)]
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), hashes)
                node = set_number(shingles)
                if len(shingles) and node not in done:
                    done.add(node)
                    for found, spare in index_entries(shingles):
                        entries.append(found)
                        nodes.append(np.full(len(found), node))
                        spares.append(np.full(len(found), min(spare, 1000), np.int16))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (entries, nodes, spares)],
                                             names=["entry", "node", "spare"])

    return docs.mapInArrow(run, "entry long, node long, spare short")


def shared_entries(entries: DataFrame, many: int) -> DataFrame:
    """Entries that at least two sets share, and whether more than ``many`` do; also all of sets with too few entries.

    Reads each partition in order of entry and holds at most ``many`` rows of an
    entry besides the current batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: np.ndarray, hot: np.ndarray | bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, part), pa.array(np.broadcast_to(hot, part.shape[1]))],
                                              names=["entry", "node", "spare", "hot"])

        waiting, hot_entry = np.zeros((3, 0), np.int64), None
        for batch in batches:
            new = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            if hot_entry is not None:  # the rest of an entry already known to be shared by many
                more = int(np.searchsorted(new[0], hot_entry, side="right"))
                yield rows(new[:, :more], True)
                new = new[:, more:]
            if not new.shape[1]:
                continue
            table, hot_entry = np.concatenate([waiting, new], axis=1), None
            table = table[:, np.append(True, (table[:2, 1:] != table[:2, :-1]).any(axis=0))]
            starts = np.flatnonzero(np.append(True, table[0, 1:] != table[0, :-1]))
            sizes = np.diff(np.append(starts, table.shape[1]))
            last = starts[-1]
            if sizes[-1] > many:
                hot_entry, last = table[0, -1], table.shape[1]
            waiting, size = table[:, last:], np.repeat(sizes, sizes)[:last]
            keep = (size > 1) | (table[2, :last] < 0)
            yield rows(table[:, :last][:, keep], size[keep] > many)
        if waiting.shape[1] > 1 or (waiting[2] < 0).any():
            yield rows(waiting, False)

    return entries.repartition("entry").sortWithinPartitions("entry", "node").mapInArrow(
        run, "entry long, node long, spare long, hot boolean")


def sketch(shingles: np.ndarray) -> bytes:
    """Parities of the number of shingles in as many hash slots as the set has shingles, up to a power of two."""
    slots = max(64 * OUTLINE, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_linked(n_a: int, sketch_a: bytes, n_b: int, sketch_b: bytes) -> bool:
    """False only if the sets surely differ in more than a ninth of their joint size."""
    a, b = sorted((np.frombuffer(sketch_a, np.uint8), np.frombuffer(sketch_b, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return 9 * int(np.bitwise_count(a ^ b).sum()) <= n_a + n_b and 5 * min(n_a, n_b) >= 4 * max(n_a, n_b)


def outlines(nodes: DataFrame) -> DataFrame:
    """The size and the outline of each node's set: its sketch, folded to a fixed length for use in join conditions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [np.bitwise_xor.reduce(np.frombuffer(s.as_py(), np.int64).reshape(-1, OUTLINE), axis=0) for s in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(folded, pa.list_(pa.int64()))],
                                             names=["node", "n", "outline"])

    return nodes.select("node", "n_shingles", "sketch").mapInArrow(run, "node long, n long, outline array<long>")


def outlines_allow() -> Column:
    """Whether the sets a and b of a joined row may be linked; what ``may_be_linked`` finds, on outlines."""
    differences = sum((F.bit_count(F.col("outline_a")[i].bitwiseXOR(F.col("outline_b")[i])) for i in range(OUTLINE)), F.lit(0))
    return F.expr("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)") & (9 * differences <= F.col("n_a") + F.col("n_b"))


def linked(shingles_a: bytes, shingles_b: bytes) -> bool:
    """Whether two sets share at least 80 % of their union."""
    both = np.frombuffer(shingles_a + shingles_b, np.uint64).copy()
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 80 * (len(both) - common)


def write_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of each wanted node once, made from the text of its document ``doc_id``.

    Rows that repeat the id add nothing, whether with the same text or another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch.column(1)]
            own = pa.array([set_number(s) == node for s, node in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"]).filter(own)

    sets = written(docs.join(wanted, "doc_id").select("node", "text").mapInArrow(run, "node long, shingles binary"), "shingle-sets")
    if not sets.groupBy("node").count().where("count > 1").isEmpty():
        sets = written(sets.dropDuplicates(["node"]), "single-shingle-sets")
    free_shuffles(docs.sparkSession)
    return sets


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are linked; only the sets of pairs that sketches let pass are made."""
    def keep(test: Callable[..., bool], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [test(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    def joined(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{c}_{side}" for side in ("a", "b") for c in columns])

    likely = written(joined(pairs, nodes, "n_shingles", "sketch").mapInArrow(
        lambda batches: keep(may_be_linked, batches), "a long, b long"), "likely-pairs")
    wanted = likely.select("a").union(likely.select("b")).distinct().toDF("node").join(nodes.select("node", "doc_id"), "node")
    return written(joined(likely, write_sets(docs, wanted), "shingles").mapInArrow(
        lambda batches: keep(linked, batches), "a long, b long"), "linked-pairs")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Index sets by their rarest shingles: linked sets share one of the rarest fifth and one more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(shingles.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), node)),
                                                  pa.array(np.full(len(found), len(found)))], names=["entry", "node", "n"])

    listed = written(sets.mapInArrow(run, "entry long, node long, n long"),
                     "crowded-shingles")
    uses = written(listed.groupBy("entry").agg(F.count("*").alias("uses")).where("uses > 1"), "shingle-uses")
    order = Window.partitionBy("node").orderBy("uses", "entry")
    return (listed.join(uses, "entry", "left").fillna(1, ["uses"]).withColumn("rank", F.row_number().over(order))
            .where("rank <= n - (4 * n + 4) div 5 + 1 AND uses > 1").select("entry", "node"))


def with_leaders(groups: DataFrame) -> DataFrame:
    """Add to each set of an index entry the entry's leader, its smallest set."""
    return groups.join(written(groups.groupBy("entry").agg(F.min("node").alias("leader")), "group-leaders"), "entry")


def closest_leaders(shared: DataFrame) -> DataFrame:
    """One pair (a, b) for each set b: with the leader a of most of its entries, crowded ones included."""
    votes = with_leaders(shared.select("entry", "node")).groupBy("node", "leader").agg(F.count("*").alias("votes"))
    return (votes.where("node != leader").groupBy(F.col("node").alias("b")).agg(F.max_by("leader", F.struct("votes", "leader")).alias("a"))
            .select("a", "b"))


def with_components(led: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component that each set is known to be in and, as ``main``, that of its leader."""
    of_leader = labels.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    return (led.join(labels, "node", "left").join(of_leader, "leader", "left")
            .withColumn("component", F.coalesce("component", "node")).withColumn("main", F.coalesce("main", "leader")))


def pairs_apart(labelled: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) that share an entry, lie in different components, one of them not the leader's, and may be linked."""
    def side(sets: DataFrame, name: str) -> DataFrame:
        return sets.join(outlined, "node").select(
            "entry", "main", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "n", "outline")])

    outlined = written(outlines(nodes), "set-outlines")
    outside = labelled.where("component != main")
    rest = labelled.where("node != leader").join(outside.select("entry").distinct(), "entry", "left_semi")
    once = F.expr("component_a != component_b AND (component_b = main OR node_a < node_b)")
    return (written(side(outside, "a").drop("main"), "sets-outside").join(written(side(rest, "b"), "sets-beside"), "entry")
            .where(once & outlines_allow())
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def join_similar(docs: DataFrame, many: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    A document's set holds the distinct five-word shingles of its lower-cased whole
    text; two documents are linked when their sets share 80 % of their union or
    more. Returns doc_id, n_shingles and component_id, the smallest doc_id reachable.
    Null texts and texts without words have no shingles and are linked with nothing.
    Repeated rows come out as often as they go in. ``many`` is the number of sets
    from which on an index entry counts as crowded; it changes the work, not the result.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    described = written(describe_sets(docs), "described-sets")
    nodes = written(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "distinct-sets")
    shared = written(shared_entries(list_entries(docs), many), "shared-entries")
    free_shuffles(docs.sparkSession)
    crowded = (shared.where("hot OR spare < 0").groupBy("node", F.pmod("entry", F.lit(2)))
               .agg(F.count("*").alias("lost"), F.min("spare").alias("spare")).where("lost > spare").select("node").distinct())
    crowded_sets = write_sets(docs, crowded.join(nodes.select("node", "doc_id"), "node"))
    groups = written(shared.where("NOT hot").select("entry", "node").union(rare_shingles(crowded_sets)), "index-groups")

    known = connected_components(verified(closest_leaders(shared), nodes, docs))
    led = with_leaders(groups)
    links = verified(with_components(led, known).where("component != main")
                     .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), nodes, docs)
    labels = connected_components(known.toDF("a", "b").union(links))
    labelled = written(with_components(led, labels), "labelled-groups")
    apart = written(pairs_apart(labelled, nodes), "pairs-apart")
    labels = connected_components(labels.toDF("a", "b").union(verified(apart, nodes, docs)))

    members = written(nodes.select("node", "doc_id").join(labels, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "labelled-sets")
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = written(members.join(written(smallest, "component-ids"), "component").select("node", "component_id"), "set-components")
    return (described.where("n_shingles > 0").join(found, "node").select("doc_id", "n_shingles", "component_id")
            .union(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))

"""Graph reports and personalized PageRank over an edge table ``(src, dst)``.

Edges are directed and unweighted; repeated edges and self-loops count in the
out-degree and in the sums. Rank that reaches a node without out-edges is lost,
so totals can fall below 1.

PageRank iterates as a driver loop over blocks of nodes:

* nodes are dealt into blocks, and the ranks of a block under all sources are one
  matrix in one row; a link costs no row of its own, and its page names stay out of
  the iterations;
* the links of a block are packed once into parts of about ``salt_edges``, so that no
  task gets all links of a hub, and persisted where they are: each iteration
  shuffles ranks, never links; partitions lost with an executor are rebuilt from a
  checkpoint;
* every part adds up what its links bring to each target, so that one value per
  source and target is shuffled, and each block adds up its parts;
* each iteration's ranks are checkpointed to the session's checkpoint folder, which
  cuts the lineage and lets a lost executor resume from the last iteration; the
  convergence figures are then read from the materialised ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ITERATIONS = 100
CONVERGENCE_LAG = 2
# Distinct links in one part of a block's links, about.
SALT_EDGES = 2_000_000
# Sources ranked together in one loop; more are processed in further batches.
SOURCE_BATCH = 64
# Ranks (nodes times sources) and nodes in one block at most, about.
BLOCK_RANKS, BLOCK_NODES = 4_000_000, 500_000
LEAST_RANK = 5e-324


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct endpoints, as ``node``."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def node_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree, distinct out-links, in-degree and self-loops of every node."""
    out = edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.countDistinct("dst").alias("distinct_out"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"))
    inn = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = out.join(inn, "node", "full_outer")
    return j.select("node", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ["out_degree", "distinct_out", "in_degree", "self_loops"]])


def graph_counts(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """One row: nodes, edge rows, distinct edges and self-loop rows."""
    return spark.range(1).select(
        graph_nodes(edges).select(F.count(F.lit(1))).scalar().alias("n_nodes"),
        edges.select(F.count(F.lit(1))).scalar().alias("n_edges"),
        edges.select("src", "dst").distinct().select(F.count(F.lit(1))).scalar().alias("n_distinct_edges"),
        edges.select(F.count(F.when(F.col("src") == F.col("dst"), 1))).scalar().alias("n_self_loops"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Each source node's out-links, repeats kept, sorted by code point."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list("dst")).alias("out_links"), F.count(F.lit(1)).alias("out_degree"))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that appear only as a target, with their in-degree."""
    inn = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return inn.join(edges.select(F.col("src").alias("node")).distinct(), "node", "left_anti")


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """``(src, dst, p)``: repeated edges merged, ``p`` = edge count / out-degree of ``src``."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    totals = pairs.groupBy("src").agg(F.sum("c").alias("outdeg"))
    return pairs.join(totals, "src").select("src", "dst", (F.col("c") / F.col("outdeg")).alias("p"))


def seed_ranks(nodes: DataFrame, source: str) -> DataFrame:
    """``(node, rank)``: 1 at the source, 0 at every other node."""
    return nodes.select("node", F.when(F.col("node") == source, 1.0).otherwise(0.0).alias("rank"))


def contributions(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """``(node, contribution)``: each node's rank spread over its out-links, summed per target.

    Only nodes reached by a positive share appear. The join is on the source
    page; a hub's many out-links are split across tasks by AQE's skew handling.
    """
    return (ranks.filter(F.col("rank") != 0)
            .join(transitions, F.col("node") == F.col("src"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("contribution")))


def damped_step(contribs: DataFrame, nodes: DataFrame, source: str, damping: float = DAMPING) -> DataFrame:
    """``(node, rank)`` for every node: damped contributions plus the restart mass at the source."""
    restart = F.when(F.col("node") == source, 1.0 - damping).otherwise(0.0)
    return (nodes.join(contribs, "node", "left")
            .select("node", (F.lit(damping) * F.coalesce("contribution", F.lit(0.0)) + restart).alias("rank")))


def rank_delta(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the largest absolute difference between two ``(node, rank)`` vectors (missing = 0)."""
    j = a.select("node", F.col("rank").alias("_a")).join(b.select("node", F.col("rank").alias("_b")), "node",
                                                           "full_outer")
    diff = F.abs(F.coalesce("_a", F.lit(0.0)) - F.coalesce("_b", F.lit(0.0)))
    return j.agg(F.coalesce(F.max(diff), F.lit(0.0)).alias("max_change"))


@dataclass
class Transitions:
    table: DataFrame      # src (a block), salt, links, repeats, shares, targets (persisted, partitioned on src, salt)
    salts: DataFrame      # node (a block), n_salt: the parts of its links, for every block with links
    blocks: DataFrame     # block, names: its nodes, each at its place in the block's matrix


def build_transitions(edges: DataFrame, salt_edges: int = SALT_EDGES, partitions: int | None = None,
                      block_nodes: int = BLOCK_NODES) -> Transitions:
    """Merged transition probabilities between blocks of nodes, packed and materialised once."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = graph_nodes(edges).checkpoint()
    n_blocks = -(-nodes.count() // block_nodes) or 1
    # Structs, since lists leave out nulls.
    blocks = (nodes.groupBy(F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("node")).alias("names")).checkpoint())
    places = blocks.select("block", F.posexplode("names").alias("place", "_n")).select("block", "place", "_n.node")
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    sources = (edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg")).join(places, "node")
               .select(F.col("node").alias("src"), "outdeg", F.col("block").alias("src_block"), F.col("place").alias("src_place")))
    targets = places.select(F.col("node").alias("dst"), (F.shiftleft(F.col("block").cast("long"), 32) + F.col("place")).alias("target"))
    # A link without a target counts as followed but brings nothing: it leads back with a share of 0.
    back = F.shiftleft(F.col("src_block").cast("long"), 32) + F.col("src_place")
    share = F.when(F.col("target").isNull(), 0.0).otherwise(F.col("c") / F.col("outdeg"))
    links = (pairs.join(sources, "src").join(targets, "dst", "left")
             .select("src_block", "src_place", F.coalesce("target", back).alias("target"), "c", share.alias("share")).checkpoint())
    salts = (links.groupBy(F.col("src_block").alias("node"))
             .agg(F.ceil(F.count(F.lit(1)) / F.lit(salt_edges)).cast("int").alias("n_salt")).checkpoint())
    table = (links.join(F.broadcast(salts), F.col("src_block") == F.col("node"))  # one row for each block
             .withColumn("salt", F.pmod(F.xxhash64("target"), F.col("n_salt")).cast("int"))
             .groupBy("src_block", "salt").applyInArrow(pack_links, "src int, salt int, links binary, repeats binary, shares binary, targets binary")
             .checkpoint().repartition(n_part, "src", "salt").persist())
    table.count()  # only a filled cache tells the planner how it is partitioned
    return Transitions(table=table, salts=salts, blocks=blocks)


def pack_links(links: pa.Table) -> pa.Table:
    """One row for a part of a block's links: places of source and target, repeats and share of each, and all targets in order."""
    targets, place = np.unique(links["target"].to_numpy(), return_inverse=True)
    ends = np.stack([links["src_place"].to_numpy(), place]).astype("int32")
    return pa.table({"src": links["src_block"][:1], "salt": links["salt"][:1], "links": [ends.tobytes()],
                     "repeats": [links["c"].to_numpy().tobytes()], "shares": [links["share"].to_numpy().tobytes()], "targets": [targets.tobytes()]})


@dataclass
class PageRankResult:
    ranks: DataFrame   # source, node, rank, iterations, converged: every source and graph node
    trace: DataFrame   # source, iteration, change_1, change_2, total_rank, l1_change
    reached: DataFrame  # source, node, rank: only where the rank is above 0
    stops: DataFrame   # source, iterations, converged, total_rank, n_reached (nodes), edge_steps (links followed, in all iterations)


def personalized_pagerank(edges: DataFrame, sources: list[str], damping: float = DAMPING,
                          tolerance: float | None = TOLERANCE, max_iterations: int = MAX_ITERATIONS,
                          lag: int = CONVERGENCE_LAG, l1_bound: float | None = None,
                          salt_edges: int = SALT_EDGES, source_batch: int = SOURCE_BATCH,
                          transitions: Transitions | None = None) -> PageRankResult:
    """Personalized PageRank from each source, each stopping on its own.

    ``r0`` is 1 at the source. From iteration ``lag`` on, a source stops at the
    first iteration whose largest change against ``lag`` iterations back is
    below ``tolerance`` (converged), else at ``max_iterations``. With
    ``tolerance=None`` exactly ``max_iterations`` are run. With ``l1_bound`` set,
    a source stops instead once ``d / (1 - d)`` times the L1 change of the last
    step, which bounds the distance to the fixed point, is below it.
    A source outside the graph has rank 0 everywhere and stops at ``lag``.
    """
    spark = edges.sparkSession
    distinct_sources = list(dict.fromkeys(sources))
    together = max(1, min(source_batch, len(distinct_sources)))
    trans = transitions or build_transitions(edges, salt_edges, block_nodes=min(BLOCK_NODES, max(1, BLOCK_RANKS // together)))
    results, traces, info = [], [], []
    for start in range(0, len(distinct_sources), source_batch):
        batch = distinct_sources[start:start + source_batch]
        ranks, trace, stop = _iterate(spark, trans, batch, damping, tolerance, max_iterations, lag, l1_bound)
        results.extend(ranks)
        traces.extend(trace)
        info.extend(stop)
    if transitions is None:
        trans.table.unpersist()
    info_df = spark.createDataFrame(
        info, "source string, iterations int, converged boolean, total_rank double, n_reached long, edge_steps long")
    trace_df = spark.createDataFrame(
        traces, "source string, iteration int, change_1 double, change_2 double, total_rank double, "
                "l1_change double")
    if results:
        dense = results[0]
        for r in results[1:]:
            dense = dense.unionByName(r)
    else:
        dense = spark.createDataFrame([], "source string, node string, rank double")
    full = dense.join(F.broadcast(info_df.select("source", "iterations", "converged")), "source").select("source", "node", "rank", "iterations", "converged")
    return PageRankResult(ranks=full, trace=trace_df, reached=dense.where("rank != 0"), stops=info_df)


def spread_ranks(state: DataFrame, trans: Transitions) -> DataFrame:
    """Join the ranks of each block with every part of its links; only the ranks are shuffled."""
    return (state.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)))
            .join(trans.table, (F.col("node") == F.col("src")) & (F.col("_salt") == F.col("salt"))))


def _matrix(ranks: pa.Scalar, n_rows: int) -> np.ndarray:
    return np.frombuffer(ranks.as_buffer(), "float64").reshape(n_rows, -1)


def _brought(batches: Iterator[pa.RecordBatch], n_sources: int, active: list[int]) -> Iterator[pa.RecordBatch]:
    """What the links of each part bring to their targets: a row for each block that gets anything."""
    for batch in batches:
        for ranks, links, repeats, shares, targets in zip(*(batch[c] for c in ("r", "links", "repeats", "shares", "targets"))):
            ranks, shares = _matrix(ranks, n_sources), np.frombuffer(shares.as_buffer(), "float64")
            repeats = np.frombuffer(repeats.as_buffer(), "int64")
            source, place = np.frombuffer(links.as_buffer(), "int32").reshape(2, -1)
            targets = np.frombuffer(targets.as_buffer(), "int64")
            sums, followed = np.empty((len(active), len(targets))), []
            for i, s in enumerate(active):
                at_source = ranks[s][source]
                # However small its share, a node that is reached keeps a rank above 0.
                sums[i] = np.bincount(place, np.maximum(at_source * shares, np.minimum(at_source, LEAST_RANK)), len(targets))
                followed.append(int(repeats[at_source > 0].sum()))
            some = sums.any(axis=0)
            sums, targets = sums[:, some], targets[some]
            blocks, starts = np.unique(targets >> 32, return_index=True)
            for block, start, end in zip(blocks, starts, [*starts[1:], len(targets)]):
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], "int32"), "places": [(targets[start:end] & 0xFFFFFFFF).astype("int32").tobytes()],
                    "r": [sums[:, start:end].tobytes()], "r1": pa.array([None], "binary"),
                    "followed": pa.array([followed if start == 0 else None], pa.list_(pa.int64()))})  # counted once


def _next_ranks(rows: pa.Table, n_sources: int, active: list[int], seeds: list[tuple[int, int] | None], d: float) -> pa.Table:
    """The ranks of a block after one more step, those before it, and how far they are apart for each source."""
    own = rows["places"].is_null().to_numpy().argmax()
    before, before_that = (_matrix(rows[c][own], n_sources)[active] for c in ("r", "r1"))
    ranks, block = np.zeros(before.shape), rows["block"][0].as_py()
    for places, brought in zip(rows["places"], rows["r"]):
        if places.is_valid:
            ranks[:, np.frombuffer(places.as_buffer(), "int32")] += _matrix(brought, len(active))
    ranks *= d
    for s, seed in enumerate(seeds):
        if seed and seed[0] == block:
            ranks[s, seed[1]] += 1.0 - d
    followed = np.array([f for f in rows["followed"].to_pylist() if f], "int64").reshape(-1, len(active)).sum(axis=0)
    change = np.abs(ranks - before)
    stats = {"ch1": change.max(axis=1), "ch2": np.abs(ranks - before_that).max(axis=1), "total": ranks.sum(axis=1), "l1": change.sum(axis=1),
             "reached": np.count_nonzero(ranks, axis=1), "followed": followed}
    return pa.table({"block": rows["block"][:1], "r": [ranks.tobytes()], "r1": [before.tobytes()]} | {c: [v] for c, v in stats.items()})


def _named(batches: Iterator[pa.RecordBatch], n_sources: int, stopped: dict[int, str]) -> Iterator[pa.RecordBatch]:
    """The ranks of some sources, a row for each node."""
    for batch in batches:
        for names, ranks in zip(batch["names"], batch["r"]):
            nodes, ranks = names.values.field("node"), _matrix(ranks, n_sources)
            for s, source in stopped.items():
                yield pa.RecordBatch.from_pydict({"source": pa.repeat(source, len(nodes)), "node": nodes, "rank": ranks[s]})


def _iterate(spark, trans: Transitions, sources: list[str], d: float, tol, cap: int, lag: int, l1_bound):
    """Run the batch of sources until each stops; return their ranks, trace and stop rows.

    The state holds, per block, the current ranks ``r`` and those one iteration
    back ``r1``, with a matrix row for each source that hadn't stopped before.
    """
    found = (trans.blocks.select("block", F.posexplode("names").alias("place", "_n"))
             .where(F.col("_n.node").isin(sources)).select("_n.node", "block", "place").collect())  # one row for each source at most
    seeds = {r["node"]: (r["block"], r["place"]) for r in found}

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, size in zip(batch["block"].to_pylist(), batch["size"].to_pylist()):
                ranks = np.zeros((len(sources), size))
                nothing = ranks.tobytes()
                for s, source in enumerate(sources):
                    if source in seeds and seeds[source][0] == block:
                        ranks[s, seeds[source][1]] = 1.0
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], "int32"), "r": [ranks.tobytes()], "r1": [nothing]})

    step = trans.blocks.select("block", F.size("names").alias("size")).mapInArrow(first, "block int, r binary, r1 binary").checkpoint()
    rows, active = list(sources), list(sources)  # those with a matrix row, and those that go on
    done_ranks, trace_rows, stop_rows, edge_steps = [], [], [], dict.fromkeys(sources, 0)
    for i in range(1, cap + 1):
        n, kept, places = len(rows), [rows.index(s) for s in active], [seeds.get(s) for s in active]
        state = step.select(F.col("block").alias("node"), "r").join(F.broadcast(trans.salts), "node")
        brought = spread_ranks(state, trans).select("r", "links", "repeats", "shares", "targets").mapInArrow(
            lambda batches: _brought(batches, n, kept), "block int, places binary, r binary, r1 binary, followed array<long>")
        own = step.select("block", F.lit(None).cast("binary").alias("places"), "r", "r1",
                          F.lit(None).cast("array<long>").alias("followed"))
        step = own.unionByName(brought).groupBy("block").applyInArrow(
            lambda table: _next_ranks(table, n, kept, places, d),
            "block int, r binary, r1 binary, ch1 array<double>, ch2 array<double>, total array<double>, l1 array<double>, "
            "reached array<long>, followed array<long>").checkpoint()
        rows = list(active)
        # A few figures for each block and source.
        stats = step.drop("block", "r", "r1").collect()
        figures = {c: np.array([r[c] for r in stats]).reshape(-1, len(rows)) for c in ("ch1", "ch2", "total", "l1", "reached", "followed")}
        stopped = {}
        for k, s in enumerate(rows):
            ch1, ch2 = (float(figures[c][:, k].max(initial=0.0)) for c in ("ch1", "ch2"))
            total, l1 = (float(figures[c][:, k].sum()) for c in ("total", "l1"))
            edge_steps[s] += int(figures["followed"][:, k].sum())
            change_lag = ch1 if lag == 1 else ch2
            trace_rows.append((s, i, ch1, ch2 if i >= 2 else None, total, l1))
            if l1_bound is not None:
                conv = d / (1 - d) * l1 < l1_bound
            else:
                conv = tol is not None and i >= lag and change_lag < tol
            if conv or i == cap:
                stopped[k] = s
                stop_rows.append((s, i, bool(conv), total, int(figures["reached"][:, k].sum()), edge_steps[s]))
        if stopped:
            done_ranks.append(step.select("block", "r").join(trans.blocks, "block").select("names", "r").mapInArrow(
                lambda batches: _named(batches, len(rows), stopped), "source string, node string, rank double"))
            active = [s for s in active if s not in stopped.values()]
        if not active:
            break
    return done_ranks, trace_rows, stop_rows

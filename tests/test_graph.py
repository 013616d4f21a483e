import numpy as np
import pytest
from pyspark.sql import functions as F

from vesta.operators import graph as g
from vesta.sources.edges import parse_edge_lines


def _edges():
    """Made-up link graph: a hub, repeated edges, self-loops, dangling pages and a 2-cycle."""
    e = [("home", f"p{i}") for i in range(12)] + [("home", "p1"), ("home", "p1")]
    e += [(f"p{i}", f"p{(i * 5 + 3) % 12}") for i in range(10)]
    e += [("p2", "p2"), ("p3", "home"), ("p4", "dead"), ("x", "y"), ("y", "x"), ("p5", "x"), ("bài-viết-1", "home")]
    return e


def _brute(edges, source, d=0.85, tol=1e-6, cap=100):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    out = {}
    for u, _ in edges:
        out[u] = out.get(u, 0) + 1
    for u, v in edges:
        m[idx[v], idx[u]] += 1.0 / out[u]
    e = np.zeros(len(nodes))
    if source in idx:
        e[idx[source]] = 1.0
    hist = [e.copy()]
    for i in range(1, cap + 1):
        r = d * m @ hist[-1] + (1 - d) * e
        hist.append(r)
        if i >= 2 and np.max(np.abs(r - hist[-3])) < tol:
            return dict(zip(nodes, r)), i, True
        if source not in idx and i >= 2:
            return dict(zip(nodes, r)), i, True
    return dict(zip(nodes, hist[-1])), cap, False


@pytest.mark.parametrize("salt_edges", [50_000, 3])
def test_pagerank_matches_power_iteration(spark, salt_edges):
    edges = _edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    sources = ["home", "x", "Home", "p4"]
    res = g.personalized_pagerank(df, sources, salt_edges=salt_edges)
    got = {}
    for r in res.ranks.collect():
        got.setdefault(r.source, {})[r.node] = (r.rank, r.iterations, r.converged)
    for s in sources:
        exp, it, conv = _brute(edges, s)
        assert set(got[s]) == set(exp)
        for node, v in exp.items():
            assert abs(got[s][node][0] - v) < 1e-12
            assert got[s][node][1:] == (it, conv)


def test_iterations_leave_the_links_in_place(spark):
    """With links too large to broadcast, an iteration's join shuffles the ranks alone."""
    trans = g.build_transitions(spark.createDataFrame(_edges(), "src string, dst string"))
    state = trans.salts.select(F.lit("home").alias("source"), "node", "n_salt", F.lit(1.0).alias("r"), F.lit(0.0).alias("r1"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = g.spread_ranks(state, trans)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        trans.table.unpersist()
    assert "SortMergeJoin" in plan and plan.count("ENSURE_REQUIREMENTS") == 1


def test_links_are_packed_by_block(spark):
    """Neither links nor pages cost rows of their own in an iteration."""
    trans = g.build_transitions(spark.createDataFrame(_edges(), "src string, dst string"))
    assert trans.table.count() == 1
    trans.table.unpersist()


def test_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(g, "BLOCK_NODES", 4)
    edges = _edges()
    res = g.personalized_pagerank(spark.createDataFrame(edges, "src string, dst string"), ["home", "x"], salt_edges=3)
    got = {(r.source, r.node): r.rank for r in res.ranks.collect()}
    expected = {(s, node): rank for s in ("home", "x") for node, rank in _brute(edges, s)[0].items()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_fixed_iterations(spark):
    edges = _edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    res = g.personalized_pagerank(df, ["home"], tolerance=None, max_iterations=10)
    exp, _, _ = _brute(edges, "home", tol=-1, cap=10)
    for r in res.ranks.collect():
        assert abs(r.rank - exp[r.node]) < 1e-12 and r.iterations == 10 and not r.converged


def test_degrees_and_dangling(spark):
    edges = _edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    deg = {r.node: (r.out_degree, r.distinct_out, r.in_degree, r.self_loops) for r in g.node_degrees(df).collect()}
    assert deg["home"] == (14, 12, 2, 0)
    assert deg["p2"][3] == 1
    assert {r.node for r in g.dangling_nodes(df).collect()} == {"dead", "p6", "p7", "p8", "p10", "p11"} - {
        u for u, _ in edges}


def test_edge_lines_split_on_unicode_space(spark):
    # Made-up edge-file lines, including comment-like and odd white space.
    lines = [(1, "a b"), (2, "a\tb\t3.5"), (3, "  c　d  "), (4, "# x y"), (5, "single"), (6, ""),
             (7, "e   f\r")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = sorted((r.line_no, r.src, r.dst) for r in parse_edge_lines(df).collect())
    assert got == [(1, "a", "b"), (2, "a", "b"), (3, "c", "d"), (4, "#", "x"), (7, "e", "f")]


def test_single_step_building_blocks(spark):
    edges = _edges()
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = g.graph_nodes(df)
    seed = g.seed_ranks(nodes, "home")
    step = g.damped_step(g.contributions(seed, g.transition_probabilities(df)), nodes, "home")
    one = {r.node: r.rank for r in g.personalized_pagerank(df, ["home"], tolerance=None, max_iterations=1)
           .ranks.collect()}
    got = {r.node: r.rank for r in step.collect()}
    assert got.keys() == one.keys()
    assert all(abs(got[k] - one[k]) < 1e-12 for k in got)
    exp_delta = max(abs(got[k] - (1.0 if k == "home" else 0.0)) for k in got)
    assert abs(g.rank_delta(step, seed).first().max_change - exp_delta) < 1e-12

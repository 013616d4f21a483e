"""Related pages and ranking costs against plain searches over a made-up link graph."""

import random
from collections import Counter

import pytest

from vesta.plans import graph

SCHEMA = "rank_id long, source string, requested_at timestamp"


@pytest.fixture
def site(spark, tmp_path):
    rnd = random.Random(8)
    edges = [(f"p{rnd.randrange(60)}", f"p{int(rnd.paretovariate(1)) % 70}") for _ in range(260)]
    edges += [("p1", f"p{i}") for i in range(40, 60)] + edges[:9] + [("lonely", "lonely"), ("start", "end")]
    requests = [(i, s, None) for i, s in enumerate(["p1", "p2", "p1", "end", "start", "lonely", "gone", "P1"])]
    spark.createDataFrame(edges, "src string, dst string").write.parquet(f"{tmp_path}/graph_edges.parquet")
    spark.createDataFrame(requests, SCHEMA).write.parquet(f"{tmp_path}/rank_requests.parquet")
    return str(tmp_path), edges


def ranking(edges, source):
    """Ranks by plain iteration, with the iteration it stopped at."""
    degree = Counter(a for a, _ in edges)
    nodes = {n for e in edges for n in e}
    history = [{n: float(n == source) for n in nodes}]
    for i in range(1, 101):
        ranks = {n: 0.15 * (n == source) for n in nodes}
        for a, b in edges:
            ranks[b] += 0.85 * history[-1][a] / degree[a]
        history.append(ranks)
        if i >= 2 and max(abs(ranks[n] - history[-3][n]) for n in nodes) < 1e-6:
            break
    return ranks, i


def test_related_pages(spark, site):
    folder, edges = site
    expected = []
    for source in ("p1", "p2", "end", "start", "lonely"):
        linked = {b for a, b in edges if a == source} | {source}
        ranks, _ = ranking(edges, source)
        best = sorted((-round(r, 9), n) for n, r in ranks.items() if round(r, 9) > 0 and n not in linked)[:10]
        expected += [(source, i + 1, n) for i, (_, n) in enumerate(best)]
    got = graph.related_pages(spark, folder).collect()
    assert sorted((r.source, r.position, r.node) for r in got) == sorted(expected) and len(got) > 10


def test_costs_of_sources(spark, site):
    folder, edges = site
    got = {r.source: r for r in graph.ppr_source_batches(spark, folder).collect()}
    assert set(got) == {"p1", "p2", "end", "start", "lonely", "gone", "P1"} and got["p1"].n_requests == 2
    nodes = {n for e in edges for n in e}
    for source, row in got.items():
        ranks, stop = ranking(edges, source)
        reached, steps = {source} & nodes, 0
        for _ in range(stop):
            steps += sum(a in reached for a, _ in edges)
            reached = reached | {b for a, b in edges if a in reached}
        assert (row.iterations, row.n_reached, row.edge_steps) == (stop, len(reached), steps), source
        assert abs(row.total_rank - sum(ranks.values())) < 1e-9 and row.converged


def test_mass_and_top_pages(spark, site):
    folder, edges = site
    spark.createDataFrame([("p1",), ("gone",), ("p1",)], "source string").write.parquet(f"{folder}/ppr_sources.parquet")
    ranks, stop = ranking(edges, "p1")
    mass = {r.source: (round(r.total_rank, 9), r.iterations, r.converged) for r in graph.rank_mass(spark, folder).collect()}
    assert mass == {"p1": (round(sum(ranks.values()), 9), stop, True), "gone": (0.0, 2, True)}
    top = {s: [n for _, n in sorted(pairs)][:5] for s, pairs in {
        "p1": [((-round(r, 9), n), n) for n, r in ranks.items()], "gone": [(n, n) for n in ranks]}.items()}
    got = graph.top_ranked(spark, folder).collect()
    assert {s: [r.node for r in sorted(got, key=lambda r: r.position) if r.source == s] for s in top} == top

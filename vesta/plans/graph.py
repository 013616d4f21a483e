"""Graph jobs over a folder of tables: link reports and personalized PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesta.operators import graph as g
from vesta.session import scratch_path
from vesta.sources.edges import parse_edge_lines
from vesta.sources.sinks import rank_line, read_lines, write_rank_tsv, write_table
from vesta.sources.tables import read_table

FRONT_PAGE = "home"
QA_HUB = "hoi-dap"
# Absolute error allowed for the approximate ranking.
APPROX_TOLERANCE = 0.001


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_edges").select("src", "dst")


def requested_sources(spark: SparkSession, folder: str) -> list[str]:
    """Distinct requested sources as exact strings, in sorted order.

    The request table is a short list of pages to personalise on; it is read
    to the driver because each source is one independent ranking.
    """
    rows = read_table(spark, folder, "ppr_sources").select("source").distinct().orderBy("source").collect()
    return [r["source"] for r in rows]


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of pages, links, distinct links and self-loops."""
    return g.graph_counts(spark, _edges(spark, folder))


def graph_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's out-links with repeats kept, and its out-degree."""
    return g.adjacency(_edges(spark, folder))


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree, distinct out-links, in-degree and self-loops of every page."""
    return g.node_degrees(_edges(spark, folder))


def dangling_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with no out-links, where rank is lost, with their in-degree."""
    return g.dangling_nodes(_edges(spark, folder))


def _front_page(spark: SparkSession, folder: str, **kw) -> g.PageRankResult:
    return g.personalized_pagerank(_edges(spark, folder), [FRONT_PAGE], **kw)


def personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Front-page ranks to the tolerance or the cap, with the stopping iteration."""
    return _front_page(spark, folder).ranks


def ppr_fixed_iterations(spark: SparkSession, folder: str) -> DataFrame:
    """Front-page ranks after exactly ten iterations."""
    return _front_page(spark, folder, tolerance=None, max_iterations=10).ranks.select("node", "rank")


def ppr_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per-iteration largest changes and total rank of the front-page ranking."""
    return _front_page(spark, folder).trace.select("iteration", "change_1", "change_2", "total_rank")


def approx_personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Front-page ranks to a certified error bound instead of a change tolerance.

    Iteration stops once ``d / (1 - d)`` times the L1 change of the last step is
    below half the allowed error; that bounds every node's distance to the
    fixed point, which the iterated ranks also approach.
    """
    res = _front_page(spark, folder, l1_bound=APPROX_TOLERANCE / 2)
    return res.ranks.select("node", F.col("rank").alias("rank_estimate"))


def ppr_multi_source(spark: SparkSession, folder: str) -> DataFrame:
    """An independent ranking for every requested source."""
    return g.personalized_pagerank(_edges(spark, folder), requested_sources(spark, folder)).ranks


def rank_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank per source, with its stopping iteration."""
    r = ppr_multi_source(spark, folder)
    return r.groupBy("source").agg(F.sum("rank").alias("total_rank"), F.first("iterations").alias("iterations"),
                                   F.first("converged").alias("converged"))


def top_nodes(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The k highest ranks per source (rounded to 9 places, ties by node), numbered from 1."""
    w = Window.partitionBy("source").orderBy(F.desc(F.round("rank", 9)), F.asc("node"))
    return (ranks.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= k))


def top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-ranked pages for each requested source."""
    return top_nodes(ppr_multi_source(spark, folder)).select("source", "position", "node", "rank")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every page under the front page and the Q&A hub, side by side."""
    r = g.personalized_pagerank(_edges(spark, folder), [FRONT_PAGE, QA_HUB]).ranks
    return r.groupBy("node").agg(
        F.coalesce(F.max(F.when(F.col("source") == FRONT_PAGE, F.col("rank"))), F.lit(0.0)).alias("rank_a"),
        F.coalesce(F.max(F.when(F.col("source") == QA_HUB, F.col("rank"))), F.lit(0.0)).alias("rank_b"))


def _page_requests(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Requested pages with their number of requests, and their names; each is one ranking, so they are few."""
    requests = read_table(spark, folder, "rank_requests").groupBy("source").agg(F.count(F.lit(1)).alias("n_requests"))
    return requests, sorted(r["source"] for r in requests.select("source").collect())


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested page, the ten most related pages that it doesn't link to yet.

    Only pages that a ranking reached are looked at, never all pages for every source.
    """
    edges = _edges(spark, folder)
    requests, sources = _page_requests(spark, folder)
    reached = g.personalized_pagerank(edges, sources).reached
    linked = edges.select(F.col("src").alias("source"), F.col("dst").alias("node")).join(F.broadcast(requests), "source", "left_semi")
    unlinked = (reached.where((F.round("rank", 9) > 0) & (F.col("node") != F.col("source")))
                .join(linked, ["source", "node"], "left_anti"))
    return top_nodes(unlinked, 10).select("source", "position", "node", "rank")


def ppr_source_batches(spark: SparkSession, folder: str) -> DataFrame:
    """What the ranking of each requested page costs: iterations, pages reached and links followed.

    The ranks of all pages are written beside it. A link is followed in every iteration
    after the one that reached its page.
    """
    edges = _edges(spark, folder)
    requests, sources = _page_requests(spark, folder)
    ranking = g.personalized_pagerank(edges, sources)
    write_table(ranking.ranks, scratch_path(spark, "page-ranks"))
    return requests.join(F.broadcast(ranking.stops), "source").select(
        "source", "n_requests", "iterations", "converged", "total_rank", "n_reached", "edge_steps")


def _one_step(spark: SparkSession, folder: str):
    edges = _edges(spark, folder)
    nodes = g.graph_nodes(edges)
    seed = g.seed_ranks(nodes, FRONT_PAGE)
    contribs = g.contributions(seed, g.transition_probabilities(edges))
    return nodes, seed, contribs


def ppr_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The starting vector of the front-page ranking: 1 at the front page, 0 elsewhere."""
    return _one_step(spark, folder)[1]


def ppr_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """The front page's starting rank spread over its out-links, summed per target page."""
    return _one_step(spark, folder)[2]


def ppr_step(spark: SparkSession, folder: str) -> DataFrame:
    """The front-page ranks after one iteration, for every page."""
    nodes, _, contribs = _one_step(spark, folder)
    return g.damped_step(contribs, nodes, FRONT_PAGE)


def first_step_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The largest rank change of the first front-page iteration."""
    nodes, seed, contribs = _one_step(spark, folder)
    return g.rank_delta(g.damped_step(contribs, nodes, FRONT_PAGE), seed)


def rank_tsv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Front-page ranks written as ``node<TAB>rank`` text and read back."""
    path = scratch_path(spark, "ranks-tsv")
    write_rank_tsv(personalized_pagerank(spark, folder), path)
    return read_lines(spark, path)


def edge_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The text edge file parsed into (line_no, src, dst)."""
    return parse_edge_lines(read_table(spark, folder, "edge_lines"))


def ppr_ranking_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking script end to end over the text edge file.

    Parses the lines, ranks pages for every requested source, writes one
    node-tab-rank text file per source (a ``source=`` folder each) and reports
    the graph counts, stopping iteration, total rank and the top five nodes.
    """
    edges = parse_edge_lines(read_table(spark, folder, "edge_lines")).select("src", "dst")
    edges = edges.checkpoint(eager=True)
    res = g.personalized_pagerank(edges, requested_sources(spark, folder))
    ranks = res.ranks.checkpoint(eager=True)
    out = scratch_path(spark, "rank-files")
    ranks.select("source", rank_line().alias("line")).write.partitionBy("source").text(out)
    counts = g.graph_counts(spark, edges)
    top = (top_nodes(ranks).groupBy("source")
           .agg(F.sort_array(F.collect_list(F.struct("position", "node"))).alias("_t"))
           .select("source", F.transform("_t", lambda x: x["node"]).alias("top_nodes")))
    per_source = ranks.groupBy("source").agg(F.first("iterations").alias("iterations"),
                                              F.first("converged").alias("converged"),
                                              F.sum("rank").alias("total_rank"))
    return (per_source.join(top, "source", "left")
            .select("source", counts.select("n_nodes").scalar().alias("n_nodes"),
                    counts.select("n_edges").scalar().alias("n_edges"), "iterations", "converged", "total_rank",
                    "top_nodes"))


# The link reports stated in SQL, over the input tables as views named
# after them; the tests compare the Spark jobs with it.
NODE_DEGREES_SQL = """
WITH o AS (SELECT src AS node, count(*) AS out_degree, count(DISTINCT dst) AS distinct_out,
                  count(*) FILTER (WHERE src = dst) AS self_loops FROM graph_edges GROUP BY src),
     i AS (SELECT dst AS node, count(*) AS in_degree FROM graph_edges GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(out_degree, 0) AS out_degree,
       coalesce(distinct_out, 0) AS distinct_out, coalesce(in_degree, 0) AS in_degree,
       coalesce(self_loops, 0) AS self_loops
FROM o FULL OUTER JOIN i ON o.node = i.node
"""

DANGLING_NODES_SQL = """
SELECT dst AS node, count(*) AS in_degree FROM graph_edges
WHERE dst NOT IN (SELECT src FROM graph_edges) GROUP BY dst
"""

GRAPH_NODES_SQL = """
SELECT (SELECT count(*) FROM (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges)) AS n_nodes,
       (SELECT count(*) FROM graph_edges) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM graph_edges)) AS n_distinct_edges,
       (SELECT count(*) FROM graph_edges WHERE src = dst) AS n_self_loops
"""

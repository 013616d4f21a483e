"""Connected components of a large graph, by alternating star operations on written edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (a, b) with the smallest node they reach.

    Every pass links nodes to ever smaller neighbours until each has one edge, to
    the smallest node of its component. Returns node and component for all nodes
    but those smallest ones.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("n")).distinct(),
                    "component-edges")
    while True:
        both_ways = edges.union(edges.select(F.col("n").alias("u"), F.col("u").alias("n")))
        nearest = smallest_neighbours(both_ways)
        if nearest.where("NOT settled").isEmpty():
            return edges.toDF("node", "component")
        larger = written(relinked(both_ways.where("n > u"), nearest), "component-edges")
        nearest = smallest_neighbours(larger)
        edges = written(relinked(larger, nearest).union(nearest.where("u != least").select("u", F.col("least").alias("n"))).distinct(),
                        "component-edges")


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """For each node u the smallest of itself and its neighbours n, and whether it is ``settled``.

    A node is settled if it has one neighbour, a smaller one, or only larger ones.
    Once all nodes are, every component is a star around its smallest node.
    """
    smaller = F.count_if(F.col("n") < F.col("u"))
    return written(edges.groupBy("u").agg(F.min("n").alias("least"), ((smaller == 0) | (F.count("*") == 1)).alias("settled"))
                   .select("u", F.least("u", "least").alias("least"), "settled"), "smallest-neighbours")


def relinked(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """Link the neighbours n of each node u to the smallest of u and its neighbours.

    ``nearest`` is a written table: the join then shuffles both sides, and Spark can
    split a node with very many neighbours.
    """
    return edges.join(nearest, "u").where("n != least").select(F.col("n").alias("u"), F.col("least").alias("n"))

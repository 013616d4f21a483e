"""Placement of documents in shards by a hierarchical weighted hash tree, with DataFrame functions only.

A key descends from regions to racks to shards. At each level every child draws a
hash of the key and its own name, scaled by its weight, and the lowest draw wins.
A child's draw depends on nothing but the key and the child, so a changed weight
moves keys only between the changed subtree and the others; inside unchanged subtrees
all keys stay.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.shared import written

LEAF = "struct<name:string, weight:double, shard:int>"
RACK = f"struct<name:string, weight:double, children:array<{LEAF}>>"
TREE = f"array<struct<name:string, weight:double, children:array<{RACK}>>>"


def node(name: str, children: list[dict]) -> dict:
    """A region or a rack; it weighs as much as its children."""
    return {"name": name, "weight": float(sum(c["weight"] for c in children)), "children": children}


def shard_tree(shards: int, planned: int, racks: int = 2, rack_size: int = 5) -> list[dict]:
    """Regions, racks and equally heavy shards.

    The first ``planned`` shards fill regions of ``racks`` racks of ``rack_size``
    shards. Each one beyond stands in a region of its own, so that it takes keys
    from all others and no key moves elsewhere.
    """
    leaves = [{"name": f"shard {i}", "weight": 1.0, "shard": i} for i in range(shards)]
    first, added = leaves[:planned], leaves[planned:]
    filled = [node(f"rack {i}", first[i:i + rack_size]) for i in range(0, len(first), rack_size)]
    regions = [node(f"region {i}", filled[i:i + racks]) for i in range(0, len(filled), racks)]
    return regions + [node(f"region of {leaf['name']}", [node(f"rack of {leaf['name']}", [leaf])]) for leaf in added]


def winner(key: Column, children: Column) -> Column:
    """The child with the lowest draw: -ln(hash) / weight, the hash being a number between 0 and 1."""
    def draw(child: Column) -> Column:
        hashed = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(2.0 ** 53)
        return F.struct((-F.log(hashed) / child["weight"]).alias("draw"), child["name"].alias("name"), child.alias("child"))

    return F.array_min(F.transform(F.filter(children, lambda c: c["weight"] > 0), draw))["child"]


def shard_of(key: Column, tree: list[dict]) -> Column:
    """The shard that a key falls to; null keys all fall to one."""
    regions = F.from_json(F.lit(json.dumps(tree)), TREE)
    return winner(key, winner(key, winner(key, regions)["children"])["children"])["shard"]


def place_documents(docs: DataFrame, tree: list[dict], grown: list[dict], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard of ``tree``, its slot there, and the shard that it would have in ``grown``.

    A shard depends on the document's id alone, so rows that repeat an id share one;
    each row has its own slot. Slots count from 0 without gaps. Null texts
    have size 16 and the checksum of an empty text; rows without an id share one shard.
    An empty table gives an empty result.

    Returns doc_id, size (UTF-8 bytes of the text and 16 for its record), text_crc32,
    law ("key"), shard, slot and grown_shard.
    """
    key, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))
    # Slots are numbered within the rows that one task read, whose number is bounded however full a shard is.
    placed = written(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, tree).alias("shard"), shard_of(key, grown).alias("grown_shard"),
        F.spark_partition_id().alias("part")), "placed-documents")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(within) - 1).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("number")).alias("slot"), "grown_shard"))

"""Vector codes, clusters and shards against plain calculations over small tables."""

import hashlib
import math
import random
import struct
import zlib

import pytest
import xxhash

from vesta.llm import clustering, sharding, vector_codes


@pytest.fixture(scope="module")
def embeddings(spark):
    """Makes embeddings around a few points, with one very common vector, ties, unusable vectors and repeated ids."""
    def make(size, n=300):
        rnd = random.Random(size)
        points = [[rnd.uniform(-0.5, 0.5) for _ in range(size)] for _ in range(12)]
        rows = [(i, [x + rnd.gauss(0, 0.05) for x in rnd.choice(points)], rnd.choice([1, 2, None])) for i in range(n)]
        rows += [(n + i, points[0], 3) for i in range(n // 2)]
        rows += [(n + 1, points[0], 3), (None, points[1], 1), (-5, None, 1), (-4, [None] + points[0][1:], 1), (-3, [], 2),
                 (-2, [float("nan")] * size, 1), (-1, [float("inf")] * size, 2), (9_000, [1e30] * size, 2), (9_001, points[2][:-1], 2)]
        rnd.shuffle(rows)
        return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    return make


def usable(df, scale):
    limit = 2 ** 24
    return [(r.vec_id, tuple(min(max(math.floor(x * scale), -limit), limit) for x in r.embedding), r.label) for r in df.collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]


def nearest(vector, centres):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centres))


def means(centres, vectors):
    """Lloyd's step: every used centre becomes the rounded-down mean of its vectors."""
    members = [[] for _ in centres]
    for v in vectors:
        members[nearest(v, centres)[1]].append(v)
    return [tuple(sum(x) // len(m) for x in zip(*m)) if m else c for c, m in zip(centres, members)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("size, owner_rows", [(16, 500_000), (13, 20)])
def test_codes_equal_plain_training(spark, embeddings, size, owner_rows):
    df = embeddings(size)
    rows = [(i, v + (0,) * (16 - len(v)), label) for i, v, label in usable(df, 4096)]
    first = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:16]
    books = []
    for p in range(8):
        part = slice(2 * p, 2 * p + 2)
        book = [v[part] for _, v, _ in first]
        for _ in range(6):
            book = means(book, [v[part] for _, v, _ in rows])
        books.append(book)
    expected, totals = [], {}
    for i, v, label in rows:
        found = [nearest(v[2 * p:2 * p + 2], books[p]) for p in range(8)]
        expected.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
        totals[label] = totals.get(label, 0) + expected[-1][2]
    sha = digest(x for book in books for entry in book for x in entry)
    got = vector_codes.compress_vectors(df, owner_rows=owner_rows).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((i, c, e, totals[label], sha)) for i, c, e, label in expected)


def test_clusters_equal_plain_rounds(spark, embeddings):
    df = embeddings(64)
    rows = [(i, v) for i, v, _ in usable(df, 256) if len(v) == 64]
    seeded = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in seeded[:40]]
    for _ in range(5):
        centres = means(centres, [v for _, v in rows])
    found = [(i, *reversed(nearest(v, centres))) for i, v in rows]
    inertia = {c: sum(d for _, k, d in found if k == c) for c in range(40)}
    expected = [(i, c, d, inertia[c], sum(inertia.values()), digest(centres[c])) for i, c, d in found]
    got = clustering.cluster_vectors(df).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))


def test_few_or_no_vectors(spark, embeddings):
    df = embeddings(64)
    few = df.where("vec_id in (3, 4)")
    assert sorted(r.error for r in vector_codes.compress_vectors(few).collect()) == [0, 0]
    assert sorted((r.cluster, r.distance) for r in clustering.cluster_vectors(few).collect()) == [(0, 0), (1, 0)]
    for none in (df.limit(0), df.where("vec_id = -2")):
        assert vector_codes.compress_vectors(none).collect() == clustering.cluster_vectors(none).collect() == []


def plain_shard(doc_id, tree):
    """Descends the tree as stated, with the hash of an independent library."""
    children = tree
    while True:
        def draw(child):
            seed = 42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
            hashed = ((xxhash.xxh64_intdigest(child["name"].encode(), seed) >> 11) + 0.5) / 2 ** 53
            return -math.log(hashed) / child["weight"]
        best = min(children, key=draw)
        if "shard" in best:
            return best["shard"]
        children = best["children"]


def test_shards_against_a_plain_descent(spark, documents):
    docs = documents([f"text {i} é" for i in range(3000)])
    docs = docs.unionByName(docs.where("doc_id < 3").selectExpr("null as doc_id", "text", "lang", "score", "node"))
    tree, grown = (sharding.shard_tree(n, planned=40) for n in (40, 41))
    got = sharding.place_documents(docs, tree, grown).collect()
    texts = sorted(str((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode()))) for r in docs.collect())
    assert sorted(str((r.doc_id, r.size, r.text_crc32)) for r in got) == texts
    assert all((r.shard, r.grown_shard) == (plain_shard(r.doc_id, tree), plain_shard(r.doc_id, grown)) for r in got)
    assert all(r.grown_shard in (r.shard, 40) for r in got) and {r.shard for r in got} == set(range(40))
    assert 30 < sum(r.grown_shard == 40 for r in got) < 130
    for shard in range(40):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 40 < len(slots) < 120
    assert sharding.place_documents(docs.limit(0), tree, grown).collect() == []


def test_changed_weights_move_keys_only_to_or_from_the_changed_subtree(spark):
    before, after = sharding.shard_tree(40, 40), sharding.shard_tree(40, 40)
    rack = after[1]["children"][0]
    rack["children"][2]["weight"] = 3.0
    rack["weight"] += 2
    after[1]["weight"] += 2
    keys = spark.range(20_000).select(sharding.shard_of("id", before).alias("a"), sharding.shard_of("id", after).alias("b"))
    moves = {(r.a // 10, r.b // 10) for r in keys.where("a != b").distinct().collect()}
    assert moves and all(b == 1 for _, b in moves)
    inside = keys.where("a != b and a between 10 and 19").distinct().collect()
    assert inside and all(r.b // 5 == 2 for r in inside)

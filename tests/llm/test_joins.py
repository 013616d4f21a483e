import datetime as dt
import random

import pytest

import corpus_pipeline
from vesta.llm import similarity_join, url_lists
from vesta.llm.components import connected_components


def smallest_reachable(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = smallest_reachable(pairs, {n for p in pairs for n in p})
    assert found == {n: c for n, c in expected.items() if n != c}


@pytest.mark.parametrize("many", [2, 50])
def test_similar_documents_against_all_pairs(spark, documents, many):
    """Edited copies of a few texts, and a passage that many texts share; ``many`` sends them down either path."""
    rnd, texts = random.Random(6), []
    word = lambda: f"w{rnd.randrange(5000)}"
    passage = [word() for _ in range(40)]
    for size in (3, 6, 9, 20, 60, 300):
        base = [word() for _ in range(size)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randint(0, size // 25 + 1)):
                copy[rnd.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rnd.randint(0, 30))]) for _ in range(30)]
    docs = documents(texts)
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
             and sets[b]]
    expected = smallest_reachable(links, sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.join_similar(docs, many=many).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_repeated_rows_do_not_change_the_index_of_crowded_sets(spark):
    rnd = random.Random(9)
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(i, shared + " " + " ".join(f"v{rnd.randrange(50)}" for _ in range(8))) for i in range(6)]
    wanted = similarity_join.describe_sets(spark.createDataFrame(rows, "doc_id long, text string")).select("node", "doc_id")

    def index(rows):
        sets = similarity_join.write_sets(spark.createDataFrame(rows, "doc_id long, text string"), wanted)
        return sorted(map(tuple, similarity_join.rare_shingles(sets).collect()))

    assert index(rows * 7 + [(0, "another text under the same id")]) == index(rows) != []


def test_documents_without_an_id_are_kept_once(spark):
    rows = [(None, "first text"), (None, "first text"), (None, "second text"), (5, "second text"), (None, None), (7, "third")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    for found in (kept, corpus_pipeline.drop_near_copies(spark, kept, "")):
        ids = {r.text: r.doc_id for r in found.collect()}
        assert found.count() == 4 and set(ids) == {"first text", "second text", None, "third"}
        assert ids["second text"] == 5 and ids["third"] == 7 and ids["first text"] < 0


def test_overlapping_listings_end_on_their_own(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    events = spark.createDataFrame([("a.com", day(1), True, "spam"), ("a.com", day(2), True, "ads"), ("a.com", day(4), False, "ads"),
                                    ("a.com", day(6), False, None), ("a.com", day(6), True, "new"), ("a.com", day(8), False, "new")],
                                   "domain string, at timestamp, listed boolean, category string")
    found = {(r.category, r.since.day, r.until.day) for r in url_lists.validity_intervals(events).collect()}
    assert found == {("spam", 1, 6), ("ads", 2, 4), ("new", 6, 8)}


def test_captures_are_judged_at_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    events = spark.createDataFrame([("Example.com", day(2), True, "spam"), ("example.com", day(5), False, None),
                                    ("example.com", day(8), True, "ads"), (None, day(1), True, "x")],
                                   "domain string, at timestamp, listed boolean, category string")
    urls = ["http://a.example.com/x", "https://u@EXAMPLE.com:80", "http://notexample.com/", None, "no url"]
    captures = spark.createDataFrame([(10 * d + i, u, day(d)) for d in (1, 2, 4, 5, 9) for i, u in enumerate(urls)],
                                     "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r.category for r in url_lists.filter_captures(captures, events).collect() if r.blocked}
    assert found == {20: "spam", 21: "spam", 40: "spam", 41: "spam", 90: "ads", 91: "ads"}
    assert url_lists.filter_captures(captures, events.limit(0)).where("blocked").count() == 0

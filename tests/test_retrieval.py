"""The bounded best-match search against scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from vesta.operators import retrieval
from vesta.plans import faq


@pytest.fixture(scope="module")
def made_up(spark):
    """Stored questions and queries of made-up words: few common ones, many rare ones, repeated questions and a very long query."""
    rnd = random.Random(5)
    word = lambda: f"w{int(rnd.paretovariate(0.7)) % 400}"
    stored = [" ".join(word() for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    stored += [" ".join(rnd.sample(q.split(), len(q.split()))) for q in stored[:80]] + ["!", "!"]
    train = spark.createDataFrame([(i + 10, q, q, "a", "l") for i, q in enumerate(stored)],
                                  "faq_id long, question string, question_processed string, answer string, link string")
    texts = [" ".join(word() for _ in range(rnd.randint(1, 12))) for _ in range(300)] + rnd.sample(stored, 60)
    texts += [" ".join(word() for _ in range(3000)), "unknown words", "", "?"]
    return retrieval.build_index(train), spark.createDataFrame(list(enumerate(texts)), "query_id long, text string")


@pytest.mark.parametrize("broadcast, slice_rows", [(2_000_000, 20_000), (0, 25)])
def test_best_match_equals_scoring_all_pairs(made_up, monkeypatch, broadcast, slice_rows):
    index, queries = made_up
    monkeypatch.setattr(index, "max_broadcast_postings", broadcast)
    monkeypatch.setattr(index, "slice_rows", slice_rows)
    joined = []
    look_up = retrieval.matching_postings
    monkeypatch.setattr(retrieval, "matching_postings", lambda i, wanted: joined.append(look_up(i, wanted)) or joined[-1])
    m = retrieval.match_texts(index, queries, "query_id", "text")
    searched = sum(df.count() for df in joined)
    scores = retrieval.cosine_scores(index, m.qvec, "qtext")
    every = joined[-1].count()
    best = {r.qtext: (r.faq_id, round(r.score, 9)) for r in retrieval.top_match(scores, "qtext").collect()}
    found = {r.qtext: (r.faq_id, round(r.score, 9)) for r in m.rows.collect()}
    assert found == {text: best.get(text, (10, 0.0)) for text in found} and len(best) > 300
    assert searched < every


def test_search_in_small_blocks_joins_no_pairs(made_up, monkeypatch):
    index, queries = made_up
    exact = retrieval.match_texts(index, queries, "query_id", "text")
    scores = retrieval.cosine_scores(index, exact.qvec, "qtext")
    best = {r.qtext: (r.faq_id, round(r.score, 9)) for r in retrieval.top_match(scores, "qtext").collect()}
    monkeypatch.setattr(retrieval, "BLOCK_POSTINGS", 600)
    monkeypatch.setattr(retrieval, "PART_QUERIES", 150)
    monkeypatch.delattr(retrieval, "matching_postings")
    found = retrieval.match_texts(index, queries, "query_id", "text").best.collect()
    assert {r.qtext: (r.faq_id, round(r.score, 9)) for r in found} == best


def test_scores_of_all_pairs_stay_in_their_task(made_up):
    index, queries = made_up
    vectors = retrieval.match_texts(index, queries, "query_id", "text").qvec
    scores = retrieval.cosine_scores(index, vectors, "qtext")
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(qtext" in plan
    stored, expected = {}, {}
    for r in index.postings.collect():
        stored.setdefault(r.term, []).append((r.faq_id, r.weight))
    for r in vectors.collect():
        for faq_id, weight in stored[r.term]:
            expected[r.qtext, faq_id] = expected.get((r.qtext, faq_id), 0) + r.weight * weight
    assert {(r.qtext, r.faq_id): r.score for r in scores.collect()} == pytest.approx(expected)


def test_vectors_need_no_search(spark, data_root, monkeypatch):
    monkeypatch.delattr(retrieval, "closest_questions")
    vectors = faq.tfidf_vectors(spark, f"{data_root}/sf0.001").groupBy("query_id").agg(F.sum(F.col("weight") ** 2).alias("n"))
    assert vectors.count() > 50 and vectors.where("abs(n - 1) > 1e-9").count() == 0


def test_near_best_match_loses_no_more_than_allowed(made_up):
    index, queries = made_up
    m = retrieval.match_texts(index, queries, "query_id", "text", max_loss=0.05)
    scores = retrieval.cosine_scores(index, m.qvec, "qtext")
    best = scores.groupBy("qtext").agg(F.max("score").alias("best"))
    judged = m.best.join(scores.withColumnRenamed("score", "exact"), ["qtext", "faq_id"]).join(best, "qtext")
    assert judged.count() == best.count()
    assert judged.where("abs(score - exact) > 1e-12 or score < best - 0.05").count() == 0


def test_hidden_questions_are_never_matched(spark, data_root, made_up):
    index, queries = made_up
    hidden = {r.faq_id: r.served_faq_id for r in retrieval.hidden_questions(index.train).collect()}
    groups = {}
    for r in index.train.orderBy("faq_id").collect():
        if "w" in r.question:
            groups.setdefault(tuple(sorted(r.question.split())), []).append(r.faq_id)
    assert hidden == {i: ids[0] for ids in groups.values() for i in ids[1:]} and len(hidden) >= 80
    folder = f"{data_root}/sf0.01"
    shadowed = faq.shadowed_faq_entries(spark, folder)
    assert shadowed.join(faq.best_match(spark, folder), "faq_id").count() == 0 and shadowed.count() > 0

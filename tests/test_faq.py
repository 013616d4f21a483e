import math
import re

from pyspark.sql import functions as F

from vesta.functions.text import clean_content, clean_simple
from vesta.operators.requests import valid_queries
from vesta.operators.retrieval import build_index, match_texts
from vesta.operators.split import holdout_split


def _clean(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.c for r in df.select("i", clean_content("t").alias("c")).orderBy("i").collect()]


def test_clean_content_rules(spark):
    # Made-up FAQ cells with markup, a URL line, a follow-on question and dots.
    got = _clean(spark, [
        "<p>Con tôi bị <b>HO</b>?</p>",
        "https://example.org/a\nĐau đầu phải làm sao?",
        "Sốt cao... có sao không? Uống thuốc gì?",
        "ALT < 40 và > 50 là gì",
        "Ho!!!  khan\tkéo dài",
        "Đi....về",
        "Tôi bị ho. Phải làm gì?",
        "Uống 2.5 mg được không?",
    ])
    assert got == ["con tôi bị ho?", "đau đầu phải làm sao?", "sốt cao.", "alt 50 là gì",
                   "ho khan kéo dài", "đi..về", "tôi bị ho.", "uống 2."]


def test_clean_simple(spark):
    df = spark.createDataFrame([("Ho. Sốt.",)], "t string")
    assert df.select(clean_simple("t")).first()[0] == "ho, sốt,"


def test_valid_queries_trim_and_once(spark):
    # Made-up typed questions: blanks of several kinds and a repeated delivery.
    rows = [(1, 1, "web", None, None, "  ho khan　"), (2, 1, "web", None, None, "\t\n"),
            (3, 1, "app", None, None, None), (1, 1, "web", None, None, "  ho khan　"),
            (4, 2, None, None, None, " Sốt? ")]
    df = spark.createDataFrame(rows, "query_id long, session_id long, channel string, asked_at timestamp, "
                                     "received_at timestamp, text string")
    got = sorted((r.query_id, r.text) for r in valid_queries(df).collect())
    assert got == [(1, "ho khan"), (4, "Sốt?")]


def _brute_match(train, queries):
    tok = re.compile(r"[\w]{2,}")
    docs = {i: tok.findall(q.lower()) for i, q in train}
    n = len(docs)
    df = {}
    for ts in docs.values():
        for t in set(ts):
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log((1 + n) / (1 + c)) + 1 for t, c in df.items()}

    def vec(ts, power):
        v = {}
        for t in ts:
            if t in idf:
                v[t] = v.get(t, 0.0) + 1.0
        v = {t: c * idf[t] ** power for t, c in v.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {t: x / norm for t, x in v.items()} if norm else {}
    dvec = {i: vec(ts, 2) for i, ts in docs.items()}
    out = {}
    for key, q in queries:
        qv = vec(tok.findall(q.lower()), 1)
        scores = {i: sum(w * d.get(t, 0.0) for t, w in qv.items()) for i, d in dvec.items()}
        pos = {i: s for i, s in scores.items() if s > 0}
        if pos:
            best = min(pos, key=lambda i: (-round(pos[i], 9), i))
            out[key] = (best, pos[best])
        else:
            out[key] = (min(docs), 0.0)
    return out


def test_match_equals_brute_force(spark):
    # Made-up stored questions (already cleaned) and incoming questions.
    train = [(10, "đau đầu phải làm sao?"), (11, "sốt cao có nguy hiểm không?"), (12, "ho khan kéo dài"),
             (13, "đau bụng phải làm sao?"), (14, "ho có đờm ở trẻ em"), (15, "!!!")]
    queries = [(1, "Đau đầu phải làm sao"), (2, "ho"), (3, "trời có mưa không"), (4, "xyz"),
               (5, "sốt cao ở trẻ em có nguy hiểm không"), (6, "   ")]
    tdf = spark.createDataFrame(train, "faq_id long, question_processed string") \
        .withColumn("question", F.col("question_processed")).withColumn("answer", F.lit("a b")) \
        .withColumn("link", F.lit("l"))
    index = build_index(tdf)
    qdf = spark.createDataFrame(queries, "query_id long, text string")
    got = {r.query_id: (r.faq_id, r.score) for r in match_texts(index, qdf, "query_id", "text").rows.collect()}
    exp = _brute_match(train, [(k, re.sub(r"\s+", " ", q.lower()).strip()) for k, q in queries])
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0], k
        assert abs(got[k][1] - exp[k][1]) < 1e-12, k


def test_holdout_split_is_stable_and_sized(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(1003)], "faq_id long")
    a = {r.faq_id: r.side for r in holdout_split(df.repartition(1)).collect()}
    b = {r.faq_id: r.side for r in holdout_split(df.repartition(13)).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == math.ceil(1003 * 0.2)

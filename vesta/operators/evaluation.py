"""Holdout evaluation: Precision@1 by exact answer and link, and answer similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.operators.retrieval import FaqIndex, match_texts
from vesta.operators.tfidf import vectorize


def pair_cosine(pairs: DataFrame, pair_key: str, left_key: str, right_key: str,
                left_vecs: DataFrame, right_vecs: DataFrame) -> DataFrame:
    """``(pair_key, similarity)`` for every row of ``pairs``; 0 when nothing is shared.

    ``left_vecs`` is ``(left_key, term, weight)`` and ``right_vecs`` is
    ``(right_key, term, weight)``, both unit length. Vectors are computed once
    per key, so a text used by many pairs is tokenised once.
    """
    lv = left_vecs.select(F.col(left_key).alias("_l"), "term", F.col("weight").alias("_wl"))
    rv = right_vecs.select(F.col(right_key).alias("_r"), "term", F.col("weight").alias("_wr"))
    p = pairs.select(pair_key, F.col(left_key).alias("_l"), F.col(right_key).alias("_r"))
    dots = (p.join(lv, "_l").join(rv, ["_r", "term"])
             .groupBy(pair_key).agg(F.sum(F.col("_wl") * F.col("_wr")).alias("_dot")))
    return (p.select(pair_key).join(dots, pair_key, "left")
             .select(pair_key, F.coalesce("_dot", F.lit(0.0)).alias("similarity")))


def training_answer_vectors(index: FaqIndex) -> DataFrame:
    """Raw training answers weighted by the answer model, keyed by faq_id."""
    return vectorize(index.train, "faq_id", "answer", index.answer_idf, 1)


def evaluate_rows(index: FaqIndex, holdout: DataFrame) -> DataFrame:
    """Predict each holdout row and judge it.

    ``correct`` requires the predicted answer and link to equal the holdout's
    as exact strings; ``answer_similarity`` is the answer-model cosine of the
    predicted and holdout raw answers.
    """
    h = holdout.select(F.col("faq_id").alias("hid"), "question", "answer", "link", "topic")
    m = match_texts(index, h, "hid", "question").rows
    pred = index.train.select(F.col("faq_id").alias("predicted_faq_id"),
                              F.col("answer").alias("p_answer"), F.col("link").alias("p_link"))
    judged = (m.select("hid", F.col("faq_id").alias("predicted_faq_id"), "score")
               .join(pred, "predicted_faq_id", "left")
               .join(h.select("hid", "answer", "link", "topic"), "hid"))
    holdout_vecs = vectorize(h, "hid", "answer", index.answer_idf, 1)
    sims = pair_cosine(judged.select("hid", "predicted_faq_id"), "hid", "predicted_faq_id", "hid",
                       training_answer_vectors(index).withColumnRenamed("faq_id", "predicted_faq_id"),
                       holdout_vecs)
    correct = (F.col("p_answer") == F.col("answer")) & (F.col("p_link") == F.col("link"))
    return (judged.join(sims, "hid")
            .select(F.col("hid").alias("faq_id"), "predicted_faq_id", "score",
                    F.coalesce(correct, F.lit(False)).alias("correct"),
                    F.col("similarity").alias("answer_similarity"), "topic"))


def summarize(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_test, Precision@1 as a percentage, and mean answer similarity (null when empty)."""
    aggs = [F.count(F.lit(1)).alias("n_test"),
            (F.lit(100.0) * F.avg(F.col("correct").cast("double"))).alias("precision_at_1"),
            F.avg("answer_similarity").alias("mean_similarity")]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)

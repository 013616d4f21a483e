"""Confidence routing and merging of generator replies.

A match scoring below the threshold goes to the text generator. Replies come
back as a table keyed by request id and attempt; the highest attempt wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.functions.text import fallback_prompt
from vesta.operators.retrieval import SCORE_DECIMALS

THRESHOLD = 0.6


def route(score_col: str = "similarity_score", threshold: float = THRESHOLD):
    """``'fallback'`` if the score rounded to 9 places is below the threshold, else ``'faq'``."""
    return F.when(F.round(F.col(score_col), SCORE_DECIMALS) < F.lit(threshold), "fallback").otherwise("faq")


def latest_replies(replies: DataFrame) -> DataFrame:
    """``(request_id, reply_answer, reply_error)`` from each request's highest attempt.

    An aggregate, not a window: the partial max runs before the shuffle, so a
    request with many attempts never gathers them in one place.
    """
    best = F.max(F.struct("attempt", "answer", "error"))
    return (replies.groupBy("request_id").agg(best.alias("_r"))
                   .select("request_id", F.col("_r.answer").alias("reply_answer"),
                           F.col("_r.error").alias("reply_error")))


def merge_replies(answered: DataFrame, replies: DataFrame, key: str,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Final route and answer for each answered request.

    ``answered`` holds key, input_question, matched_question, answer, link and
    similarity_score. Above the threshold the FAQ answer stands. Below it: a
    reply answer (even empty) gives route 'fallback' with score 0; an error
    alone gives 'fallback_error' with the score kept; no usable reply leaves the
    request 'pending' with the FAQ values.
    """
    latest = latest_replies(replies).withColumnRenamed("request_id", key)
    j = answered.join(latest, key, "left")
    weak = route("similarity_score", threshold) == "fallback"
    has_answer = F.col("reply_answer").isNotNull()
    has_error = F.col("reply_error").isNotNull()
    r = (F.when(~weak, "faq").when(has_answer, "fallback").when(has_error, "fallback_error")
          .otherwise("pending"))
    replaced = weak & (has_answer | has_error)
    return j.select(
        key, "input_question", r.alias("route"),
        F.when(replaced, F.col("input_question")).otherwise(F.col("matched_question")).alias("matched_question"),
        F.when(weak & has_answer, F.col("reply_answer"))
         .when(weak & has_error, F.col("reply_error")).otherwise(F.col("answer")).alias("answer"),
        F.when(replaced, F.lit("")).otherwise(F.col("link")).alias("link"),
        F.when(weak & has_answer, F.lit(0.0)).otherwise(F.col("similarity_score")).alias("similarity_score"),
        F.col("similarity_score").alias("ranking_score"),
        F.col("reply_answer"),
    )


def prompts(df: DataFrame, key: str, text_col: str = "input_question") -> DataFrame:
    """``(request_id, prompt)`` for rows that go to the generator."""
    return df.select(F.col(key).alias("request_id"), fallback_prompt(text_col).alias("prompt"))

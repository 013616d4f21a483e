"""Incoming requests: typed questions and spoken transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.functions.text import (CONNECTION_ERROR_PHRASE, NO_AUDIO_MESSAGE,
                                  NOT_RECOGNIZED_PHRASE, strip_whitespace)


def valid_queries(questions: DataFrame) -> DataFrame:
    """One row per query id whose text, trimmed of Unicode white space, is non-empty.

    Repeated deliveries of a query are identical rows and count once. ``text``
    becomes the trimmed value; other columns are copied.
    """
    trimmed = questions.withColumn("text", strip_whitespace("text"))
    return (trimmed.filter(F.col("text").isNotNull() & (F.length("text") > 0))
                   .dropDuplicates(["query_id"]))


def transcript_gate(transcripts: DataFrame) -> DataFrame:
    """``(recording_id, status, question, message)`` for each distinct recording.

    A missing transcript (failed recording) gets the fixed no-audio message; an
    empty one, or one carrying a recogniser failure phrase (case-sensitive),
    gets its own text as the message. Everything else passes unchanged.
    """
    t = transcripts.dropDuplicates(["recording_id"])
    text = F.col("text")
    failed = ((text == "") | text.contains(NOT_RECOGNIZED_PHRASE) | text.contains(CONNECTION_ERROR_PHRASE))
    status = F.when(text.isNull() | failed, "error").otherwise("ok")
    message = (F.when(text.isNull(), F.lit(NO_AUDIO_MESSAGE))
                .when(failed, text).otherwise(F.lit(None).cast("string")))
    question = F.when(status == "ok", text).otherwise(F.lit(None).cast("string"))
    return t.select("recording_id", status.alias("status"), question.alias("question"),
                    message.alias("message"))


def transcript_outcome(col: str = "text"):
    """Gate outcome label: missing, empty, not_recognized, connection_error or ok."""
    text = F.col(col)
    return (F.when(text.isNull(), "missing").when(text == "", "empty")
             .when(text.contains(NOT_RECOGNIZED_PHRASE), "not_recognized")
             .when(text.contains(CONNECTION_ERROR_PHRASE), "connection_error").otherwise("ok"))

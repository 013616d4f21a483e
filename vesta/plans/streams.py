"""Streaming jobs: answer questions, respond to recordings, upsert replies and assemble clips.

Each job reads its input table as a stream, processes everything available,
stops, and is started a second time on the same checkpoint to show that it
resumes without loss or duplicates; the returned DataFrame is the keyed
output as it stands afterwards. In production the same ``start_*`` functions
run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.text import fallback_prompt
from vesta.operators.requests import transcript_gate, valid_queries
from vesta.operators.retrieval import FaqIndex, load_index, match_texts, save_index
from vesta.operators.routing import merge_replies, route
from vesta.plans.faq import VOICE_COLUMNS, FaqWorkspace, answer_typed, render_response, respond_to_transcripts
from vesta.session import scratch_path
from vesta.sources.tables import read_table
from vesta.streaming.recorder import Recorder, record_all
from vesta.streaming.sinks import KeyedTable, read_if_written, run_available, write_batch
from vesta.streaming.sources import table_stream

RUNS = 2


def saved_index(spark: SparkSession, folder: str, path: str) -> FaqIndex:
    """Train the index on the FAQ export, save it, and serve from the saved copy."""
    save_index(FaqWorkspace(spark, folder).index, path)
    return load_index(spark, path)


def start_answer_stream(spark: SparkSession, folder: str, index: FaqIndex, out: str, checkpoint: str):
    # A question that is delivered again, however late, is answered again; the keyed output keeps one row of it.
    answers = KeyedTable(spark, out, ["query_id"])
    return (table_stream(spark, folder, "user_questions").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(answers.writer(lambda batch: answer_typed(index, batch))))


def answer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed questions answered and routed as they arrive, one row per valid query."""
    base = scratch_path(spark, "answer-stream")
    index = saved_index(spark, folder, f"{base}/index")
    for _ in range(RUNS):
        run_available(start_answer_stream(spark, folder, index, f"{base}/answers", f"{base}/checkpoint"))
    return KeyedTable(spark, f"{base}/answers", ["query_id"]).read().select(
        "query_id", "input_question", "faq_id", "matched_question", "answer", "link", "similarity_score", "route")


def start_voice_stream(spark: SparkSession, folder: str, index: FaqIndex, out: str, checkpoint: str):
    replies = read_table(spark, folder, "fallback_replies")

    def respond(batch: DataFrame) -> DataFrame:
        v = respond_to_transcripts(index, transcript_gate(batch), replies)
        return v.select(*VOICE_COLUMNS, render_response(v).alias("json"))
    return (table_stream(spark, folder, "transcripts").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(KeyedTable(spark, out, ["recording_id"]).writer(respond)))


def voice_response_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Spoken-question responses (with their JSON record) as transcripts arrive, one per recording."""
    base = scratch_path(spark, "voice-stream")
    index = saved_index(spark, folder, f"{base}/index")
    for _ in range(RUNS):
        run_available(start_voice_stream(spark, folder, index, f"{base}/responses", f"{base}/checkpoint"))
    return KeyedTable(spark, f"{base}/responses", ["recording_id"]).read().select(*VOICE_COLUMNS)


def start_prompt_stream(spark: SparkSession, folder: str, index: FaqIndex, out: str, checkpoint: str):
    """Prompts for typed and spoken questions in one stream: a single checkpoint covers both inputs."""
    typed = table_stream(spark, folder, "user_questions").select(
        F.lit("query").alias("kind"), F.col("query_id").alias("request_id"), "text")
    spoken = table_stream(spark, folder, "transcripts").select(
        F.lit("recording").alias("kind"), F.col("recording_id").alias("request_id"), "text")

    def write_new(batch: DataFrame, batch_id: int) -> None:
        questions = valid_queries(batch.where("kind = 'query'").withColumnRenamed("request_id", "query_id"))
        gated = transcript_gate(batch.where("kind = 'recording'").withColumnRenamed("request_id", "recording_id"))
        asked = questions.select("kind", F.col("query_id").alias("request_id"), "text").unionByName(
            gated.where("status = 'ok'").select(F.lit("recording").alias("kind"), F.col("recording_id").alias("request_id"),
                                                F.col("question").alias("text")))
        written = read_if_written(spark, out)
        if written is not None:  # a repeated batch writes its own prompts again
            asked = asked.join(written.where(F.col("batch_id") != batch_id), ["kind", "request_id"], "left_anti")
        asked = asked.withColumn("request", F.struct("kind", "request_id"))
        weak = match_texts(index, asked, "request", "text").rows.where(route("score") == "fallback")
        write_batch(weak.select("request").join(asked, "request")
                    .select("request_id", "kind", fallback_prompt("text").alias("prompt")), out, batch_id)

    return typed.unionByName(spoken).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_new)


def fallback_prompt_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every question that the FAQ can't answer confidently, as a prompt for the text generator, once each."""
    base = scratch_path(spark, "prompt-stream")
    index = saved_index(spark, folder, f"{base}/index")
    for _ in range(RUNS):
        run_available(start_prompt_stream(spark, folder, index, f"{base}/prompts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/prompts").drop("batch_id")


def _answered_requests(spark: SparkSession, folder: str, index: FaqIndex) -> DataFrame:
    """Typed and gated-ok spoken requests with their FAQ match, before any reply."""
    typed = answer_typed(index, read_table(spark, folder, "user_questions")).select(
        F.col("query_id").alias("request_id"), "input_question", "matched_question", "answer", "link",
        "similarity_score")
    gated = transcript_gate(read_table(spark, folder, "transcripts"))
    no_replies = spark.createDataFrame([], "request_id long, attempt int, replied_at timestamp, answer string, "
                                           "error string")
    spoken = (respond_to_transcripts(index, gated, no_replies).filter(F.col("status") == "success")
              .select(F.col("recording_id").alias("request_id"), "input_question", "matched_question", "answer",
                      "link", "similarity_score"))
    return typed.unionByName(spoken)


class AnswerTable:
    """The final answer of every request: its FAQ answer, and the generator reply that replaces it.

    Replies are upserted by request, the highest attempt winning in whatever order
    they come, and meet the FAQ answers when the table is read. A batch of replies
    so costs no more than itself.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 50):
        self.answered = f"{path}/answered"
        self.replies = KeyedTable(spark, f"{path}/replies", ["request_id"], "attempt", compact_after)
        self.spark = spark

    def start(self, replies: DataFrame, checkpoint: str):
        """A writer that upserts a stream of replies."""
        return replies.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.replies.writer(
            lambda batch: batch.dropDuplicates(["request_id", "attempt"])))

    def read(self) -> DataFrame:
        """Request, route, answer, link and score after all replies so far."""
        return merge_replies(self.spark.read.parquet(self.answered), self.replies.read(), "request_id").select(
            "request_id", "route", "answer", "link", "similarity_score")


def fallback_reply_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed answers table after every generator reply has been upserted."""
    base = scratch_path(spark, "reply-upsert")
    table = AnswerTable(spark, f"{base}/table")
    _answered_requests(spark, folder, saved_index(spark, folder, f"{base}/index")).write.parquet(table.answered)
    for _ in range(RUNS):
        run_available(table.start(table_stream(spark, folder, "fallback_replies"), f"{base}/checkpoint"))
    return table.read()


def _record(spark: SparkSession, folder: str, files: DataFrame | None = None) -> Recorder:
    """Record the packet stream of a folder to its end."""
    base = scratch_path(spark, "recorder")
    if files is None:
        files = spark.createDataFrame([], "file_name string")
    recorder = Recorder(spark, files, f"{base}/out")
    record_all(recorder, table_stream(spark, folder, "audio_packets"), f"{base}/checkpoint", RUNS)
    return recorder


def live_recorder_run(spark: SparkSession, folder: str) -> DataFrame:
    """The recorder as it runs live: each clip stored and named as soon as it is full, the others when input ends."""
    return _record(spark, folder, read_table(spark, folder, "clip_files")).read("clips").select(
        "recording_id", "file_name", "sample_rate", "channels", "sample_width", "n_frames", "duration_s", "complete", "pcm")


def assemble_clips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One clip per recording, assembled from the packet stream with bounded state and emitted once."""
    return _record(spark, folder).read("clips").select(
        "recording_id", "n_packets", "n_frames", "duration_s", "complete", "bytes_dropped", "pcm")


def packet_size_audit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Size warnings of consumed packets, written with each recording's clip."""
    return _record(spark, folder).read("warnings")

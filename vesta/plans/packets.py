"""Packet-log jobs over a folder of tables: scans, frames, clips and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators import packets as pk
from vesta.operators.arrival import arrival_clips, arrival_order
from vesta.operators.requests import transcript_outcome
from vesta.operators.retrieval import match_texts
from vesta.plans.faq import FaqWorkspace
from vesta.session import scratch_path
from vesta.sources.packets import scan_packets
from vesta.sources.sinks import write_table
from vesta.sources.tables import read_table

# Relative rank error of the approximate size percentiles (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def packet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed packet log, every row kept, payloads capped at the receive size."""
    return scan_packets(read_table(spark, folder, "audio_packets"))


def arrival_order_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Clips cut from the whole log in landing order, as one socket shared by every sender would."""
    return arrival_clips(scan_packets(arrival_order(read_table(spark, folder, "audio_packets"))))


def _offsets(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    return pk.with_offsets(pk.distinct_packets(packet_scan(spark, folder), payloads))


def reframe_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole 2,048-byte frame of every recording, with no clip limit."""
    return pk.frames(pk.with_offsets(pk.distinct_packets(packet_scan(spark, folder))))


def assemble_clips(spark: SparkSession, folder: str) -> DataFrame:
    """One bounded clip per recording."""
    return pk.clips(_offsets(spark, folder))


def packet_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed packets whose size is not one frame, with their sender."""
    return pk.size_warnings(_offsets(spark, folder, payloads=False))


def recording_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Frames done and seconds since the first packet at every tenth frame."""
    return pk.progress(_offsets(spark, folder, payloads=False))


def packet_seq_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of lost sequence numbers per recording."""
    return pk.seq_gaps(pk.distinct_packets(packet_scan(spark, folder), payloads=False))


def number_clips(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest unused clip file index for every recording, in recording order."""
    return pk.clip_names(read_table(spark, folder, "audio_packets").select("recording_id"),
                         read_table(spark, folder, "clip_files"))


def stored_clips(clips: DataFrame, names: DataFrame) -> DataFrame:
    """Clips with their file name and audio format, ready to store."""
    return (clips.join(names, "recording_id")
            .select("recording_id", "file_name", F.lit(pk.SAMPLE_RATE).alias("sample_rate"),
                    F.lit(pk.CHANNELS).alias("channels"), F.lit(pk.SAMPLE_WIDTH).alias("sample_width"),
                    "n_frames", "pcm"))


def clip_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Clips written as a table with their audio format, and read back."""
    path = scratch_path(spark, "clips")
    write_table(stored_clips(assemble_clips(spark, folder), number_clips(spark, folder)), path)
    return spark.read.parquet(path)


def sender_packet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bytes, recordings, odd sizes and active period per sender, over rows as landed."""
    p = packet_scan(spark, folder).withColumn("n", F.length("payload").cast("long"))
    return p.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("recording_id").alias("n_recordings"),
        F.sum("n").alias("n_bytes"), F.count(F.when(F.col("n") != pk.FRAME_BYTES, 1)).alias("n_odd"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def recording_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct packets, seq span and losses, senders, time span and bytes per recording."""
    scanned = (packet_scan(spark, folder).withColumn("n_bytes", F.length("payload").cast("long")).drop("payload")
               .repartition("recording_id"))
    per_seq = scanned.groupBy("recording_id", "seq").agg(
        F.count(F.lit(1)).alias("rows"), F.first("n_bytes").alias("n"),
        F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.collect_set("sender").alias("senders"))
    return (per_seq.groupBy("recording_id").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_packets"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.size(F.array_distinct(F.flatten(F.collect_list("senders")))).cast("long").alias("n_senders"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"), F.sum("n").alias("total_bytes"))
        .select("recording_id", "n_rows", "n_packets", "min_seq", "max_seq",
                (F.col("max_seq") - F.col("min_seq") + 1 - F.col("n_packets")).alias("n_missing"),
                "n_senders", "first_ts", "last_ts", "total_bytes"))


def packet_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile payload size per sender."""
    p = packet_scan(spark, folder).withColumn("n", F.length("payload").cast("long"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (p.groupBy("sender").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("sender", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def clip_recording_run(spark: SparkSession, folder: str) -> DataFrame:
    """The recorder end to end: clips, progress and size warnings stored, one summary row per recording.

    The consumed packets are checkpointed once and feeds the three
    outputs, so the log is read and shuffled a single time.
    """
    offsets = _offsets(spark, folder).filter("consumed").checkpoint(eager=True)
    names = number_clips(spark, folder)
    clips = pk.clips(offsets)
    out = scratch_path(spark, "recorder")
    write_table(stored_clips(clips, names), f"{out}/clips")
    write_table(pk.progress(offsets), f"{out}/progress")
    write_table(pk.size_warnings(offsets), f"{out}/warnings")
    stored = spark.read.parquet(f"{out}/clips").select("recording_id", "file_name", "n_frames")
    warn = spark.read.parquet(f"{out}/warnings").groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_size_warnings"))
    prog = spark.read.parquet(f"{out}/progress").groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_progress"))
    return (stored.join(warn, "recording_id", "left").join(prog, "recording_id", "left")
            .select("recording_id", "file_name", "n_frames",
                    (F.col("n_frames") * pk.SAMPLES_PER_FRAME / pk.SAMPLE_RATE).alias("duration_s"),
                    (F.col("n_frames") >= pk.TARGET_FRAMES).alias("complete"),
                    F.coalesce("n_size_warnings", F.lit(0)).alias("n_size_warnings"),
                    F.coalesce("n_progress", F.lit(0)).alias("n_progress")))


def recording_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording's completeness and loudness beside what became of its question."""
    distinct = pk.distinct_packets(packet_scan(spark, folder))
    clips = pk.clips(pk.with_offsets(distinct)).checkpoint()  # measured and reported; assembled once
    missing = (pk.distinct_packets(packet_scan(spark, folder), payloads=False).groupBy("recording_id")
               .agg((F.max("seq") - F.min("seq") + 1 - F.count(F.lit(1))).alias("n_missing")))
    sound = clips.select("recording_id", "n_frames", "complete").join(missing, "recording_id").join(pk.loudness(clips), "recording_id")
    asked = read_table(spark, folder, "transcripts").dropDuplicates(["recording_id"]).withColumn("outcome", transcript_outcome("text"))
    scores = match_texts(FaqWorkspace(spark, folder).index, asked.where("outcome = 'ok'"), "recording_id", "text").rows
    answered = (asked.select("recording_id", "outcome")
                .join(scores.select("recording_id", F.col("score").alias("ranking_score")), "recording_id", "left"))
    return (sound.join(answered, "recording_id", "full_outer")
            .select("recording_id", "n_frames", "complete", "n_missing", "peak", "rms", "outcome", "ranking_score"))


# The packet reports stated in SQL, over the input tables as views named
# after them; the tests compare the Spark jobs with it.
SENDER_PACKET_SUMMARY_SQL = """
SELECT sender, count(*) AS n_rows, count(DISTINCT recording_id) AS n_recordings,
       sum(least(octet_length(payload), 8192)) AS n_bytes,
       count(*) FILTER (WHERE least(octet_length(payload), 8192) <> 2048) AS n_odd,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM audio_packets GROUP BY sender
"""

RECORDING_SUMMARY_SQL = """
WITH p AS (SELECT recording_id, seq, ts, sender, least(octet_length(payload), 8192) AS n FROM audio_packets),
     per_seq AS (SELECT recording_id, seq, max(n) AS n FROM p GROUP BY recording_id, seq),
     r AS (SELECT recording_id, count(*) AS n_rows, count(DISTINCT sender) AS n_senders,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM p GROUP BY recording_id),
     s AS (SELECT recording_id, count(*) AS n_packets, min(seq) AS min_seq, max(seq) AS max_seq,
                  sum(n) AS total_bytes FROM per_seq GROUP BY recording_id)
SELECT recording_id, n_rows, n_packets, min_seq, max_seq, max_seq - min_seq + 1 - n_packets AS n_missing,
       n_senders, first_ts, last_ts, total_bytes
FROM r JOIN s USING (recording_id)
"""

PACKET_SEQ_GAPS_SQL = """
SELECT recording_id, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS gap_len
FROM (SELECT recording_id, seq, lag(seq) OVER (PARTITION BY recording_id ORDER BY seq) AS prev
      FROM (SELECT DISTINCT recording_id, seq FROM audio_packets))
WHERE seq - prev > 1
"""

"""Packet logs to frames and clips.

Audio arrives as datagrams of 16 kHz mono 16-bit PCM. A frame is 1,024
samples (2,048 bytes); a clip is 156 frames, about ten seconds. The target is
only tested between packets, so a recording keeps consuming packets while the
bytes before a packet total under 156 frames, and a large last packet can
overshoot to 159 frames.

Every step is keyed by ``recording_id``: the log is hash-partitioned on it
once, repeats are dropped inside those partitions, and the running byte offset
of each packet is a window over the same partitioning, so the frames, clips,
warnings and progress rows all come out of a single shuffle. A recording's
clip is bounded (at most 159 frames), so one group per recording is safe even
when one sender carries a large share of the traffic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.operators.ordering import dense_rank_global, running_total

FRAME_BYTES = 2048
SAMPLES_PER_FRAME = 1024
SAMPLE_RATE = 16000
CHANNELS = 1
SAMPLE_WIDTH = 2
TARGET_FRAMES = int(SAMPLE_RATE * 10 / SAMPLES_PER_FRAME)     # 156
CLIP_BYTES = TARGET_FRAMES * FRAME_BYTES                       # 319,488
PROGRESS_EVERY = 10
CLIP_PREFIX = "audio"


def distinct_packets(scanned: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per (recording_id, seq), partitioned on ``recording_id``.

    Repeated deliveries are identical rows, so any copy will do. ``n_bytes``
    is the length of the (already capped) payload. Without ``payloads`` only
    that length is shuffled.
    """
    measured = scanned.withColumn("n_bytes", F.length("payload").cast("long"))
    return ((measured if payloads else measured.drop("payload")).repartition("recording_id")
            .dropDuplicates(["recording_id", "seq"]))


def with_offsets(packets: DataFrame) -> DataFrame:
    """Add ``offset`` (capped bytes of the recording's earlier packets) and ``consumed``.

    Also adds, over the consumed packets of each recording, ``consumed_bytes``,
    ``n_frames`` and ``first_ts`` (earliest non-null ts).
    """
    by_seq = Window.partitionBy("recording_id").orderBy("seq")
    whole = Window.partitionBy("recording_id")
    off = F.coalesce(F.sum("n_bytes").over(by_seq.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    p = packets.withColumn("offset", off.cast("long")).withColumn("consumed", F.col("offset") < CLIP_BYTES)
    consumed_bytes = F.sum(F.when(F.col("consumed"), F.col("n_bytes")).otherwise(0)).over(whole)
    return (p.withColumn("consumed_bytes", consumed_bytes.cast("long"))
            .withColumn("n_frames", F.floor(F.col("consumed_bytes") / FRAME_BYTES).cast("int"))
            .withColumn("first_ts", F.min(F.when(F.col("consumed"), F.col("ts"))).over(whole)))


def frames(packets: DataFrame) -> DataFrame:
    """Cut each recording's payloads (ascending seq) into whole 2,048-byte frames.

    ``packets`` needs ``offset`` and ``n_bytes``. Each packet is exploded into the
    frames it overlaps, with the slice of its bytes that falls in each; the
    slices of a frame are joined in offset order. The final partial frame, if
    any, is dropped.
    """
    first = F.floor(F.col("offset") / FRAME_BYTES) + 1
    last = F.floor((F.col("offset") + F.col("n_bytes") - 1) / FRAME_BYTES) + 1
    k = F.col("frame_no")
    lo = F.greatest(F.col("offset"), (k - 1) * FRAME_BYTES)
    hi = F.least(F.col("offset") + F.col("n_bytes"), k * FRAME_BYTES)
    pieces = (packets.filter(F.col("n_bytes") > 0)
              .select("recording_id", "offset", "payload",
                      F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("frame_no"), "n_bytes")
              .select("recording_id", "frame_no", "offset",
                      F.substring("payload", (lo - F.col("offset") + 1).cast("int"), (hi - lo).cast("int"))
                      .alias("piece"),
                      (hi - lo).alias("piece_len")))
    return (pieces.groupBy("recording_id", "frame_no")
            .agg(F.expr("listagg(piece) WITHIN GROUP (ORDER BY offset)").alias("pcm"),
                 F.sum("piece_len").alias("_len"))
            .filter(F.col("_len") == FRAME_BYTES)
            .drop("_len"))


def clips(offsets: DataFrame) -> DataFrame:
    """One clip per recording from its consumed packets (see the module notes)."""
    limit = F.col("n_frames") * FRAME_BYTES
    keep = F.greatest(F.lit(0), F.least(F.col("n_bytes"), limit - F.col("offset")))
    consumed = (offsets.filter("consumed")
                .select("recording_id", "seq", "consumed_bytes", "n_frames",
                        F.substring("payload", F.lit(1), keep.cast("int")).alias("piece")))
    return (consumed.groupBy("recording_id")
            .agg(F.count(F.lit(1)).alias("n_packets"),
                 F.first("n_frames").alias("n_frames"),
                 F.first("consumed_bytes").alias("consumed_bytes"),
                 F.expr("listagg(piece) WITHIN GROUP (ORDER BY seq)").alias("pcm"))
            .select("recording_id", "n_packets", "n_frames",
                    (F.col("n_frames") * SAMPLES_PER_FRAME / SAMPLE_RATE).alias("duration_s"),
                    (F.col("n_frames") >= TARGET_FRAMES).alias("complete"),
                    (F.col("consumed_bytes") - F.col("n_frames") * FRAME_BYTES).alias("bytes_dropped"),
                    "pcm"))


def size_warnings(offsets: DataFrame) -> DataFrame:
    """Consumed packets whose length is not one frame, empty ones included."""
    return (offsets.filter(F.col("consumed") & (F.col("n_bytes") != FRAME_BYTES))
            .select("recording_id", "seq", "sender", "n_bytes"))


def progress(offsets: DataFrame, every: int = PROGRESS_EVERY) -> DataFrame:
    """A row at every ``every``-th frame: the packet completing it and seconds since the first packet."""
    before = F.floor(F.col("offset") / FRAME_BYTES)
    after = F.floor((F.col("offset") + F.col("n_bytes")) / FRAME_BYTES)
    lo = F.floor(before / every) + 1
    hi = F.floor(after / every)
    elapsed = (F.unix_micros("ts") - F.unix_micros("first_ts")) / 1e6
    return (offsets.filter(F.col("consumed") & (F.col("n_bytes") > 0))
            .filter(hi >= lo)
            .select("recording_id", F.explode(F.sequence(lo, hi)).alias("_m"), elapsed.alias("elapsed_s"))
            .select("recording_id", (F.col("_m") * every).cast("int").alias("frames_done"),
                    F.lit(TARGET_FRAMES).alias("target_frames"), "elapsed_s"))


def seq_gaps(packets: DataFrame) -> DataFrame:
    """Maximal runs of missing seq values between each recording's least and greatest seq."""
    w = Window.partitionBy("recording_id").orderBy("seq")
    prev = F.lag("seq").over(w)
    return (packets.select("recording_id", "seq", prev.alias("_prev"))
            .filter(F.col("seq") - F.col("_prev") > 1)
            .select("recording_id", (F.col("_prev") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end"))
            .withColumn("gap_len", F.col("gap_end") - F.col("gap_start") + 1))


def loudness(clips: DataFrame) -> DataFrame:
    """``(recording_id, peak, rms)`` of each clip's 16-bit samples; null for a clip without any."""
    def measure(batches):
        for batch in batches:
            rows = [np.frombuffer(pcm.as_buffer() or b"", "<i2").astype(np.float64) for pcm in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(np.abs(r).max()) if len(r) else None for r in rows], pa.int32()),
                 pa.array([float(np.sqrt(np.mean(r * r))) if len(r) else None for r in rows], pa.float64())],
                names=["recording_id", "peak", "rms"])

    return clips.select("recording_id", "pcm").mapInArrow(measure, "recording_id long, peak int, rms double")


def clip_names(recording_ids: DataFrame, existing_files: DataFrame, prefix: str = CLIP_PREFIX) -> DataFrame:
    """Give each recording the lowest free positive index not taken by an existing file.

    An index ``i`` is taken when ``<prefix>_<i>.wav`` (decimal, no leading zeros)
    is an existing file name. Recordings, in ascending id, take the free indexes
    in ascending order. With the taken indexes sorted as ``t_1 < t_2 < ...``,
    the r-th free index is ``r`` plus the number of ``j`` with ``t_j - j < r``,
    so both sides are ranked with a distributed running count and merged in one
    more sorted pass instead of probing candidate indexes one at a time.
    """
    pattern = f"^{prefix}_([1-9][0-9]*)\\.wav$"
    taken = (existing_files.select(F.regexp_extract("file_name", pattern, 1).alias("_d"))
             .filter(F.col("_d") != "")
             .select(F.col("_d").cast("decimal(38,0)").alias("t")).filter(F.col("t").isNotNull()).distinct())
    taken = dense_rank_global(taken, "t", "j")
    recs = dense_rank_global(recording_ids.select("recording_id").distinct(), "recording_id", "r")
    # Taken index j shifts every recording with r > t_j - j; it is sorted just before r = t_j - j + 1.
    events = (taken.select(F.lit(None).cast("long").alias("recording_id"),
                           (F.col("t") - F.col("j") + 1).alias("key"), F.lit(0).alias("kind"),
                           F.col("j").cast("decimal(38,0)").alias("j"))
              .unionByName(recs.select("recording_id", F.col("r").cast("decimal(38,0)").alias("key"),
                                       F.lit(1).alias("kind"), F.lit(None).cast("decimal(38,0)").alias("j"))))
    shifted = running_total(events, ["key", "kind", "j"], F.when(F.col("kind") == 0, 1).otherwise(0).cast("long"),
                            "n_before")
    return (shifted.filter(F.col("kind") == 1)
            .select("recording_id", (F.col("key") + F.col("n_before")).cast("long").alias("clip_index"))
            .withColumn("file_name", F.format_string(f"{prefix}_%d.wav", F.col("clip_index"))))

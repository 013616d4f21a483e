"""Clips cut from the whole packet log in arrival order, as one listening socket would.

A single socket does not tell recordings apart: it takes datagrams in arrival
order, keeps adding them to the current clip while the clip holds under 156
frames of bytes, then starts the next clip with the next datagram. Clip
boundaries therefore depend on every earlier packet, a sequential scan.

The scan is split across tasks without passing the log through one place:

1. the log is range-partitioned on the arrival order into blocks;
2. each block, on its own, computes for every packet the start of the next
   clip if a clip started there, and from that (backwards) how many clips a
   start at that packet leads to within the block and how full the clip open
   at the block's end would be. Only the packets near the block's start can be
   its first clip start, so it reports just those, plus its byte total;
3. the driver walks the blocks in order over these summaries (a few rows per
   block) to find where each block's first clip starts and how many clips come
   before it;
4. each block labels its packets with a clip number and an offset inside the
   clip, and the clips are assembled by a group per clip (bounded in size).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.operators.packets import CLIP_BYTES, FRAME_BYTES, SAMPLE_RATE, SAMPLES_PER_FRAME, TARGET_FRAMES
from vesta.session import checkpoint_root
from vesta.sources.packets import RECEIVE_BYTES

# The per-block functions are shipped to Python workers by value, so workers
# do not need this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["_arrival_file_time", "_arrival_file", "_arrival_row"]
NO_CLIP = -1  # in place of the bytes of an open clip, which may be 0
SUMMARY_SCHEMA = "block int, i long, offset long, n_bytes long, end_fill long, n_starts long"


def arrival_order(df: DataFrame) -> DataFrame:
    """Add the landing order of each row: file time, file path, row within the file."""
    return df.select("*", F.col("_metadata.file_modification_time").alias("_arrival_file_time"),
                     F.col("_metadata.file_path").alias("_arrival_file"),
                     F.col("_metadata.row_index").alias("_arrival_row"))


def _chain(lengths: np.ndarray):
    """Local offsets, next clip start for a start at each packet, and clips/fill from each start."""
    n = len(lengths)
    offset = np.zeros(n, dtype=np.int64)
    if n > 1:
        offset[1:] = np.cumsum(lengths)[:-1]
    total = int(lengths.sum())
    nxt = np.searchsorted(offset, offset + CLIP_BYTES, side="left")
    end_fill = np.zeros(n, dtype=np.int64)
    n_starts = np.zeros(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j < n:
            end_fill[i] = end_fill[j]
            n_starts[i] = 1 + n_starts[j]
        else:
            fill = total - offset[i]
            end_fill[i] = NO_CLIP if fill >= CLIP_BYTES else fill
            n_starts[i] = 1
    return offset, nxt, end_fill, n_starts, total


def _block_frame(batches) -> pd.DataFrame | None:
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    return pd.concat(frames, ignore_index=True).sort_values(ORDER, kind="stable").reset_index(drop=True)


def _summaries(batches):
    pdf = _block_frame(batches)
    if pdf is None:
        return
    block = int(pdf["_block"].iloc[0])
    lengths = pdf["n_bytes"].to_numpy(dtype=np.int64)
    offset, _, end_fill, n_starts, total = _chain(lengths)
    cand = np.nonzero(offset <= CLIP_BYTES + RECEIVE_BYTES)[0]
    out = pd.DataFrame({"block": block, "i": cand.astype(np.int64), "offset": offset[cand],
                        "n_bytes": lengths[cand], "end_fill": end_fill[cand], "n_starts": n_starts[cand]})
    summary = pd.DataFrame({"block": [block], "i": [-1], "offset": [len(lengths)], "n_bytes": [total],
                            "end_fill": [0], "n_starts": [0]})
    yield pd.concat([out, summary], ignore_index=True)


def _stitch(rows) -> dict[int, tuple[int, int, int]]:
    """Per block: (first clip start or -1, fill of the clip open at its start, clips started before it)."""
    blocks: dict[int, dict] = {}
    for r in rows:
        b = blocks.setdefault(r["block"], {"cands": {}})
        if r["i"] < 0:
            b["n"], b["total"] = r["offset"], r["n_bytes"]
        else:
            b["cands"][r["i"]] = (r["offset"], r["n_bytes"], r["end_fill"], r["n_starts"])
    plan, fill, before = {}, NO_CLIP, 0
    for block in sorted(blocks):
        b = blocks[block]
        n, cands = b["n"], b["cands"]
        if fill == NO_CLIP:
            e = 0
        else:
            e = next((i + 1 for i in sorted(cands) if fill + cands[i][0] + cands[i][1] >= CLIP_BYTES), None)
        if e is None:
            plan[block] = (-1, fill, before)
            fill += b["total"]
            continue
        plan[block] = (e, fill, before)
        if e >= n:
            fill = NO_CLIP
            continue
        _, _, end_fill, n_starts = cands[e]
        before += n_starts
        fill = end_fill
    return plan


def _labeller(plan):
    def label(batches):
        pdf = _block_frame(batches)
        if pdf is None:
            return
        e, fill, before = plan[int(pdf["_block"].iloc[0])]
        lengths = pdf["n_bytes"].to_numpy(dtype=np.int64)
        n = len(lengths)
        offset, nxt, _, _, _ = _chain(lengths)
        clip = np.empty(n, dtype=np.int64)
        pos = np.empty(n, dtype=np.int64)
        upto = n if e < 0 else min(e, n)
        clip[:upto] = before - 1
        pos[:upto] = fill + offset[:upto]
        i, k = (e, before) if e >= 0 else (n, before)
        while i < n:
            j = int(nxt[i])
            clip[i:j] = k
            pos[i:j] = offset[i:j] - offset[i]
            k += 1
            i = j
        yield pdf.assign(clip_no=clip + 1, clip_offset=pos).drop(columns=["_block"])
    return label


def arrival_clips(packets: DataFrame, blocks: int | None = None) -> DataFrame:
    """Clips cut from the log in landing order, mixing senders and recordings.

    ``packets`` is the packet scan (payload already capped) with the arrival
    columns of :func:`arrival_order`. One row per clip, numbered from 1.
    """
    spark = packets.sparkSession
    checkpoint_root(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (packets.select(*ORDER, "recording_id", "sender", "payload",
                             F.length("payload").cast("long").alias("n_bytes"))
              .repartitionByRange(n, *ORDER)
              .withColumn("_block", F.spark_partition_id())
              .checkpoint(eager=True))
    rows = ranged.select("_block", *ORDER, "n_bytes").mapInPandas(_summaries, SUMMARY_SCHEMA).collect()
    plan = _stitch(rows)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in ranged.schema.fields if f.name != "_block"]
                       + ["clip_no long", "clip_offset long"])
    labelled = ranged.mapInPandas(_labeller(plan), schema)
    limit = F.floor(F.col("_clip_bytes") / FRAME_BYTES) * FRAME_BYTES
    keep = F.greatest(F.lit(0), F.least(F.col("n_bytes"), limit - F.col("clip_offset")))
    per_clip = (labelled
                .withColumn("_clip_bytes", F.sum("n_bytes").over(Window.partitionBy("clip_no")))
                .withColumn("piece", F.substring("payload", F.lit(1), keep.cast("int"))))
    return (per_clip.groupBy("clip_no")
            .agg(F.count(F.lit(1)).alias("n_packets"),
                 F.size(F.collect_set("recording_id")).cast("long").alias("n_recordings"),
                 F.size(F.collect_set("sender")).cast("long").alias("n_senders"),
                 F.first("_clip_bytes").alias("_bytes"),
                 F.expr("listagg(piece) WITHIN GROUP (ORDER BY clip_offset, _arrival_file_time, _arrival_file, "
                        "_arrival_row)").alias("pcm"))
            .withColumn("n_frames", F.floor(F.col("_bytes") / FRAME_BYTES).cast("int"))
            .select("clip_no", "n_packets", "n_recordings", "n_senders", "n_frames",
                    (F.col("n_frames") * SAMPLES_PER_FRAME / SAMPLE_RATE).alias("duration_s"),
                    (F.col("n_frames") >= TARGET_FRAMES).alias("complete"),
                    (F.col("_bytes") - F.col("n_frames") * FRAME_BYTES).alias("bytes_dropped"), "pcm"))

"""Recordings taken from a packet stream, each handed on once, with bounded state.

The state of a recording is its distinct packets in seq order up to the clip
cut: a packet is kept while the bytes of the kept packets before it total
under one clip. A packet beyond the cut can never be consumed, since packets
that arrive later only add bytes in front of it, so it is dropped; the state
therefore never exceeds one clip plus one packet.

Senders count packets from 0. Once the kept packets have no gap and fill a clip,
no later packet can change it: the recording is closed and its packets are handed
on, and only a mark stays behind that makes later packets void. Recordings with
lost packets or too few of them stay open until the input ends; ``open_packets``
then reads them from the state.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vesta.operators.packets import CLIP_BYTES
from vesta.sources.packets import scan_packets

# The state function is shipped to Python workers by value, so workers do not
# need this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKET_SCHEMA = "recording_id long, seq long, ts timestamp, sender string, payload binary"
STATE_SCHEMA = "closed boolean, packets array<struct<seq: long, ts: timestamp, sender: string, payload: binary>>"


def _update(key, batches, state):
    closed, packets = state.get if state.exists else (False, [])
    if closed:
        return
    kept = {int(p["seq"]): {"ts": p["ts"], "sender": p["sender"], "payload": bytes(p["payload"])} for p in packets}
    for batch in batches:
        for seq, ts, sender, payload in zip(batch["seq"], batch["ts"], batch["sender"], batch["payload"]):
            kept.setdefault(int(seq), {"ts": None if pd.isna(ts) else ts.to_pydatetime(),
                                       "sender": None if pd.isna(sender) else sender, "payload": bytes(payload)})
    packets, total = [], 0
    for seq in sorted(kept):
        if total >= CLIP_BYTES:
            break
        packets.append({"seq": seq, **kept[seq]})
        total += len(kept[seq]["payload"])
    if total >= CLIP_BYTES and packets[-1]["seq"] == len(packets) - 1:
        state.update((True, []))
        yield pd.DataFrame([{"recording_id": int(key[0]), **p} for p in packets])
    else:
        state.update((False, packets))


def closed_packets(packets: DataFrame) -> DataFrame:
    """Per micro-batch, the consumed packets of every recording whose clip became final in it."""
    return (scan_packets(packets).select("recording_id", "seq", "ts", "sender", "payload").groupBy("recording_id")
            .applyInPandasWithState(_update, PACKET_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))


def open_packets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The packets kept for recordings that a stopped stream left open."""
    states = spark.read.format("statestore").load(checkpoint)
    return (states.where("not value.groupState.closed")
            .select(F.col("key.recording_id").alias("recording_id"), F.explode("value.groupState.packets").alias("p"))
            .select("recording_id", "p.*"))

"""The landed packet log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The receive size of one datagram read; longer payloads are truncated to it.
RECEIVE_BYTES = 8192


def scan_packets(df: DataFrame, receive_bytes: int = RECEIVE_BYTES) -> DataFrame:
    """Cap every payload at the receive size; keep the stored length (other columns pass through)."""
    extra = [c for c in df.columns if c.startswith("_arrival")]
    return df.select(
        "recording_id", "seq", "ts", "sender", *extra,
        F.substring("payload", 1, receive_bytes).alias("payload"),
        F.length("payload").cast("long").alias("n_bytes_received"),
    )

"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as DDL strings. Reading with a schema skips inference and
# prunes columns at the Parquet scan.
SCHEMAS = {
    "faq_entries": "faq_id long, question string, answer string, link string, "
                   "topic string, updated_at timestamp",
    "user_questions": "query_id long, session_id long, channel string, asked_at timestamp, "
                      "received_at timestamp, text string",
    "transcripts": "recording_id long, recognized_at timestamp, text string",
    "fallback_replies": "request_id long, attempt int, replied_at timestamp, answer string, "
                        "error string",
    "graph_edges": "src string, dst string",
    "edge_lines": "line_no long, line string",
    "audio_packets": "recording_id long, seq long, ts timestamp, sender string, payload binary",
    "ppr_sources": "source string, note string",
    "rank_requests": "rank_id long, source string, requested_at timestamp",
    "clip_files": "file_name string, size_bytes long, modified_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

import datetime
import os

import duckdb
import pandas as pd
import pytest

from vesta.plans import faq, graph, packets

CASES = [
    ("sender_packet_summary", packets.sender_packet_summary, packets.SENDER_PACKET_SUMMARY_SQL),
    ("recording_summary", packets.recording_summary, packets.RECORDING_SUMMARY_SQL),
    ("packet_seq_gaps", packets.packet_seq_gaps, packets.PACKET_SEQ_GAPS_SQL),
    ("node_degrees", graph.node_degrees, graph.NODE_DEGREES_SQL),
    ("dangling_nodes", graph.dangling_nodes, graph.DANGLING_NODES_SQL),
    ("graph_nodes", graph.graph_nodes, graph.GRAPH_NODES_SQL),
    ("faq_csv_scan", faq.faq_csv_scan, faq.FAQ_CSV_SCAN_SQL),
    ("drop_incomplete", faq.drop_incomplete, faq.DROP_INCOMPLETE_SQL),
    ("valid_queries", faq.valid_queries, faq.VALID_QUERIES_SQL),
    ("question_volume_daily", faq.question_volume_daily, faq.QUESTION_VOLUME_DAILY_SQL),
    ("transcript_failure_daily", faq.transcript_failure_daily, faq.TRANSCRIPT_FAILURE_DAILY_SQL),
]
TABLES = ["audio_packets", "graph_edges", "faq_entries", "user_questions", "transcripts"]


def _normal(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, datetime.date) and not isinstance(v, datetime.datetime)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    rows = [tuple(None if pd.isna(v) else (int(v) if hasattr(v, "is_integer") and float(v).is_integer()
                                            and not isinstance(v, pd.Timestamp) else v) for v in r)
            for r in out.itertuples(index=False)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(sql).df()
    got = job(spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _normal(got) == _normal(expected)

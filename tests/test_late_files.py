"""Streams over tables whose files land late and out of order, and the responses they render."""

import json
import os
import time

import pytest

from vesta.plans import faq, streams
from vesta.operators.routing import latest_replies
from vesta.streaming.sinks import KeyedTable, run_available


@pytest.fixture
def split_tables(spark, data_root, tmp_path):
    """The small tables, with questions and transcripts to be landed in three parts, newest part first."""
    source, folder = f"{data_root}/sf0.001", tmp_path / "tables"
    folder.mkdir()
    for name in ("faq_entries", "fallback_replies"):
        os.symlink(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    parts = {}
    for name, at in (("user_questions", "received_at"), ("transcripts", "recognized_at")):
        rows = spark.read.parquet(f"{source}/{name}.parquet").orderBy(at).toPandas()
        size = len(rows) // 3 + 1
        parts[name] = [rows.iloc[i:i + size + 5] for i in (2 * size, 0, size)]  # five rows of each part repeat
        (folder / f"{name}.parquet").mkdir()
    return str(folder), parts


def land(folder, name, part, number):
    part.to_parquet(f"{folder}/{name}.parquet/part-{number}.parquet", coerce_timestamps="us")
    time.sleep(0.02)


@pytest.mark.parametrize("name, start, batch, key", [
    ("user_questions", streams.start_answer_stream, faq.answer_questions, "query_id"),
    ("transcripts", streams.start_voice_stream, faq.voice_request_responses, "recording_id")])
def test_late_files_lose_no_rows(spark, split_tables, tmp_path, name, start, batch, key):
    folder, parts = split_tables
    index = streams.saved_index(spark, folder, str(tmp_path / "index"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    land(folder, name, parts[name][0], 0)
    land(folder, name, parts[name][1], 1)
    run_available(start(spark, folder, index, out, checkpoint))
    land(folder, name, parts[name][2], 2)
    run_available(start(spark, folder, index, out, checkpoint))
    expected = batch(spark, folder)
    columns = [c for c in expected.columns if c != "similarity_score"]
    got = KeyedTable(spark, out, [key]).read().select(*columns).collect()
    assert sorted(map(str, got)) == sorted(map(str, expected.select(*columns).collect())) and got


def test_prompts_are_written_once(spark, split_tables, tmp_path):
    """Questions and recordings land in turn, with repeats; each weak one gives one prompt."""
    folder, parts = split_tables
    index = streams.saved_index(spark, folder, str(tmp_path / "index"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for number in range(3):
        land(folder, "user_questions", parts["user_questions"][number], number)
        land(folder, "transcripts", parts["transcripts"][-number], number)
        run_available(streams.start_prompt_stream(spark, folder, index, out, checkpoint))
    got = spark.read.parquet(out).drop("batch_id").collect()
    typed = {(r.request_id, "query", r.prompt) for r in faq.fallback_requests(spark, folder).collect()}
    assert {tuple(r) for r in got if r.kind == "query"} == typed and typed
    spoken = faq.voice_request_responses(spark, folder).where("status = 'success' and route != 'faq'").collect()
    assert {r.request_id for r in got if r.kind == "recording"} == {r.recording_id for r in spoken} and spoken
    assert len(got) == len({(r.request_id, r.kind) for r in got})


def test_keyed_table_reads_only_its_base_and_newer_batches(spark, tmp_path):
    """Replies in random order with repeats: the highest attempt wins, whatever was compacted before it."""
    table = KeyedTable(spark, str(tmp_path / "t"), ["request_id"], "attempt", compact_after=2)
    schema = "request_id long, attempt int, answer string, error string"
    batches = [[(1, 2, "b", None), (2, 1, None, "e")], [(1, 1, "a", None)], [(2, 2, "", None)], [(4, 1, "d", None)], [(3, 1, None, None)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            table.write(spark.createDataFrame(rows, schema), number)
    assert sorted(map(tuple, table.read().collect())) == [(1, 2, "b", None), (2, 2, "", None), (3, 1, None, None), (4, 1, "d", None)]
    everything = spark.createDataFrame(sum(batches, []), schema)
    assert sorted(latest_replies(table.read()).collect()) == sorted(latest_replies(everything).collect())
    base, last, newer = table._parts()
    assert (base.count(), last, newer.count()) == (3, 3, 1)


def test_reply_upserts_equal_the_merged_answers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = streams.fallback_reply_upsert(spark, folder)
    typed = faq.merge_fallback(spark, folder).selectExpr("query_id as request_id", "route", "answer", "link")
    spoken = faq.voice_request_responses(spark, folder).where("status = 'success'").selectExpr(
        "recording_id as request_id", "route", "answer", "link")
    assert sorted(map(str, rows.drop("similarity_score").collect())) == sorted(map(str, typed.unionByName(spoken).collect()))


def test_responses_are_written(spark, tmp_path):
    voice = spark.createDataFrame([  # made up for the test: one row of each outcome
        (1, "error", "not recognised", None, None, None, None, None, None),
        (2, "success", None, "faq", "ho khan", "Ho khan?", "Uống nước", "l", 0.9),
        (3, "success", None, "fallback", "abc", "abc", "xyz", "", 0.0),
        (4, "success", None, "pending", "", "Ho?", "a", "l", 0.1)],
        "recording_id long, status string, message string, route string, input_question string, matched_question string, "
        "answer string, link string, similarity_score double")
    out = str(tmp_path / "responses")
    faq.write_responses(voice, out)
    lines = [json.loads(r.value) for r in spark.read.text(f"{out}/lines").collect()]
    assert sorted(x["status"] for x in lines) == ["error", "success", "success", "success"]
    assert {"status": "error", "message": "not recognised"} in lines
    assert {r.request_id for r in spark.read.parquet(f"{out}/prompts").collect()} == {3, 4}


def test_daily_reports_use_utc_days(spark, data_root):
    reports = (faq.question_volume_daily, faq.transcript_failure_daily)
    expected = [sorted(map(str, report(spark, f"{data_root}/sf0.001").collect())) for report in reports]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        assert [sorted(map(str, report(spark, f"{data_root}/sf0.001").collect())) for report in reports] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

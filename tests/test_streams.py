import datetime as dt
import random

import pytest

from vesta.plans import packets, streams
from vesta.streaming.recorder import Recorder
from vesta.streaming.sinks import run_available
from vesta.streaming.sources import table_stream

SCHEMA = "recording_id long, seq long, ts timestamp, sender string, payload binary"


def _log(spark, folder):
    """Made-up packet log landed out of seq order, with repeats, a late packet and odd sizes."""
    rnd = random.Random(11)
    rows = []
    for rid, n, size in [(1, 200, 2048), (2, 30, 1000), (3, 170, 4096)]:
        for seq in range(n):
            payload = bytes(rnd.randrange(256) for _ in range(size if seq % 7 else size // 2))
            rows.append((rid, seq, dt.datetime(2026, 4, 1) + dt.timedelta(milliseconds=64 * seq), "10.0.0.2:4210",
                         payload))
    rows += rows[::13]                       # repeated deliveries
    rnd.shuffle(rows)
    late = [r for r in rows if r[0] == 1 and r[1] == 3]
    rows = [r for r in rows if not (r[0] == 1 and r[1] == 3)] + late      # lands at the end
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/audio_packets.parquet")
    spark.createDataFrame([("audio_1.wav", 10, dt.datetime(2026, 1, 1))],
                          "file_name string, size_bytes long, modified_at timestamp") \
        .write.parquet(f"{folder}/clip_files.parquet")


def test_clip_stream_equals_batch(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _log(spark, folder)
    got = {r.recording_id: tuple(r) for r in streams.assemble_clips_stream(spark, folder).collect()}
    cols = streams.assemble_clips_stream(spark, folder).columns
    exp = {r.recording_id: tuple(r) for r in packets.assemble_clips(spark, folder).select(*cols).collect()}
    assert got == exp and len(got) == 3


def test_size_audit_stream_equals_batch(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _log(spark, folder)
    got = sorted(tuple(r) for r in streams.packet_size_audit_stream(spark, folder).collect())
    exp = sorted(tuple(r) for r in packets.packet_size_audit(spark, folder).collect())
    assert got == exp and got


def test_recorder_stores_each_clip_once(spark, tmp_path, monkeypatch):
    """Packets land in three parts, with a failure, a restart, an early end of input and packets after it."""
    folder, out, checkpoint = str(tmp_path / "tables"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _log(spark, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log/audio_packets.parquet"))
    late = "recording_id = 3 and seq = 5"

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/audio_packets.parquet")

    def recorder():
        files = spark.createDataFrame([("audio_2.wav",)], "file_name string")
        return Recorder(spark, files, out)

    def run():
        run_available(recorder().start(table_stream(spark, folder, "audio_packets"), checkpoint))
        return {r.recording_id: (r.file_name, r.n_frames) for r in recorder().read("clips").collect()}

    land(log.where("recording_id = 1 and seq < 100"))
    land(log.where("recording_id = 1 and seq >= 100"))
    with monkeypatch.context() as broken:  # the names are given, then the clips are lost
        broken.setattr("vesta.streaming.recorder.pk.clips", lambda offsets: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    assert [r.file_name for r in recorder().names().collect()] == ["audio_1.wav"]
    assert run() == {1: ("audio_1.wav", 156)}
    land(log.where("recording_id != 1").where(f"not ({late})"))
    land(log.where("recording_id = 1"))
    assert run() == {1: ("audio_1.wav", 156)}  # one recording is too short and the other has a gap
    recorder().finish(checkpoint)
    ended = {r.recording_id: r for r in recorder().read("clips").collect()}
    assert {r.file_name for r in ended.values()} == {"audio_1.wav", "audio_3.wav", "audio_4.wav"}
    land(log.where(late))
    run()
    recorder().finish(checkpoint)
    after = recorder().read("clips").collect()
    assert len(after) == 3 and all(r == ended[r.recording_id] for r in after)


def test_live_recorder_equals_batch_clips_and_names(spark, data_root):
    folder = f"{data_root}/sf0.001"
    live = streams.live_recorder_run(spark, folder).collect()
    columns = ["recording_id", "n_frames", "duration_s", "complete", "pcm"]
    assert sorted(tuple(r[c] for c in columns) for r in live) == sorted(
        map(tuple, packets.assemble_clips(spark, folder).select(*columns).collect()))
    assert sorted(r.file_name for r in live) == sorted(r.file_name for r in packets.number_clips(spark, folder).collect())

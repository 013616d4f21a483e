import math
import random
import struct

from vesta.operators import packets as pk
from vesta.plans import packets
from vesta.sources.packets import scan_packets

SCHEMA = "recording_id long, seq long, ts timestamp, sender string, payload binary"


def _rows():
    """Made-up packet log: odd sizes, repeats, gaps, empty and oversized payloads, null ts/sender."""
    rnd = random.Random(7)
    rows = []
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    sizes = {1: [2048] * 170, 2: [1000] * 400, 3: [4096, 9000, 0, 1, 2047, 8192, 3] * 30, 4: [2048] * 20}
    for rid, ss in sizes.items():
        for seq, n in enumerate(ss):
            if rid == 4 and seq in (5, 6, 11):
                continue                                  # lost packets
            payload = bytes(rnd.randrange(256) for _ in range(n))
            ts = None if seq == 3 else t0 + dt.timedelta(milliseconds=64 * seq + rid)
            sender = None if seq == 2 else ("10.0.0.2:4210" if seq % 3 else f"10.1.0.{rid}:5000")
            rows.append((rid, seq, ts, sender, payload))
            if seq % 17 == 0:
                rows.append((rid, seq, ts, sender, payload))   # delivered twice
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    by = {}
    for rid, seq, ts, sender, payload in rows:
        by.setdefault(rid, {})[seq] = (ts, sender, payload[:8192])
    frames, clips, warns, prog = {}, {}, set(), {}
    for rid, d in by.items():
        seqs = sorted(d)
        allb = b"".join(d[s][2] for s in seqs)
        for k in range(len(allb) // 2048):
            frames[(rid, k + 1)] = allb[k * 2048:(k + 1) * 2048]
        buf, n, used = b"", 0, []
        for s in seqs:
            if len(buf) >= 319488:
                break
            before = len(buf)
            buf += d[s][2]
            n += 1
            used.append((s, before, len(buf)))
            if len(d[s][2]) != 2048:
                warns.add((rid, s, d[s][1], len(d[s][2])))
        nf = len(buf) // 2048
        clips[rid] = (n, nf, buf[:nf * 2048], len(buf) - nf * 2048, nf >= 156)
        t_first = min(d[s][0] for s, _, _ in used if d[s][0] is not None)
        for k in range(10, nf + 1, 10):
            s = next(s for s, b0, b1 in used if b0 < k * 2048 <= b1)
            ts = d[s][0]
            prog[(rid, k)] = None if ts is None else (ts - t_first).total_seconds()
    return frames, clips, warns, prog


def _offsets(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return pk.with_offsets(pk.distinct_packets(scan_packets(df)))


def test_frames_and_clips_match_byte_concatenation(spark):
    rows = _rows()
    frames, clips, warns, prog = _brute(rows)
    off = _offsets(spark, rows)
    got_frames = {(r.recording_id, r.frame_no): bytes(r.pcm) for r in pk.frames(off).collect()}
    assert got_frames == frames
    got_clips = {r.recording_id: (r.n_packets, r.n_frames, bytes(r.pcm), r.bytes_dropped, r.complete)
                 for r in pk.clips(off).collect()}
    assert got_clips == clips
    assert got_clips[2][:2] == (320, 156) and got_clips[2][3] == 512


def test_warnings_and_progress(spark):
    rows = _rows()
    _, _, warns, prog = _brute(rows)
    off = _offsets(spark, rows)
    got = {(r.recording_id, r.seq, r.sender, r.n_bytes) for r in pk.size_warnings(off).collect()}
    assert got == warns
    got_prog = {(r.recording_id, r.frames_done): r.elapsed_s for r in pk.progress(off).collect()}
    assert got_prog.keys() == prog.keys()
    for k, v in prog.items():
        assert (v is None and got_prog[k] is None) or abs(got_prog[k] - v) < 1e-9


def test_seq_gaps(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = {tuple(r) for r in pk.seq_gaps(pk.distinct_packets(scan_packets(df))).collect()}
    assert got == {(4, 5, 6, 2), (4, 11, 11, 1)}


def test_scan_caps_payload(spark):
    df = spark.createDataFrame([(1, 0, None, None, b"x" * 9000)], SCHEMA)
    r = scan_packets(df).first()
    assert len(r.payload) == 8192 and r.n_bytes_received == 9000


def test_clip_names_skip_taken_indexes(spark):
    files = spark.createDataFrame(
        [(n,) for n in ["audio_1.wav", "audio_2.wav", "audio_4.wav", "audio_007.wav", "Audio_3.wav",
                        "audio_5.wav.part", "audio_-6.wav", "answer_3.mp3", "audio_0.wav", "audio_٣.wav"]],
        "file_name string")
    recs = spark.createDataFrame([(30,), (10,), (20,), (10,), (40,)], "recording_id long")
    got = {r.recording_id: (r.clip_index, r.file_name) for r in pk.clip_names(recs, files).collect()}
    assert got == {10: (3, "audio_3.wav"), 20: (5, "audio_5.wav"), 30: (6, "audio_6.wav"),
                   40: (7, "audio_7.wav")}


def test_clip_names_brute_force(spark):
    rnd = random.Random(3)
    taken = sorted(rnd.sample(range(1, 400), 150))
    files = spark.createDataFrame([(f"audio_{t}.wav",) for t in taken], "file_name string")
    recs = spark.createDataFrame([(i * 3,) for i in range(300)], "recording_id long")
    exp, i = {}, 0
    for rid in range(0, 900, 3):
        i += 1
        while i in taken:
            i += 1
        exp[rid] = i
    got = {r.recording_id: r.clip_index for r in pk.clip_names(recs, files).collect()}
    assert got == exp


def _socket_clips(rows):
    """Brute force: one socket reading every packet in landing order."""
    out, buf, n, recs = [], b"", 0, set()
    for rid, _, _, _, payload in rows:
        buf += payload[:8192]
        n += 1
        recs.add(rid)
        if len(buf) >= 319488:
            nf = len(buf) // 2048
            out.append((n, len(recs), nf, buf[:nf * 2048], len(buf) - nf * 2048))
            buf, n, recs = b"", 0, set()
    if n:
        nf = len(buf) // 2048
        out.append((n, len(recs), nf, buf[:nf * 2048], len(buf) - nf * 2048))
    return out


def test_arrival_order_clips_match_one_socket(spark, tmp_path):
    from vesta.operators.arrival import arrival_clips, arrival_order
    rows = _rows()
    path = str(tmp_path / "log.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    exp = _socket_clips(rows)
    landed = spark.read.schema(SCHEMA).parquet(path)
    for blocks in (1, 3, 16):
        got = arrival_clips(scan_packets(arrival_order(landed)), blocks=blocks).orderBy("clip_no").collect()
        assert [r.clip_no for r in got] == list(range(1, len(exp) + 1))
        assert [(r.n_packets, r.n_recordings, r.n_frames, bytes(r.pcm), r.bytes_dropped) for r in got] == exp


def test_arrival_order_clips_with_empty_packets(spark, tmp_path):
    """Blocks may end with a clip that so far holds empty packets only; all payloads are made up for the test."""
    from vesta.operators.arrival import arrival_clips, arrival_order
    rnd = random.Random(5)
    rows = [(i % 3, i, None, "a:1", bytes(rnd.choice([0, 0, 0, 0, 8192]))) for i in range(260)]
    path = str(tmp_path / "log.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    exp = [c[0] for c in _socket_clips(rows)]
    landed = spark.read.schema(SCHEMA).parquet(path)
    for blocks in (1, 7, 60, 130):
        got = arrival_clips(scan_packets(arrival_order(landed)), blocks=blocks).orderBy("clip_no").collect()
        assert [r.n_packets for r in got] == exp


def test_length_reports_do_not_shuffle_payloads(spark, data_root):
    for report in (packets.packet_size_audit, packets.recording_progress, packets.recording_summary):
        plan = report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        first_shuffle = plan.rindex("Exchange")
        assert "payload" not in plan[:first_shuffle], report.__name__


def test_loudness_and_outcomes_of_recordings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clips = {r.recording_id: r for r in packets.assemble_clips(spark, folder).collect()}
    got = {r.recording_id: r for r in packets.recording_quality_run(spark, folder).collect()}
    gated = {r.recording_id for r in spark.read.parquet(f"{folder}/transcripts.parquet").collect()}
    summary = {r.recording_id: r.n_missing for r in packets.recording_summary(spark, folder).collect()}
    assert set(got) == set(clips) | gated
    for i, r in got.items():
        assert (r.outcome is None) == (i not in gated) and (r.ranking_score is not None) == (r.outcome == "ok")
        if i not in clips:
            assert (r.n_frames, r.complete, r.n_missing, r.peak, r.rms) == (None,) * 5
            continue
        samples = struct.unpack(f"<{len(clips[i].pcm) // 2}h", clips[i].pcm)
        assert r.n_frames == clips[i].n_frames and r.n_missing == summary[i]
        if samples:
            assert r.peak == max(map(abs, samples))
            assert math.isclose(r.rms, math.sqrt(sum(x * x for x in samples) / len(samples)), rel_tol=1e-12)
        else:
            assert r.peak is None and r.rms is None

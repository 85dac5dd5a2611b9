"""Streaming jobs on a small made-up topic with known late-data behaviour.

The topic holds events at T0 + seconds (T0 = 2024-01-01 00:00:00 UTC); each
micro-batch is one broker hour.  Batch 2's event at 17 is accepted because
the late-event filter still uses batch 1's watermark; batch 3 drops the
event at 18 from both its windows and the event at 50 from [30, 60) only.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS
from logpulse.functions.codec import RECORD_SCHEMA
from logpulse.operators.decode import decode_records
from logpulse.operators.replay import replay_changelog, watermark_dropped_rows
from logpulse.plans import stream_jobs as SJ

T0 = 1704067200
UTC = dt.timezone.utc

# (batch, seconds after T0, level) of the made-up events.
EVENTS = [
    (0, 1, "INFO"), (0, 16, "ERROR"),
    (1, 20, "WARN"), (1, 100, "INFO"),
    (2, 17, "DEBUG"),
    (3, 18, "DEBUG"), (3, 50, "ERROR"), (3, 101, "INFO"),
]

# Emitted rows per batch: window start (s after T0) -> (debug, info, warn, error).
EXPECTED_CHANGELOG = {
    0: {-15: (0, 1, 0, 0), 0: (0, 1, 0, 1), 15: (0, 0, 0, 1)},
    1: {0: (0, 1, 1, 1), 15: (0, 0, 1, 1), 75: (0, 1, 0, 0), 90: (0, 1, 0, 0)},
    2: {0: (1, 1, 1, 1), 15: (1, 0, 1, 1)},
    3: {45: (0, 0, 0, 1), 75: (0, 2, 0, 0), 90: (0, 2, 0, 0)},
}


def _records(events, extra=()):
    rows = []
    for i, (batch, sec, level) in enumerate(events):
        broker = dt.datetime(2024, 1, 1, batch, 30, tzinfo=UTC) + dt.timedelta(seconds=i)
        payload = json.dumps({"timestamp": T0 + sec, "level": level,
                              "message": f"Sample {level} log"}).encode()
        rows.append((str(T0 + sec).encode(), payload, "server-logs", i % 3, i, broker, 0))
    rows.extend(extra)
    return rows


@pytest.fixture()
def topic_dir(spark):
    """A folder with a made-up ``log_messages`` table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(_records(EVENTS), RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "log_messages.parquet"))
    return folder


def _as_map(df, with_batch=True):
    out = {}
    cols = ["debug_count", "info_count", "warn_count", "error_count"]
    if with_batch:
        cols.append("batch_id")
    for r in df.select(*cols, (F.unix_seconds("window_start") - T0).alias("_s")).collect():
        counts = (r.debug_count, r.info_count, r.warn_count, r.error_count)
        if with_batch:
            out.setdefault(r.batch_id, {})[r._s] = counts
        else:
            out[r._s] = counts
    return out


def test_replay_changelog_matches_known_batches(spark, topic_dir):
    got = SJ.level_counts_replay_changelog(spark, topic_dir)
    assert _as_map(got) == EXPECTED_CHANGELOG


def test_batch_model_matches_the_stream(spark, topic_dir):
    events = decode_records(spark.read.parquet(os.path.join(topic_dir, "log_messages.parquet")))
    assert _as_map(replay_changelog(events)) == EXPECTED_CHANGELOG
    dropped = {r.batch_id: r.dropped_rows for r in watermark_dropped_rows(events).collect()}
    assert dropped == {0: 0, 1: 0, 2: 0, 3: 3}


def test_append_mode_emits_closed_windows_once(spark, topic_dir):
    got = SJ.append_mode_final_windows(spark, topic_dir)
    assert _as_map(got, with_batch=False) == {
        -15: (0, 1, 0, 0), 0: (1, 1, 1, 1), 15: (1, 0, 1, 1)}


def test_upsert_keeps_latest_revision(spark, topic_dir):
    got = SJ.latest_window_upsert(spark, topic_dir)
    latest = {}
    for batch in sorted(EXPECTED_CHANGELOG):
        for start, counts in EXPECTED_CHANGELOG[batch].items():
            latest[start] = (batch, counts)
    rows = {r["_s"]: (r.last_batch_id, (r.debug_count, r.info_count, r.warn_count,
                                          r.error_count))
            for r in got.select("last_batch_id", "debug_count", "info_count", "warn_count",
                                "error_count",
                                (F.unix_seconds("window_start") - T0).alias("_s")).collect()}
    assert rows == latest


def test_archive_files_stream_keeps_latest_revision(spark, tmp_path):
    # One made-up file per hour; the last one's event at 3 is too late for its windows.
    hours = [[(1, "INFO")], [(100, "ERROR")], [(2, "WARN")], [(3, "WARN"), (90, "DEBUG")]]
    lines = [(f"host/{hour}.jsonl", line, json.dumps({"timestamp": T0 + at, "level": level, "message": "m"}),
              dt.datetime.fromtimestamp(T0 + 3600 * hour, UTC))
             for hour, events in enumerate(hours) for line, (at, level) in enumerate(events, 1)]
    spark.createDataFrame(lines, "file_path string, line_no long, value string, file_modified timestamp"
                          ).write.parquet(str(tmp_path / "log_archive.parquet"))
    got = SJ.archive_file_stream_counts(spark, str(tmp_path)).select(
        (F.unix_seconds("window_start") - T0).alias("s"), "last_batch_id", *COUNT_COLUMNS).collect()
    assert sorted(map(tuple, got)) == [(-15, 2, 0, 1, 1, 0), (0, 2, 0, 1, 1, 0), (75, 3, 1, 0, 0, 1), (90, 3, 1, 0, 0, 1)]


def test_jdbc_append_keeps_every_revision_with_increasing_ids(spark, topic_dir):
    got = SJ.serving_jdbc_append(spark, topic_dir)
    assert _as_map(got) == EXPECTED_CHANGELOG
    rows = got.select("id", "batch_id").collect()
    assert len({r.id for r in rows}) == len(rows)
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append(r.id)
    batches = sorted(by_batch)
    for a, b in zip(batches, batches[1:]):
        assert max(by_batch[a]) < min(by_batch[b])


def test_fanout_writes_the_same_rows_to_both_sinks(spark, topic_dir):
    got = SJ.serving_fanout_two_sinks(spark, topic_dir)
    for sink in ("parquet", "jdbc"):
        assert _as_map(got.where(F.col("sink") == sink)) == EXPECTED_CHANGELOG


def test_log_and_continue_skips_only_the_failed_batch(spark, topic_dir):
    got = SJ.sink_failure_log_and_continue(spark, topic_dir, failing_batch=1)
    want = {b: rows for b, rows in EXPECTED_CHANGELOG.items() if b != 1}
    assert _as_map(got) == want


@pytest.mark.parametrize("failing_batch", [0, 2, 3])
def test_restart_recovers_without_lost_or_repeated_rows(spark, topic_dir, failing_batch):
    got = SJ.stream_restart_recovery(spark, topic_dir, failing_batch=failing_batch)
    assert got.count() == sum(len(v) for v in EXPECTED_CHANGELOG.values())
    assert _as_map(got) == EXPECTED_CHANGELOG


def test_time_bound_rejects_far_future_times_before_the_watermark(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up record whose time was sent in milliseconds, in batch 0.
    far = json.dumps({"timestamp": (T0 + 5) * 1000, "level": "INFO"}).encode()
    extra = [(b"x", far, "server-logs", 0, 99, dt.datetime(2024, 1, 1, 0, 45, tzinfo=UTC), 0)]
    spark.createDataFrame(_records(EVENTS, extra), RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "log_messages.parquet"))
    assert _as_map(SJ.level_counts_replay_time_bound(spark, folder)) == EXPECTED_CHANGELOG
    unbounded = _as_map(SJ.level_counts_replay_changelog(spark, folder))
    # Without the bound the far-future time lifts the watermark: batch 2's
    # late event and every window of batch 3 are dropped.
    assert 2 not in unbounded and 3 not in unbounded


def test_dashboard_refresh_equals_full_recomputation(spark, topic_dir):
    from logpulse.operators import serving as views

    got = SJ.dashboard_refresh_after_batch(spark, topic_dir)
    changelog = SJ.level_counts_replay_changelog(spark, topic_dir)
    for batch in sorted(EXPECTED_CHANGELOG):
        upto = changelog.where(F.col("batch_id") <= batch)
        want = {(r.level, r.log_count, r.percent)
                for r in views.level_distribution(upto, order_col="batch_id").collect()}
        have = {(r.level, r.log_count, r.percent)
                for r in got.where(F.col("batch_id") == batch).collect()}
        assert have == want, batch


def _all_windows(spark, topic_dir):
    from logpulse.operators.windows import level_counts

    events = decode_records(spark.read.parquet(os.path.join(topic_dir, "log_messages.parquet")))
    return {0: _as_map(level_counts(events), with_batch=False)}


@pytest.mark.parametrize("job", [SJ.stream_level_counts_app, SJ.run_until_terminated_app,
                                 SJ.processing_time_trigger])
def test_whole_topic_arrives_in_the_first_batch(spark, topic_dir, job):
    assert _as_map(job(spark, topic_dir)) == _all_windows(spark, topic_dir)


def test_console_prints_every_changed_window(spark, topic_dir, capfd):
    got = SJ.console_window_updates(spark, topic_dir)
    out = capfd.readouterr().out
    assert "Batch: 0" in out
    assert out.count("2024-01-01 00:0") >= got.count()


def test_stream_quarantine_and_decoded_table_split_every_record(spark, topic_dir):
    bad = [(None, b"not json", "server-logs", 1, 100,
            dt.datetime(2024, 1, 1, 0, 50, tzinfo=UTC), 0)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(_records(EVENTS, bad), RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "log_messages.parquet"))
    decoded = SJ.decode_stream_quarantine(spark, folder)
    assert decoded.count() == len(EVENTS)
    assert decoded.where("offset = 100").count() == 0


def test_raw_archive_keeps_bytes_once_after_a_rerun(spark, topic_dir):
    got = SJ.raw_topic_stream_archive(spark, topic_dir)
    assert got.count() == len(EVENTS)
    assert got.select("broker_date").distinct().count() == 1


def test_streamed_publishing_equals_batch_publishing(spark):
    from logpulse.functions.codec import ARCHIVE_LINE_SCHEMA

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = [dt.datetime(2025, 3, 3, h, 10, tzinfo=UTC) for h in (1, 1, 2, 5)]
    # Made-up archive lines: two files, a repeated file, a blank and a cut line.
    lines = [
        ("a/h-00.jsonl", 1, '{"timestamp": 1740963600.5, "level": "INFO", "message": "x"}', landed[0]),
        ("a/h-00.jsonl", 2, '{"timestamp": 1740963601, "level": "ERROR"}\r', landed[0]),
        ("a/h-00.jsonl", 3, "", landed[0]),
        ("a/g-00.jsonl", 1, '{"timestamp": 1740963602.25, "level": "warn"}', landed[1]),
        ("a/g-01.jsonl", 1, '{"timestamp": 1740967200.000001, "level": "DEBUG", "message": "é"}',
         landed[2]),
        ("retry/a/h-00.jsonl", 1, '{"timestamp": 1740963600.5, "level": "INFO", "message": "x"}',
         landed[3]),
        ("retry/a/h-00.jsonl", 2, '{"timestamp": 1740963601, "lev', landed[3]),
    ]
    spark.createDataFrame(lines, ARCHIVE_LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "log_archive.parquet"))
    batch = sorted(tuple(r) for r in SJ.archive_publish_topic(spark, folder).collect())
    streamed = sorted(tuple(r) for r in SJ.stream_publish_topic(spark, folder).collect())
    assert streamed == batch and len(batch) == 4
    keys = sorted(k for k, _ in batch)
    assert keys == ["1740963600.500000", "1740963600.500000", "1740963601.000000",
                    "1740967200.000001"]
    assert json.loads(dict(batch)["1740963601.000000"])["message"] == "Sample ERROR log"


def test_waiting_ends_when_one_of_two_live_queries_stops(spark):
    import threading
    import time

    from logpulse.streaming.counting import run_until_terminated
    live = [spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            .writeStream.format("noop").start() for _ in range(2)]
    try:
        threading.Timer(2, live[1].stop).start()
        began = time.time()
        run_until_terminated(spark, live)
        assert time.time() - began < 20 and live[0].isActive
    finally:
        for q in live:
            q.stop()


def test_stream_keeps_windows_before_1970(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up events around 1970 and in 1912, far older than a stream's first watermark.
    rows = [(None, json.dumps({"timestamp": at, "level": "INFO"}).encode(), "server-logs", 0, i,
             dt.datetime(2024, 1, 1, tzinfo=UTC), 0) for i, at in enumerate([-1_830_384_000.5, -46, -20, 0, 7])]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "log_messages.parquet"))
    got = SJ.stream_level_counts_app(spark, folder)
    assert _as_map(got) == _all_windows(spark, folder)
    assert len(_as_map(got)[0]) == 8


def test_a_bounded_replay_keeps_rejected_records_apart_without_a_second_scan(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up record whose time was sent in milliseconds.
    far = json.dumps({"timestamp": (T0 + 5) * 1000, "level": "INFO"}).encode()
    extra = [(b"x", far, "server-logs", 0, 99, dt.datetime(2024, 1, 1, 7, 45, tzinfo=UTC), 0)]
    spark.createDataFrame(_records(EVENTS, extra), RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "log_messages.parquet"))
    decoded, decode = [], SJ.decode_records
    monkeypatch.setattr(SJ, "decode_records", lambda records: decoded.append(records) or decode(records))
    replay = SJ.TopicReplay(spark, folder, "bounded", lead_bound="1 hour")
    assert replay.batches == 4
    assert [r.offset for r in spark.read.parquet(replay.quarantine).select("offset").collect()] == [99]
    # Only the rejected records are decoded again, for the quarantine.
    assert [frame.count() for frame in decoded] == [1]
    assert all("log_messages.parquet" not in f for frame in decoded for f in frame.inputFiles())


def test_the_batch_changelog_does_not_read_the_topic_again(spark, topic_dir):
    got = SJ.level_counts_replay_batch(spark, topic_dir)
    assert _as_map(got) == EXPECTED_CHANGELOG
    assert all("log_messages.parquet" not in f for f in got.inputFiles())

"""Payload decoding and encoding: dirty payloads, window edges and round trips."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.functions.codec import RECORD_SCHEMA
from logpulse.operators.decode import decode_records
from logpulse.operators.windows import assign_windows, level_counts
from logpulse.sinks.topic import encode_events

T0 = 1704067200
UTC = dt.timezone.utc

# Made-up payloads covering broken and odd shapes: (value, expected seconds
# after T0 or None, expected level).
DIRTY = [
    ('{"timestamp":1704067201.5,"level":"INFO","message":"a"}', 1.5, "INFO"),
    ('{"timestamp":1704067202,"level":"WARN"}', 2.0, "WARN"),
    ('{"timestamp":1704067203.0,"level":"info","message":"c"}', 3.0, "info"),
    ('{"timestamp":1704067204.0,"message":"d"}', 4.0, None),
    ('{"timestamp":1704067205.0,"level":"ERROR","message":"e","host":"h1"}', 5.0, "ERROR"),
    ('{"timestamp":"1704067206.0","level":"INFO","message":"f"}', None, "INFO"),
    ('{"level":"DEBUG","message":"g"}', None, "DEBUG"),
    ('{"timestamp":1704067207.0,"level":3,"message":"h"}', 7.0, "3"),
    ('{"Timestamp":1704067208.0,"level":"INFO","message":"i"}', None, "INFO"),
    ("not json", None, None),
    ("", None, None),
    (None, None, None),
    ('[{"timestamp":1704067209.0,"level":"INFO"}]', None, None),
    ('{"timestamp":"NaN","level":"INFO","message":"j"}', None, "INFO"),
    ('{"timestamp":1e30,"level":"INFO","message":"k"}', None, "INFO"),
    ('{"timestamp":1704067210.0,"level":"INFO"', None, None),
    (' {"timestamp":1704067211.25,"level":"INFO"}\r', 11.25, "INFO"),
    ('{\n  "timestamp": 1704067212.000001,\n  "level": "WARN"\n}', 12.000001, "WARN"),
]


def _records(spark, values):
    broker = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(None, None if v is None else v.encode(), "server-logs", 0, i, broker, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_dirty_payloads_decode_without_failing(spark):
    decoded = decode_records(_records(spark, [d[0] for d in DIRTY])).select(
        "offset", (F.unix_micros("event_time") - T0 * 1_000_000).alias("us"), "level")
    got = {r.offset: (r.us, r.level) for r in decoded.collect()}
    for i, (_, seconds, level) in enumerate(DIRTY):
        want_us = None if seconds is None else round(seconds * 1_000_000)
        assert got[i] == (want_us, level), DIRTY[i][0]


def test_dirty_payloads_count_in_two_windows(spark):
    counts = level_counts(decode_records(_records(spark, [d[0] for d in DIRTY[:16]])))
    got = {(r.ws, r.debug_count, r.info_count, r.warn_count, r.error_count)
           for r in counts.select((F.unix_seconds("window_start") - T0).alias("ws"),
                                  "debug_count", "info_count", "warn_count",
                                  "error_count").collect()}
    assert got == {(-15, 0, 1, 1, 1), (0, 0, 1, 1, 1)}


def test_invalid_utf8_becomes_replacement_characters(spark):
    raw = b'{"timestamp":1704067201.5,"level":"INFO","message":"\xff\xfe bad"}'
    rows = [(None, raw, "server-logs", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 0)]
    r = decode_records(spark.createDataFrame(rows, RECORD_SCHEMA)).first()
    assert r.message == "�� bad" and r.level == "INFO"


def test_window_edges_are_half_open_and_epoch_aligned(spark):
    values = [json.dumps({"timestamp": s, "level": "INFO"}) for s in (-1, 0, 15)]
    values.append('{"level":"INFO"}')
    windows = assign_windows(decode_records(_records(spark, values)))
    got = sorted((r.t, r.s, r.e) for r in windows.select(
        F.unix_seconds("event_time").alias("t"), F.unix_seconds("window_start").alias("s"),
        F.unix_seconds("window_end").alias("e")).collect())
    assert got == [(-1, -30, 0), (-1, -15, 15), (0, -15, 15), (0, 0, 30),
                   (15, 0, 30), (15, 15, 45)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(
    st.integers(min_value=-2_000_000_000_000_000, max_value=9_000_000_000_000_000_000),
    st.sampled_from(["DEBUG", "INFO", "WARN", "ERROR"]),
    st.one_of(st.none(), st.text(max_size=30))), min_size=1, max_size=20))
def test_encoding_round_trips(spark, events):
    df = spark.createDataFrame(
        [(i, us, lv, msg) for i, (us, lv, msg) in enumerate(events)],
        "id long, us long, level string, message string").select(
        "id", F.timestamp_micros("us").alias("event_time"), "level", "message")
    encoded = encode_events(df)
    rows = [(None, r.value.encode(), "server-logs", 0, i,
             dt.datetime(2024, 1, 1, tzinfo=UTC), 0) for i, r in enumerate(encoded.collect())]
    back = decode_records(spark.createDataFrame(rows, RECORD_SCHEMA)).select(
        F.unix_micros("event_time").alias("us"), "level", "message").collect()
    want = sorted((us, lv, msg if msg is not None else f"Sample {lv} log")
                  for us, lv, msg in events)
    assert sorted((r.us, r.level, r.message) for r in back) == want
    keys = [r.key for r in encoded.collect()]
    assert all(len(k.split(".")[1]) == 6 for k in keys)


def test_error_wave_episodes_merge_runs_across_midnight(spark):
    from logpulse.operators.windows import error_wave_episodes

    midnight = 1741046400  # 2025-03-04 00:00:00 UTC
    starts = [midnight - 30, midnight - 15, midnight, midnight + 15, midnight + 300]
    rows = [(dt.datetime.fromtimestamp(s, UTC), dt.datetime.fromtimestamp(s + 30, UTC),
             0, 1, 0, 9 + i) for i, s in enumerate(starts)]
    rows.append((dt.datetime.fromtimestamp(midnight + 30, UTC),
                 dt.datetime.fromtimestamp(midnight + 60, UTC), 5, 5, 0, 1))
    counts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, "
                                         "debug_count long, info_count long, warn_count long, "
                                         "error_count long")
    got = sorted((r.s, r.e, r.windows, r.max_error_count) for r in error_wave_episodes(counts)
                 .select(F.unix_seconds("episode_start").alias("s"),
                         F.unix_seconds("episode_end").alias("e"), "windows",
                         "max_error_count").collect())
    assert got == [(midnight - 30, midnight + 45, 4, 12), (midnight + 300, midnight + 330, 1, 13)]


def test_only_a_single_object_decodes(spark):
    # Made-up payloads: text after the object, two objects, a repeated unrelated field.
    good = ['{"timestamp":1,"x":1,"x":2,"level":"A"}', ' {"timestamp":1,"level":"A"}\r']
    bad = ['{"timestamp":1} garbage', '{"timestamp":1},{"timestamp":2}', '{"timestamp":1}{"timestamp":2}',
           '{"timestamp":1}]', '[{"timestamp":1}]']
    from pyspark.sql import functions as F

    from logpulse.operators.decode import decode_text
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = {r["text"]: r["level"] for r in decode_text(rows, F.col("text"), [F.col("text")])
           .where("event_time IS NOT NULL").collect()}
    assert got == dict.fromkeys(good, "A")


def test_extreme_event_times_fail_no_job(spark):
    from logpulse.operators.topic import late_arrivals
    from logpulse.operators.windows import assign_windows, level_counts
    events = spark.sql("SELECT timestamp_micros(m) AS event_time, 'INFO' AS level, timestamp_micros(0L) AS broker_time,"
                       " 0 AS partition, m AS offset, 'm' AS message"
                       " FROM VALUES (9223372036854775000L), (-9223372036854775000L), (-1L) AS t(m)")
    assert level_counts(events).count() == assign_windows(events).count() == 2
    assert late_arrivals(events).count() == 1


def test_fields_that_are_no_strings_keep_their_text(spark):
    sent = ["3.50", "1e3", "-0.10", '{"a" : 1.0,  "b": "x"}', "[1,  2.50]", "true", "12345678901234567890.50"]
    values = [f'{{"timestamp": 1, "level": {v},\n"message" : {v}, "other": {{"level": 7}}}}' for v in sent]
    values += ['{"timestamp": 1, "level": "3.5", "message": "7 of \\"level\\": 3.50"}',
               '{"o": {"level": 9.0}, "timestamp": 1, "level": "9.00", "message": "{}"}']
    got = [(r.level, r.message) for r in decode_records(_records(spark, values)).orderBy("offset").collect()]
    assert got[:len(sent)] == [(v, v) for v in sent]
    assert got[len(sent)] == ("3.5", '7 of "level": 3.50')
    assert got[len(sent) + 1][1] == "{}"

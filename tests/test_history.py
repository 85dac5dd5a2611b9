"""Merges of histories on rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS
from logpulse.operators import history
from logpulse.operators.patterns import error_patterns, message_pattern, pattern_summary, wave_slots
from logpulse.plans.history_jobs import repair_serving_table
from logpulse.sinks import parquet as store

EVENTS = "at long, level string, message string"
COUNTS = "batch_id long, s long, d long, i long, w long, e long"


def _events(spark, *rows):
    return spark.createDataFrame(rows, EVENTS).withColumn("event_time", F.timestamp_seconds("at"))


def _counts(spark, *rows):
    return spark.createDataFrame(rows, COUNTS).select(
        "batch_id", F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + 30).alias("window_end"),
        *[F.col(c[0]).alias(c) for c in COUNT_COLUMNS])


def _seconds(df, *columns):
    return sorted(map(tuple, df.select(F.unix_seconds("window_start").alias("s"), *columns).collect()), key=str)


def test_equal_events_are_one_with_their_copies(spark):
    topic = _events(spark, (5, "INFO", None), (5, "INFO", None), (5, "INFO", "x"), (-90000, None, None))
    archive = _events(spark, (5, "INFO", None), (5, "INFO", "X"), (5, "INFO", "x "), (-90000, None, None))
    got = {(str(r.event_date), r.level, r.message): (r.topic_copies, r.archive_copies)
           for r in history.merged_events(topic, archive).collect()}
    assert got == {("1970-01-01", "INFO", None): (2, 1), ("1970-01-01", "INFO", "x"): (1, 0),
                   ("1970-01-01", "INFO", "X"): (0, 1), ("1970-01-01", "INFO", "x "): (0, 1),
                   ("1969-12-30", None, None): (1, 1)}


def test_repeated_files_name_the_one_to_load(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    files = {"b": (early, ["x", "y"]), "a": (late, ["x", "y"]), "c": (early, ["x", "y"]), "d": (early, ["y", "x"]),
             "e": (early, ["x", "y\r"]), "f": (late, [""]), "g": (late, [""]), "h": (early, ["x"])}
    rows = [(path, n, value, at) for path, (at, lines) in files.items() for n, value in enumerate(lines, 1)]
    rows.append(rows[0])  # a repeated row changes no set
    lines = (spark.createDataFrame(rows, "file_path string, line_no long, value string, file_modified timestamp")
             .withColumn("event_time", F.when(F.col("value") == "x", F.lit(early))))
    summaries = history.file_summaries(lines)
    assert {r.file_path: r.copy_of for r in history.copies_of_files(summaries, lines).collect()} == {
        "c": "b", "a": "b", "g": "f"}
    assert {r.file_path: (r.lines, r.events, r.rejected_lines) for r in summaries.collect()}["b"] == (3, 2, 1)


def test_repair_appends_only_what_is_wrong(spark, tmp_path):
    path = str(tmp_path / "serving")
    stored = _counts(spark, (0, 0, 1, 0, 0, 0), (1, 0, 1, 1, 0, 0), (1, 15, 0, 2, 0, 0))
    store.write_serving_batch(stored.withColumn("window_date", F.to_date("window_start")), path)
    recount = _counts(spark, (9, 0, 1, 1, 0, 0), (9, 15, 0, 2, 0, 3), (9, 30, 0, 0, 0, 0), (9, -30, 1, 0, 0, 0)).drop("batch_id")
    first = _seconds(repair_serving_table(spark, path, recount), "batch_id", *COUNT_COLUMNS, "missed_events")
    assert first == [(-30, 2, 1, 0, 0, 0, 1), (15, 2, 0, 2, 0, 3, 3), (30, 2, 0, 0, 0, 0, 0)]
    assert repair_serving_table(spark, path, recount).count() == 0
    assert store.read_serving_table(spark, path).count() == 6


def test_joined_history_sums_windows_found_in_both(spark):
    earlier = _counts(spark, (0, 0, 1, None, 0, 0), (0, 15, 2, 0, 0, 0)).withColumn(
        "window_end", F.when(F.unix_seconds("window_start") == 15, None).otherwise(F.col("window_end")))
    topic = _counts(spark, (0, 0, 1, 5, 0, 0), (0, 15, 1, 0, 0, 0))
    got = history.joined_history(earlier, topic)
    assert _seconds(got, *COUNT_COLUMNS, "origin") == [
        (0, 2, 5, 0, 0, "both"), (15, 1, 0, 0, 0, "topic"), (15, 2, 0, 0, 0, "earlier")]


def test_error_patterns_count_each_row_once(spark):
    texts = spark.createDataFrame([("disk 12 of 3 full\nat x.py:7",), ("٣ v1.2",), ("",)], "m string")
    assert [r[0] for r in texts.select(message_pattern("m")).collect()] == ["disk # of # full", "٣ v#.#", ""]
    rows = [(i, "ERROR", f"disk {i}") for i in range(14, 20)]  # windows 0 and 15 are waves, -15 is not
    rows += [(0, "INFO", "disk"), *[(100 + i, "INFO", "disk") for i in range(9)], (101, "ERROR", "disk 5"),
             (None, "ERROR", "disk 6"), (16, "ERROR", None), (16, "error", "disk 7")]
    summary = pattern_summary(_events(spark, *rows))
    assert sorted(r.slot for r in wave_slots(summary).collect()) == [0, 1, 2]
    got = error_patterns(summary, wave_slots(summary)).select(
        "pattern", "events", "wave_events", F.unix_seconds("first_time"), F.unix_seconds("last_time")).collect()
    assert [tuple(r) for r in got] == [("disk #", 8, 6, 14, 101)]

"""Batch jobs over the log topic's records.

Each job takes a Spark session and a folder of tables (``log_messages``
holds the topic's records) and returns a DataFrame.  Jobs that store data
write below the session's checkpoint folder and read the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import ensure_utc, run_dir, table_path
from logpulse.operators import decode as dec
from logpulse.operators import replay, topic, windows
from logpulse.sinks.parquet import (
    DECODED_SCHEMA,
    read_serving_table,
    write_decoded_store,
    write_quarantine,
    write_serving_backfill,
)
from logpulse.sources.topic import read_records, records_as_text


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_records(spark, table_path(tables_dir, "log_messages"))


def _decoded(spark: SparkSession, tables_dir: str, fields=dec.ALL_FIELDS,
             envelope=dec.ENVELOPE) -> DataFrame:
    return dec.decode_records(_records(spark, tables_dir), fields, envelope)


_COUNTED = ("event_time", "level")


def decode_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into event time, level and message."""
    return _decoded(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose event time does not decode, written to a quarantine table."""
    path = f"{run_dir(spark, 'rejected_messages')}/quarantine"
    write_quarantine(dec.rejected_records(_records(spark, tables_dir)), path)
    return spark.read.parquet(path).select("partition", "offset", "broker_time", "raw_value")


def raw_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded read of every retained record, undecoded, key and value as text."""
    return records_as_text(_records(spark, tables_dir))


def valid_time_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events that have an event time: the rows that can reach a window."""
    return dec.timed(_decoded(spark, tables_dir)).select(
        "partition", "offset", "event_time", "level", "message")


def level_filter(spark: SparkSession, tables_dir: str, level: str = "ERROR") -> DataFrame:
    """Decoded events of one level, by exact, case-sensitive match."""
    return dec.with_level(_decoded(spark, tables_dir), level).select(
        "partition", "offset", "event_time", "level", "message")


def future_event_times(spark: SparkSession, tables_dir: str,
                       lead_seconds: float = 3600.0) -> DataFrame:
    """Events dated more than an hour ahead of their broker time."""
    return topic.future_event_times(_decoded(spark, tables_dir, ("event_time",)), lead_seconds)


def late_arrivals(spark: SparkSession, tables_dir: str,
                  delay_seconds: float = 30.0) -> DataFrame:
    """Events that reached the broker more than the watermark delay after their event time."""
    return topic.late_arrivals(_decoded(spark, tables_dir, _COUNTED), delay_seconds)


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic partition's offsets, record count and broker-time range."""
    return topic.partition_offset_ranges(_records(spark, tables_dir))


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, by equal key and value bytes."""
    return topic.repeated_messages(_records(spark, tables_dir))


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed event with its two 30 s windows sliding by 15 s."""
    events = _decoded(spark, tables_dir, _COUNTED, ("partition", "offset")).select(
        "partition", "offset", "event_time", "level")
    return windows.assign_windows(events)


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts per 30 s window sliding by 15 s over the whole topic."""
    return windows.level_counts(_decoded(spark, tables_dir, _COUNTED, ()).select("event_time", "level"))


def level_counts_two_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts per 2 h window sliding by 1 h."""
    return windows.level_counts(_decoded(spark, tables_dir, _COUNTED, ()).select("event_time", "level"),
                                size="2 hours", slide="1 hour")


def level_counts_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts per non-overlapping 30 s window."""
    return windows.level_counts(_decoded(spark, tables_dir, _COUNTED, ()).select("event_time", "level"),
                                size="30 seconds", slide="30 seconds")


def level_share_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each level's share of the counted events in every sliding window."""
    return windows.level_shares(level_counts(spark, tables_dir))


def error_wave_windows(spark: SparkSession, tables_dir: str, min_events: int = 5,
                       share: float = 0.5) -> DataFrame:
    """Sliding windows dominated by ERROR events."""
    return windows.error_waves(level_counts(spark, tables_dir), min_events, share)


def error_wave_episodes(spark: SparkSession, tables_dir: str, min_events: int = 5,
                        share: float = 0.5) -> DataFrame:
    """Error waves: runs of consecutive ERROR-dominated sliding windows."""
    return windows.error_wave_episodes(level_counts(spark, tables_dir), min_events, share)


def watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly replay batch: records, greatest event time, watermark and cutoff."""
    return replay.watermark_progress(
        _decoded(spark, tables_dir, ("event_time",), ("broker_time",)))


def watermark_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly replay batch: (event, window) pairs dropped as too late."""
    return replay.watermark_dropped_rows(_decoded(spark, tables_dir, _COUNTED, ("broker_time",)))


def decoded_log_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed decoded events stored partitioned by event date, read back."""
    events = dec.timed(_decoded(spark, tables_dir))
    path = f"{run_dir(spark, 'decoded_log_store')}/decoded"
    write_decoded_store(events, path)
    return spark.read.schema(DECODED_SCHEMA).parquet(path).select(
        "partition", "offset", "event_date", "event_time", "level", "message")


def topic_backfill_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded scan of the topic counted per window into a date-partitioned serving table.

    The backfill runs twice to show that a run replaces the dates it writes
    rather than adding copies.
    """
    path = f"{run_dir(spark, 'topic_backfill_serving')}/serving"
    for _ in range(2):
        write_serving_backfill(level_counts(spark, tables_dir), path, batch_id=0)
    return read_serving_table(spark, path)

"""Jobs that join, load and repair histories of events and window counts.

Each takes a Spark session and a folder of tables and writes below the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, ensure_utc, run_dir, table_path
from logpulse.functions.codec import utf8_text
from logpulse.operators import history
from logpulse.operators.decode import ALL_FIELDS, decode_lines, decode_text, rejected_lines, rejected_records, timed
from logpulse.operators.patterns import error_patterns, pattern_summary, wave_slots
from logpulse.operators.serving import latest_revisions, panels_as_stored
from logpulse.plans import serving_jobs, topic_jobs
from logpulse.plans.stream_jobs import level_counts_replay_batch
from logpulse.sinks import compacted
from logpulse.sinks import parquet as store
from logpulse.sources.archive import read_archive_table
from logpulse.sources.topic import read_records


def log_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the topic and the archive once, stored by date, with its copies in each.

    What has no event time goes to a quarantine per source.
    """
    root = run_dir(spark, "log_event_history")
    ensure_utc(spark)
    records = read_records(spark, table_path(tables_dir, "log_messages"))
    lines = read_archive_table(spark, table_path(tables_dir, "log_archive"))
    store.write_quarantine(rejected_records(records), f"{root}/quarantine/topic")
    store.write_quarantine(rejected_lines(lines), f"{root}/quarantine/archive")
    events = history.merged_events(timed(topic_jobs.decode_log_messages(spark, tables_dir)), timed(decode_lines(lines)))
    # Rebalancing gives each date few files and still splits a date that holds most events.
    events.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{root}/events")
    return spark.read.schema(events.schema).parquet(f"{root}/events").select(events.columns)


def archive_load_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each landed file once and report every file: lines, events, rejects and what it repeats.

    The lines of the loaded files are stored in one pass, events below
    ``lines/kind=event`` and the quarantine below ``lines/kind=rejected``.
    """
    ensure_utc(spark)
    root = run_dir(spark, "archive_load_once")
    lines = read_archive_table(spark, table_path(tables_dir, "log_archive"))
    kept = [F.col(c) for c in ("file_path", "line_no", "value", "file_modified")]
    history.file_summaries(decode_text(lines, utf8_text("value"), kept, ("event_time",))).write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")
    history.copies_of_files(files, lines).write.parquet(f"{root}/copies")
    copies = spark.read.parquet(f"{root}/copies")
    loaded = decode_text(lines.join(copies, "file_path", "left_anti"), utf8_text("value"), kept, ALL_FIELDS)
    rejected = F.col("event_time").isNull()
    (loaded.select("file_path", "line_no", *ALL_FIELDS, F.when(rejected, F.col("value")).alias("raw_value"),
                   F.when(rejected, "rejected").otherwise("event").alias("kind"))
     .write.partitionBy("kind").parquet(f"{root}/lines"))
    return files.join(copies, "file_path", "left").select("file_path", "lines", "events", "rejected_lines", "copy_of")


def _streamed_table(spark: SparkSession, tables_dir: str, job: str, lead_bound: str | None = None) -> str:
    """A serving table that holds what the hourly replay of the topic stores."""
    ensure_utc(spark)
    path = f"{run_dir(spark, job)}/serving"
    streamed = level_counts_replay_batch(spark, tables_dir, lead_bound).withColumn("window_date", F.to_date("window_start"))
    store.write_serving_batch(streamed, path)
    return path


def streamed_dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline and distribution as first stored, on the serving table that the stream writes."""
    stored = store.read_serving_table(spark, _streamed_table(spark, tables_dir, "streamed_dashboard_panels"))
    return panels_as_stored(stored)


def repair_serving_table(spark: SparkSession, path: str, recount: DataFrame) -> DataFrame:
    """Append a revision for every window that the serving table at ``path`` lacks or counts wrongly.

    Stored revisions stay.  All corrections form one new batch, so a repair that
    is cut off and started again replaces its own rows.  Returns the rows added.
    """
    stored = store.read_serving_table(spark, path)
    last = stored.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    fixes = history.corrections(latest_revisions(stored, order_col="batch_id"), recount)
    columns = [F.lit(batch_id).cast("long").alias("batch_id"), "window_start", "window_end", *COUNT_COLUMNS, "missed_events"]
    report = f"{run_dir(spark, 'corrections')}/rows"
    fixes.select(*columns).write.parquet(report)
    rows = spark.read.parquet(report)
    store.write_serving_batch(rows.drop("missed_events").withColumn("window_date", F.to_date("window_start")), path)
    return rows


def serving_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct a streamed serving table that lost late events, from a recount of the topic."""
    path = _streamed_table(spark, tables_dir, "serving_repair")
    return repair_serving_table(spark, path, topic_jobs.level_counts(spark, tables_dir))


def streamed_table_compaction(spark: SparkSession, tables_dir: str,
                              open_from: dt.date = dt.date(2025, 3, 16)) -> DataFrame:
    """Compact the closed dates of a streamed serving table and read the whole table back."""
    path = _streamed_table(spark, tables_dir, "streamed_table_compaction", lead_bound="1 hour")
    name = f"logpulse_compacted_{uuid.uuid4().hex[:10]}"
    compacted.create_compacted_dates(spark, name, f"{run_dir(spark, 'streamed_table_compaction')}/unused")
    compacted.compact_streamed_dates(spark, path, name, open_from)
    return compacted.read_compacted(spark, path, name)


def serving_history_cutover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier serving table's history and the topic's recount as one new table by date."""
    ensure_utc(spark)
    path = f"{run_dir(spark, 'serving_history_cutover')}/serving"
    joined = history.joined_history(serving_jobs.latest_revisions(spark, tables_dir), topic_jobs.level_counts(spark, tables_dir))
    (joined.withColumn("window_date", F.to_date("window_start")).hint("rebalance", "window_date")
     .write.partitionBy("window_date").parquet(path))
    return spark.read.schema(joined.schema).parquet(path).select(joined.columns)


def error_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error messages grouped by pattern: how often, when, and how many inside error waves."""
    ensure_utc(spark)
    path = f"{run_dir(spark, 'error_message_patterns')}/summary"
    pattern_summary(topic_jobs.decode_log_messages(spark, tables_dir)).write.parquet(path)
    summary = spark.read.parquet(path)
    return error_patterns(summary, wave_slots(summary))

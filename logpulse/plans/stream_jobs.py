"""Streaming jobs: the counting application, hourly replays and their sinks.

Each job streams the topic's records (or archived lines) through the same
decode, watermark and window-count operators, writes every micro-batch to its
sinks, and returns what the sinks stored, read back.  A replay stages the
bounded table as one file per broker-time hour and runs it with an
``availableNow`` trigger, so every hour is one deterministic micro-batch.
Checkpoints, staging and stores live in a fresh folder below the session's
checkpoint root.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from logpulse.application import Settings
from logpulse.application import run as run_application
from logpulse.config import COUNT_COLUMNS, TIMELINE_COLUMNS, ensure_utc, run_dir, table_path
from logpulse.functions.codec import ARCHIVE_LINE_SCHEMA, RECORD_SCHEMA, utf8_text
from logpulse.operators import serving as views
from logpulse.operators.decode import (
    decode_lines,
    decode_records,
    rejected_records,
    timed,
    with_event_time,
)
from logpulse.operators.replay import changelog_of_summary, hourly_window_summary
from logpulse.operators.windows import level_counts
from logpulse.sinks import parquet as store
from logpulse.sinks.console import print_batch
from logpulse.sinks.jdbc import JdbcCurrentTable, JdbcServingTable
from logpulse.sinks.topic import encode_events, publish_table, publish_table_stream, read_published
from logpulse.sources.archive import read_archive_table
from logpulse.sources.topic import read_records
from logpulse.streaming.alerts import ErrorWaveAlerts
from logpulse.streaming.counting import (
    BatchWriter,
    run_until_terminated,
    start_counts_query,
    stream_counts,
)
from logpulse.streaming.replay import replay_stream, shared_reads, stage_empty_trigger, stage_hourly

log = logging.getLogger("logpulse.jobs")

CHANGELOG_COLUMNS = ["batch_id", "window_start", "window_end", *COUNT_COLUMNS]
AVAILABLE_NOW = {"availableNow": True}


# ---------------------------------------------------------------------------
# sinks used by the jobs


def parquet_sink(path: str):
    """Per-batch sink: the batch's revisions into a date- and batch-partitioned table."""
    def write(rows: DataFrame, batch_id: int) -> None:
        store.write_serving_batch(rows.withColumn("window_date", F.to_date("window_start")),
                                  path)
    return write


def failing_sink(inner, at_batch: int, written_share: float = 0.0):
    """A sink that fails at one batch, after writing about ``written_share`` of its rows.

    Used to exercise the failure policies: a failed write either stops the
    query for a restart, or is logged and skipped.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        if batch_id == at_batch:
            if written_share > 0:
                part = rows.where(F.rand(seed=batch_id) < F.lit(written_share))
                inner(part, batch_id)
            raise RuntimeError(f"injected write failure in batch {batch_id}")
        inner(rows, batch_id)
    return write


def _derby_table(spark: SparkSession, kind: type[JdbcServingTable] = JdbcServingTable) -> JdbcServingTable:
    """A database table only this Spark process can see: an in-memory Derby database."""
    db = f"logpulse_{uuid.uuid4().hex[:10]}"
    table = kind(f"jdbc:derby:memory:{db};create=true", "log_data")
    table.create(spark)
    return table


# ---------------------------------------------------------------------------
# hourly replay of the topic


class TopicReplay:
    """The topic's records staged by broker hour and streamed back one hour per batch."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str,
                 lead_bound: str | None = None, state_partitions: int = 2):
        ensure_utc(spark)
        self.spark = spark
        self.root = run_dir(spark, job)
        self.staging = f"{self.root}/replay"
        self.checkpoint = f"{self.root}/checkpoint"
        self.quarantine = f"{self.root}/quarantine"
        self.lead_bound = lead_bound
        self.state_partitions = state_partitions
        records = read_records(spark, table_path(tables_dir, "log_messages"))
        if lead_bound is None:
            self.batches = stage_hourly(spark, records, "timestamp", self.staging)
        else:
            self.batches = self._stage_in_bound(records)

    def _stage_in_bound(self, records: DataFrame) -> int:
        """Decode the event times once, to stage the records in bound and quarantine the others."""
        split = self.staging
        ahead = F.col("event_time") > F.col("timestamp") + F.expr(f"INTERVAL {self.lead_bound}")
        flagged = (with_event_time(records, utf8_text("value"))
                   .withColumn("ahead", F.coalesce(ahead, F.lit(False))).drop("event_time"))
        batches = stage_hourly(self.spark, flagged, "timestamp", split, aside="ahead")
        self.staging = f"{split}/ahead=false"
        rejected = f"{split}/ahead=true"
        out = (self.spark.read.schema(RECORD_SCHEMA).parquet(rejected) if store.path_exists(self.spark, rejected)
               else self.spark.createDataFrame([], RECORD_SCHEMA))
        store.write_quarantine(decode_records(out), self.quarantine)
        return batches

    def counts(self) -> DataFrame:
        stream = replay_stream(self.spark, self.staging, RECORD_SCHEMA)
        return stream_counts(stream, lead_bound=self.lead_bound)

    def run(self, writer: BatchWriter, output_mode: str = "update") -> None:
        with shared_reads(self.spark):
            q = start_counts_query(self.counts(), writer, self.checkpoint, AVAILABLE_NOW,
                                   output_mode=output_mode, replay=True,
                                   state_partitions=self.state_partitions)
            q.awaitTermination()


def _changelog(spark: SparkSession, path: str) -> DataFrame:
    return store.read_serving_table(spark, path).select(*CHANGELOG_COLUMNS)


def level_counts_replay_batch(spark: SparkSession, tables_dir: str, lead_bound: str | None = None) -> DataFrame:
    """The rows the hourly replay emits, computed as one batch job instead of a stream.

    Same result as :func:`level_counts_replay_changelog`, from one scan and
    one aggregate: for backfills, or to check a stream's changelog.  With a
    ``lead_bound``, as :func:`level_counts_replay_time_bound`: events dated
    further ahead of their broker time are left out.
    """
    ensure_utc(spark)
    records = read_records(spark, table_path(tables_dir, "log_messages"))
    events = decode_records(records, ("event_time", "level"), ("broker_time",))
    if lead_bound is not None:
        ahead = F.col("event_time") > F.col("broker_time") + F.expr(f"INTERVAL {lead_bound}")
        events = events.where(~F.coalesce(ahead, F.lit(False)))
    # The summary is small, and the changelog reads it twice: stored, the records are decoded once.
    path = f"{run_dir(spark, 'level_counts_replay_batch')}/summary"
    hourly_window_summary(events).write.parquet(path)
    return changelog_of_summary(spark.read.parquet(path))


def level_counts_replay_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window revision the streaming counts emit over the hourly replay."""
    replay = TopicReplay(spark, tables_dir, "level_counts_replay_changelog")
    path = f"{replay.root}/serving"
    replay.run(BatchWriter([parquet_sink(path)]))
    return _changelog(spark, path)


def level_counts_replay_time_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly replay with event times over an hour ahead of the broker rejected."""
    replay = TopicReplay(spark, tables_dir, "level_counts_replay_time_bound",
                         lead_bound="1 hour")
    path = f"{replay.root}/serving"
    replay.run(BatchWriter([parquet_sink(path)]))
    return _changelog(spark, path)


def serving_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay's revisions in a date- and batch-partitioned columnar table."""
    replay = TopicReplay(spark, tables_dir, "serving_parquet_sink")
    path = f"{replay.root}/serving"
    replay.run(BatchWriter([parquet_sink(path)]))
    return store.read_serving_table(spark, path)


def latest_window_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay merged into a database table with one current row per window."""
    replay = TopicReplay(spark, tables_dir, "latest_window_upsert")
    table = _derby_table(spark, JdbcCurrentTable)
    replay.run(BatchWriter([table.merge_batch]))
    return table.read(spark)


def serving_jdbc_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay appended to a database table whose id the database generates."""
    replay = TopicReplay(spark, tables_dir, "serving_jdbc_append")
    table = _derby_table(spark)
    replay.run(BatchWriter([lambda rows, bid: table.append_batch(rows, bid)]))
    return table.read(spark).select("id", *CHANGELOG_COLUMNS)


def serving_fanout_two_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each replayed batch computed once and written to a columnar and a database table."""
    replay = TopicReplay(spark, tables_dir, "serving_fanout_two_sinks")
    path = f"{replay.root}/serving"
    table = _derby_table(spark)
    replay.run(BatchWriter([parquet_sink(path),
                            lambda rows, bid: table.append_batch(rows, bid)]))
    return (_changelog(spark, path).select(F.lit("parquet").alias("sink"), *CHANGELOG_COLUMNS)
            .unionByName(table.read(spark).select(F.lit("jdbc").alias("sink"),
                                                  *CHANGELOG_COLUMNS)))


def sink_failure_log_and_continue(spark: SparkSession, tables_dir: str,
                                  failing_batch: int = 3) -> DataFrame:
    """The log-and-continue policy: a failed batch write is logged and skipped."""
    replay = TopicReplay(spark, tables_dir, "sink_failure_log_and_continue")
    path = f"{replay.root}/serving"
    sink = failing_sink(parquet_sink(path), failing_batch)
    replay.run(BatchWriter([sink], on_error="log"))
    return _changelog(spark, path)


def stream_restart_recovery(spark: SparkSession, tables_dir: str,
                            failing_batch: int = 5) -> DataFrame:
    """A failed write stops the replay mid-batch; a restart from the checkpoint completes it."""
    replay = TopicReplay(spark, tables_dir, "stream_restart_recovery")
    path = f"{replay.root}/serving"
    try:
        replay.run(BatchWriter([failing_sink(parquet_sink(path), failing_batch, 0.5)]))
    except StreamingQueryException as exc:
        log.warning("replay stopped, restarting from its checkpoint: %s",
                    str(exc).splitlines()[0])
        spark.streams.resetTerminated()
    replay.run(BatchWriter([parquet_sink(path)]))
    return _changelog(spark, path)


def append_mode_final_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window written once, when the watermark closes it, over the hourly replay."""
    replay = TopicReplay(spark, tables_dir, "append_mode_final_windows")
    stage_empty_trigger(spark, RECORD_SCHEMA, replay.staging)
    path = f"{replay.root}/final"
    replay.run(BatchWriter([parquet_sink(path)]), output_mode="append")
    return _changelog(spark, path).select("window_start", "window_end", *COUNT_COLUMNS)


def error_wave_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per window, raised in the batch in which ERROR events first dominate it."""
    replay = TopicReplay(spark, tables_dir, "error_wave_alerts", lead_bound="1 hour")
    alerts = ErrorWaveAlerts(f"{replay.root}/alerts")
    replay.run(BatchWriter([alerts]))
    return alerts.read(spark).select("batch_id", "window_start", "window_end", "error_count", "total", "error_share")


class DashboardRefresh:
    """Per-batch sink that recomputes the timeline and distribution views.

    The views need only the newest ``n`` windows' latest revisions.  A window
    among the newest ``n`` after a batch either changed in that batch or was
    already among the newest ``n`` before it, so merging the previous view
    (at most ``n`` rows, read from its own folder) with the batch's rows
    gives the exact new view: each refresh costs the same however long the
    serving table grows.  One job writes both views: the newest window's row
    also carries the distribution.  The newest refresh is found again after a
    restart.
    """

    _SCHEMA = ("revision_batch_id long, window_start timestamp, window_end timestamp, "
               + ", ".join(f"{c} long" for c in COUNT_COLUMNS)
               + ", shares array<struct<level: string, log_count: long, percent: double>>, batch_id long")

    def __init__(self, spark: SparkSession, path: str, n: int = 50):
        self.spark = spark
        self.path = path
        self.n = n
        self.last_batch = None
        if store.path_exists(spark, path):
            self.last_batch = self._stored().agg(F.max("batch_id")).first()[0]
        # Building columns takes longer than merging n rows, so they are built once.
        self._newest_first = [F.col("window_start").desc(), F.col("window_end").desc()]
        self._rank = F.row_number().over(Window.orderBy(*self._newest_first))
        self._view = [F.col("batch_id").alias("revision_batch_id"), *(F.col(c) for c in CHANGELOG_COLUMNS[1:]),
                      F.when(F.col("rank") == 1, views.shares_of_levels()).alias("shares")]

    def _stored(self, batch_id: int | None = None) -> DataFrame:
        if batch_id is None:
            return self.spark.read.schema(self._SCHEMA).parquet(self.path)
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.path}/batch_id={batch_id}")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        # A batch has one row per window, so its newest n rows are enough.
        fresh = rows.select(CHANGELOG_COLUMNS).orderBy(self._newest_first).limit(self.n)
        if self.last_batch is not None:
            previous = self._stored(self.last_batch).drop("batch_id", "shares").toDF(*CHANGELOG_COLUMNS)
            fresh = previous.union(fresh)
        # At most 2 n rows: one partition needs no exchange.
        (views.latest_revisions(fresh.coalesce(1), order_col="batch_id").withColumn("rank", self._rank)
         .where(f"rank <= {self.n}").select(self._view)
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
        self.last_batch = batch_id

    def timeline(self) -> DataFrame:
        """Every stored timeline refresh: ``batch_id`` then the timeline columns."""
        return self._stored().select("batch_id", *TIMELINE_COLUMNS)

    def distribution(self) -> DataFrame:
        """Every stored distribution refresh: ``batch_id, level, log_count, percent``."""
        return self._stored().select("batch_id", F.inline("shares"))


def dashboard_refresh_after_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every replayed batch, recompute the timeline and distribution views.

    Each batch is written to the serving table and the two views are
    refreshed from it; the distribution after every batch is returned.
    """
    replay = TopicReplay(spark, tables_dir, "dashboard_refresh_after_batch")
    boards = DashboardRefresh(spark, f"{replay.root}/dashboard")
    replay.run(BatchWriter([parquet_sink(f"{replay.root}/serving"), boards]))
    return boards.distribution()


# ---------------------------------------------------------------------------
# the application over the whole topic


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records as a stream from the earliest record: all in the first batch.

    The table is a folder of Parquet files, or one file, which a file stream
    reads through its parent folder with a name filter.
    """
    path = table_path(tables_dir, "log_messages")
    if store.is_dir(spark, path):
        return spark.readStream.schema(RECORD_SCHEMA).parquet(path)
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("pathGlobFilter", "log_messages.parquet")
            .parquet(tables_dir.rstrip("/")))


def _app_queries(spark: SparkSession, tables_dir: str, root: str, trigger: dict):
    counts = stream_counts(_topic_stream(spark, tables_dir))
    serving = f"{root}/serving"
    store_q = start_counts_query(counts, BatchWriter([parquet_sink(serving)]),
                                 f"{root}/checkpoint-serving", trigger)
    console_q = start_counts_query(counts, BatchWriter([print_batch]), f"{root}/checkpoint-console", trigger)
    return serving, [store_q, console_q]


def stream_level_counts_app(spark: SparkSession, tables_dir: str,
                            trigger: dict | None = None) -> DataFrame:
    """The whole application: topic to windowed counts, appended to the serving table.

    One query reads, decodes and counts the topic once; each micro-batch is
    printed to the console in full and
    appended to the serving table with its batch number.  The run blocks
    until the query stops or fails.  By default the trigger is
    ``availableNow``, so that the run ends once the retained records are
    counted; the live application passes ``{"processingTime": "15 seconds"}``.
    """
    ensure_utc(spark)
    root = run_dir(spark, "stream_level_counts_app")
    serving = f"{root}/serving"
    writer = BatchWriter([print_batch, parquet_sink(serving)])
    q = start_counts_query(stream_counts(_topic_stream(spark, tables_dir)), writer,
                           f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_until_terminated(spark, [q])
    return _changelog(spark, serving)


def live_log_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed application on a stored topic and an empty in-memory database; returns its table."""
    settings = Settings.from_environment({
        "BOOTSTRAP_SERVERS": "none", "MARIADB_URL": f"jdbc:derby:memory:live_{uuid.uuid4().hex[:10]};create=true"})
    ensure_utc(spark)
    run_application(spark, settings, run_dir(spark, "live_log_application"), _topic_stream(spark, tables_dir), AVAILABLE_NOW)
    return settings.table().read(spark).select("id", "window_start", "window_end", *COUNT_COLUMNS)


def run_until_terminated_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a serving query and a console query and block until any of them ends.

    Both queries read and count the topic on their own, as two independent
    outputs; a failure of either stops the other and is raised.
    """
    ensure_utc(spark)
    root = run_dir(spark, "run_until_terminated")
    serving, queries = _app_queries(spark, tables_dir, root, AVAILABLE_NOW)
    run_until_terminated(spark, queries)
    for q in queries:  # both are bounded here
        q.awaitTermination()
    return _changelog(spark, serving)


def processing_time_trigger(spark: SparkSession, tables_dir: str,
                            interval: str = "15 seconds") -> DataFrame:
    """The counting query on a wall-clock trigger, stopped once the topic is counted."""
    ensure_utc(spark)
    root = run_dir(spark, "processing_time_trigger")
    serving = f"{root}/serving"
    q = start_counts_query(stream_counts(_topic_stream(spark, tables_dir)),
                           BatchWriter([parquet_sink(serving)]), f"{root}/checkpoint",
                           {"processingTime": interval})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return _changelog(spark, serving)


def console_window_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each micro-batch's changed windows in full; returns the rows printed."""
    ensure_utc(spark)
    root = run_dir(spark, "console_window_updates")
    serving = f"{root}/serving"
    q = start_counts_query(stream_counts(_topic_stream(spark, tables_dir)),
                           BatchWriter([print_batch, parquet_sink(serving)]),
                           f"{root}/checkpoint", AVAILABLE_NOW)
    q.awaitTermination()
    return _changelog(spark, serving)


def decode_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic as a stream into a decoded-log table and a quarantine."""
    ensure_utc(spark)
    root = run_dir(spark, "decode_stream_quarantine")
    decoded_path, quarantine_path = f"{root}/decoded", f"{root}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch may be the whole topic, so it is read twice rather than kept.
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        good = timed(decode_records(batch)).select(
            tag, "partition", "offset", "event_time", "level", "message")
        bad = rejected_records(batch).select(tag, "*")
        for rows, path in ((good, decoded_path), (bad, quarantine_path)):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))

    q = (_topic_stream(spark, tables_dir).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    # A fixed schema: every record may have been rejected.
    columns = "partition int, offset bigint, event_time timestamp, level string, message string"
    return spark.read.schema(columns).parquet(decoded_path).select("partition", "offset", "event_time", "level", "message")


def raw_topic_stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw record in a broker-date partitioned archive, exactly once.

    The query runs twice on the same checkpoint; the second run finds nothing
    new, so nothing is repeated.
    """
    ensure_utc(spark)
    root = run_dir(spark, "raw_topic_stream_archive")
    path = f"{root}/archive"
    for _ in range(2):
        stream = _topic_stream(spark, tables_dir).select(
            "partition", "offset", F.col("timestamp").alias("broker_time"),
            F.to_date("timestamp").alias("broker_date"), "key", "value")
        q = (stream.writeStream.format("parquet").partitionBy("broker_date")
             .option("path", path).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(path).select(
        "partition", "offset", "broker_time", "broker_date", "key", "value")


# ---------------------------------------------------------------------------
# archived JSON-lines files


def _archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_archive_table(spark, table_path(tables_dir, "log_archive"))


def _staged_archive(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Archive lines staged by the UTC hour their file landed, streamed back hourly."""
    staging = f"{root}/landing"
    stage_hourly(spark, _archive_lines(spark, tables_dir), "file_modified", staging)
    return replay_stream(spark, staging, ARCHIVE_LINE_SCHEMA)


def archive_file_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files streamed as they land, counted with the watermark, latest revision kept."""
    root = run_dir(spark, "archive_file_stream_counts")
    lines = _staged_archive(spark, tables_dir, root)
    counts = level_counts(decode_lines(lines, ("event_time", "level"), ()).select("event_time", "level"),
                          watermark="30 seconds")
    path = f"{root}/serving"
    with shared_reads(spark):
        q = start_counts_query(counts, BatchWriter([parquet_sink(path)]),
                               f"{root}/checkpoint", AVAILABLE_NOW, replay=True,
                               state_partitions=2)
        q.awaitTermination()
    return views.latest_revisions(_changelog(spark, path), order_col="batch_id").select(
        "window_start", "window_end", F.col("batch_id").alias("last_batch_id"), *COUNT_COLUMNS)


def archive_publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events encoded as keyed JSON records and published to the topic."""
    root = run_dir(spark, "archive_publish_topic")
    path = f"{root}/topic"
    publish_table(encode_events(decode_lines(_archive_lines(spark, tables_dir))), path)
    return read_published(spark, path)


def stream_publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed archive files streamed into the topic as keyed JSON records."""
    root = run_dir(spark, "stream_publish_topic")
    lines = _staged_archive(spark, tables_dir, root)
    path = f"{root}/topic"
    with shared_reads(spark):
        q = publish_table_stream(encode_events(decode_lines(lines)), path,
                                 f"{root}/checkpoint", trigger=AVAILABLE_NOW)
        q.awaitTermination()
    return read_published(spark, path)

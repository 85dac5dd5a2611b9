"""Batch jobs over the stored window-count changelog (``log_data``).

``log_data`` is a serving table of an earlier deployment: every revision of
every 30 s window, keyed by an increasing ``id``.  The jobs read it as
stored and build the dashboard views and maintenance steps on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, ensure_utc, run_dir, table_path
from logpulse.operators import serving
from logpulse.sinks import parquet as store

UTC = dt.timezone.utc
STORED_COLUMNS = ["id", "window_start", "window_end", *COUNT_COLUMNS]


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "log_data")).select(*STORED_COLUMNS)


def serving_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, unchanged."""
    return _stored(spark, tables_dir)


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's latest revision, the row with the highest id."""
    return serving.latest_revisions(_stored(spark, tables_dir)).select(
        "window_start", "window_end", "id", *COUNT_COLUMNS)


def repeated_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows repeating an earlier revision exactly."""
    return serving.repeated_revisions(_stored(spark, tables_dir))


def revision_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions whose counts fall below the window's previous revision."""
    return serving.revision_regressions(_stored(spark, tables_dir))


def missing_window_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 s window starts inside the stored period without any stored row."""
    return serving.missing_window_slots(spark, _stored(spark, tables_dir))


def level_totals_from_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per level, counting each event once."""
    return serving.level_totals(_stored(spark, tables_dir))


def level_totals_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per level and UTC day, counting each event once."""
    return serving.level_totals_per_day(_stored(spark, tables_dir))


def timeline(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The timeline panel: the newest windows' latest counts in time order."""
    return serving.timeline(_stored(spark, tables_dir), n)


def timeline_recent(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime = dt.datetime(2025, 3, 3, tzinfo=UTC),
                    lookback: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Latest window counts over the 15 minutes before ``as_of``."""
    return serving.timeline_recent(_stored(spark, tables_dir), as_of, lookback)


def timeline_as_stored(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first stored rows in write order, superseded revisions included."""
    return serving.timeline_as_stored(_stored(spark, tables_dir), n)


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each level's share of the newest window's latest counts."""
    return serving.level_distribution(_stored(spark, tables_dir))


def level_distribution_as_stored(spark: SparkSession, tables_dir: str,
                                 n: int = 50) -> DataFrame:
    """Shares from the last non-null counts of the first stored rows."""
    return serving.level_distribution_as_stored(_stored(spark, tables_dir), n)


def top_error_windows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The windows with the most ERROR events by their latest counts."""
    return serving.top_error_windows(_stored(spark, tables_dir), k)


def serving_window_lookup(spark: SparkSession, tables_dir: str,
                          start: dt.datetime = dt.datetime(2025, 3, 2, 23, 50, tzinfo=UTC),
                          end: dt.datetime = dt.datetime(2025, 3, 3, tzinfo=UTC)) -> DataFrame:
    """Every stored revision of the windows starting in ``[start, end)``.

    The table is first laid out by window date and sorted by window start;
    the lookup then reads only the dates of the range.
    """
    path = f"{run_dir(spark, 'serving_window_lookup')}/organized"
    store.organize_by_window_date(_stored(spark, tables_dir), path)
    return store.lookup_windows(spark, path, start, end)


def _table_name(prefix: str) -> str:
    import uuid
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def serving_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the closed dates of a date-partitioned serving table, twice, and read it back.

    The table is loaded the way a stream fills it, many small files per
    date, then its closed dates are rewritten into few large files.
    """
    root = run_dir(spark, "serving_compaction")
    name = _table_name("logpulse_serving")
    store.create_serving_table(spark, name, f"{root}/table", partitioned=True)
    stored = _stored(spark, tables_dir).withColumn("window_date", F.to_date("window_start"))
    stored.repartition(8).write.insertInto(name)
    for _ in range(2):
        store.compact_closed_dates(spark, name, root, open_from=dt.date.today())
    return spark.table(name).select(*STORED_COLUMNS)


def serving_insert_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert stored rows without their debug and warn counts; those take the default 0."""
    root = run_dir(spark, "serving_insert_defaults")
    name = _table_name("logpulse_defaults")
    store.create_serving_table(spark, name, f"{root}/table")
    partial = _stored(spark, tables_dir).drop("debug_count", "warn_count")
    store.insert_with_defaults(spark, name, partial)
    return spark.table(name).select(*STORED_COLUMNS)


def serving_table_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the serving table when missing; keep its rows unless a reset is asked for.

    The stored rows are loaded, the table is ensured again without a reset
    (rows stay), and the table is read back.
    """
    root = run_dir(spark, "serving_table_reset")
    name = _table_name("logpulse_serving")
    store.create_serving_table(spark, name, f"{root}/table")
    store.insert_with_defaults(spark, name, _stored(spark, tables_dir))
    store.create_serving_table(spark, name, f"{root}/table", reset=False)
    return spark.table(name).select(*STORED_COLUMNS)

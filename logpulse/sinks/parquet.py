"""Columnar stores: the serving table, the decoded-log store and quarantines.

The serving table holds window revisions partitioned by ``window_date`` (the
UTC date of ``window_start``) and, for tables fed by a stream, by
``batch_id``.  Writes overwrite only the partitions they produce (dynamic
partition overwrite), so re-running a batch or a backfill replaces its own
rows instead of adding copies, and other dates stay untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.config import COUNT_COLUMNS

_COUNTS = [T.StructField(c, T.LongType(), True) for c in COUNT_COLUMNS]

# Changelog rows a stream appends: one revision of one window per batch.
SERVING_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("window_date", T.DateType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    *_COUNTS,
])

# Stored window counts keyed by a generated id, as the dashboards read them.
STORED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    *_COUNTS,
])

DECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("level", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("event_date", T.DateType(), True),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it is missing."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows to a quarantine table."""
    rows.write.mode("append").parquet(path)


def write_decoded_store(events: DataFrame, path: str,
                        max_records_per_file: int = 5_000_000) -> None:
    """Store decoded, timed events partitioned by ``event_date``.

    No exchange is added: each task writes the dates it holds (Spark sorts
    by the partition column within the task), so a date holding a third of
    all rows is still written by every task in parallel.
    """
    (events.withColumn("event_date", F.to_date("event_time"))
     .write.mode("append").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("event_date").parquet(path))


def _by_date(rows: DataFrame) -> DataFrame:
    """Rows dealt out by ``window_date`` to as many tasks as the cluster runs at once.

    Wrong clocks spread a few rows over thousands of dates, and each date is a file.
    The number of tasks is given, since Spark would merge such small partitions and
    leave all files to one task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "window_date")


def serving_rows(counts: DataFrame, batch_id) -> DataFrame:
    """Window counts as serving rows: ``batch_id, window_date, window_start, window_end, counts``."""
    bid = batch_id if not isinstance(batch_id, int) else F.lit(batch_id)
    return counts.select(bid.cast("bigint").alias("batch_id"),
                         F.to_date("window_start").alias("window_date"),
                         "window_start", "window_end", *COUNT_COLUMNS)


def write_serving_backfill(counts: DataFrame, path: str, batch_id: int = 0) -> None:
    """Write window counts partitioned by ``window_date``, sorted by ``window_start``.

    Only the dates present in ``counts`` are replaced.  The counts have one
    row per window, a few thousand per day, so one sorted file per date
    stays small whatever the volume of events behind it.
    """
    rows = serving_rows(counts, batch_id)
    _dynamic(_by_date(rows).sortWithinPartitions("window_date", "window_start")
             .write).partitionBy("window_date").parquet(path)


def write_serving_batch(rows: DataFrame, path: str) -> None:
    """Write one micro-batch's revisions, partitioned by ``window_date`` and ``batch_id``.

    Overwriting in dynamic mode replaces exactly that batch's partitions, so
    writing a batch again after a restart leaves no copies behind.  Only the
    changed windows move to the tasks that write a date each; the counting
    before that keeps all its partitions.
    """
    _dynamic(_by_date(rows).sortWithinPartitions("window_date", "window_start")
             .write).partitionBy("window_date", "batch_id").parquet(path)


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    """The changelog rows of a serving table written by this module."""
    return spark.read.schema(SERVING_SCHEMA).parquet(path).select(
        "batch_id", "window_date", "window_start", "window_end", *COUNT_COLUMNS)


def organize_by_window_date(stored: DataFrame, path: str) -> None:
    """Lay out stored window rows partitioned by ``window_date`` and sorted by ``window_start``.

    A lookup by window bounds then prunes whole dates and, inside a date,
    skips row groups by their ``window_start`` statistics.
    """
    (stored.withColumn("window_date", F.to_date("window_start"))
     .repartition("window_date").sortWithinPartitions("window_start")
     .write.mode("overwrite").partitionBy("window_date").parquet(path))


def read_organized(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(STORED_SCHEMA.fields + [T.StructField("window_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def lookup_windows(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Every stored revision with ``start <= window_start < end`` from an organized table."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    df = read_organized(spark, path)
    pruned = df.where((F.col("window_date") >= F.to_date(lo))
                      & (F.col("window_date") <= F.to_date(hi))
                      & (F.col("window_start") >= lo) & (F.col("window_start") < hi))
    return pruned.select(*[f.name for f in STORED_SCHEMA.fields])


# ---------------------------------------------------------------------------
# Catalog tables: defaults, reset and compaction


def _ddl_columns(default_zero: bool) -> str:
    counts = ", ".join(f"{c} BIGINT{' DEFAULT 0' if default_zero else ''}"
                       for c in COUNT_COLUMNS)
    return f"id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, {counts}"


def create_serving_table(spark: SparkSession, name: str, location: str,
                         reset: bool = False, partitioned: bool = False) -> None:
    """Create the stored-window table ``name`` at ``location`` if it is missing.

    Count columns default to 0 when an insert leaves them out.  Only with
    ``reset=True`` is an existing table dropped and created again, empty, at
    a fresh folder below ``location`` (the old files are left in place).
    """
    exists = spark.catalog.tableExists(name)
    if exists and not reset:
        return
    where = location
    if exists and reset:
        spark.sql(f"DROP TABLE {name}")
        where = f"{location.rstrip('/')}/reset-{uuid.uuid4().hex[:8]}"
    cols = _ddl_columns(default_zero=True)
    part = ", window_date DATE" if partitioned else ""
    by = " PARTITIONED BY (window_date)" if partitioned else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}{part}) USING parquet"
              f"{by} LOCATION '{where}'")


def insert_with_defaults(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Insert rows that may lack count columns; the missing ones take the default 0.

    An explicit null in a column that is present stays null.
    """
    view = f"_logpulse_insert_{uuid.uuid4().hex[:8]}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(rows.columns)
    spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def compact_closed_dates(spark: SparkSession, name: str, location: str,
                         open_from: dt.date, rows_per_file: int = 5_000_000) -> list:
    """Rewrite each closed ``window_date`` of table ``name`` into few large files.

    Dates before ``open_from`` are closed.  Give today or an earlier date: windows
    of a wrong clock may lie far ahead, so the table itself cannot tell.  All closed dates are rewritten by one job into a new folder,
    range-partitioned so that files hold about ``rows_per_file`` rows and a
    large date is split over several tasks.  Each date is then switched to
    its new files by one catalog update, so a reader plans with either the
    old or the new files of a date, never a mix.  Rows are not changed.
    Returns the dates switched.
    """
    table = spark.table(name)
    closed = table.where(F.col("window_date") < F.lit(open_from))
    n_rows = closed.count()
    if n_rows == 0:
        return []
    n_files = max(1, -(-n_rows // rows_per_file))
    target = f"{location.rstrip('/')}/compacted-{uuid.uuid4().hex[:8]}"
    (closed.repartitionByRange(n_files, "window_date", "window_start", "id")
     .sortWithinPartitions("window_date", "window_start", "id")
     .write.mode("errorifexists").partitionBy("window_date").parquet(target))
    dates = [r[0] for r in closed.select("window_date").distinct().collect()]
    for d in sorted(dates):
        spark.sql(f"ALTER TABLE {name} PARTITION (window_date = DATE'{d.isoformat()}') "
                  f"SET LOCATION '{target}/window_date={d.isoformat()}'")
    spark.catalog.refreshTable(name)
    return dates

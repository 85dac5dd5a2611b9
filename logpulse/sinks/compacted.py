"""Compaction of the serving table that a stream writes.

Every trigger adds a folder per batch, so old dates end up in thousands of
small files.  Compaction rewrites closed dates into few files and registers
them, one partition per ``window_date``, in a catalog table.  A date that the
catalog lists is read from there and any other from the stream's own folders.
One catalog update per date therefore switches readers from its old files to
its new ones, never to a mix.

The stream's own files of a compacted date stay where they are and are not even
listed by readers; remove them by whatever retention rule the store has, once
the queries that began before the compaction have ended.

A date is rewritten by one writer at a time: compact only dates that the stream
has left behind, and not while a stored batch is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, run_dir
from logpulse.sinks.parquet import SERVING_SCHEMA, child_names, write_serving_batch

ROWS_PER_FILE = 5_000_000
_COLUMNS = ("batch_id", "window_date", "window_start", "window_end", *COUNT_COLUMNS)
_PREFIX = "window_date="


def create_compacted_dates(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog table that lists the compacted dates, if it is missing."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERVING_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY (window_date) LOCATION '{location}'")


def compacted_dates(spark: SparkSession, name: str) -> set[dt.date]:
    """The dates that table ``name`` holds: one entry per day, whatever the volume."""
    return {dt.date.fromisoformat(r[0].removeprefix(_PREFIX)) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _date_of(folder: str) -> dt.date | None:
    """The date of a stream folder; None for other folders, null dates and years beyond 9999."""
    try:
        return dt.date.fromisoformat(folder.removeprefix(_PREFIX)) if folder.startswith(_PREFIX) else None
    except ValueError:
        return None


def _streamed(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SERVING_SCHEMA).select(*_COLUMNS)
    return (spark.read.schema(SERVING_SCHEMA).option("basePath", path)
            .parquet(*(f"{path}/{folder}" for folder in folders)).select(*_COLUMNS))


def read_compacted(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every stored revision: compacted dates from table ``name``, the others from the stream's folders."""
    done = compacted_dates(spark, name)
    folders = [f for f in child_names(spark, path) if f.startswith(_PREFIX) and _date_of(f) not in done]
    closed = spark.table(name).where(F.col("window_date").isin(sorted(done))).select(*_COLUMNS)
    return closed.unionAll(_streamed(spark, path, folders))


def _switch(spark: SparkSession, name: str, rows: DataFrame, known: set[dt.date], rows_per_file: int) -> list[dt.date]:
    """Write ``rows``, whole dates, to a new folder and point the catalog at it, date by date."""
    target = f"{run_dir(spark, 'compacted')}/dates"
    files = max(1, -(-rows.count() // rows_per_file))
    # Ranges cut at batches as well as dates, so that a date with most of the rows is still written by many tasks.
    (rows.repartitionByRange(files, "window_date", "window_start", "batch_id")
     .sortWithinPartitions("window_date", "window_start", "batch_id").write.partitionBy("window_date").parquet(target))
    dates = sorted(filter(None, map(_date_of, child_names(spark, target))))
    for date in dates:
        partition, folder = f"PARTITION (window_date = DATE'{date}')", f"'{target}/{_PREFIX}{date}'"
        spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {folder}" if date in known else
                  f"ALTER TABLE {name} ADD {partition} LOCATION {folder}")
    spark.catalog.refreshTable(name)
    return dates


def compact_streamed_dates(spark: SparkSession, path: str, name: str, open_from: dt.date,
                           rows_per_file: int = ROWS_PER_FILE) -> list[dt.date]:
    """Rewrite the dates before ``open_from`` that are not compact yet, and return them.

    One job writes them all.  If it is cut off, readers keep the old files and
    the next call starts again.  No row is changed.
    """
    done = compacted_dates(spark, name)
    dates = {f: _date_of(f) for f in child_names(spark, path)}
    closed = [f for f, date in dates.items() if date is not None and date < open_from and date not in done]
    return _switch(spark, name, _streamed(spark, path, closed), done, rows_per_file) if closed else []


def write_compacted_batch(rows: DataFrame, path: str, name: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write serving rows of one or more batches; a batch stored before is replaced, date by date.

    Rows of compacted dates are rare: late repeats.  Those dates are rewritten
    with the batch's new rows in place of its old ones, and switched as a whole.
    """
    spark = rows.sparkSession
    done = compacted_dates(spark, name)
    in_closed = F.coalesce(F.col("window_date").isin(sorted(done)), F.lit(False))
    late = rows.where(in_closed).select(*_COLUMNS)
    touched = [r[0] for r in late.select("window_date").distinct().collect()]
    if touched:
        stored = spark.table(name).where(F.col("window_date").isin(touched)).select(*_COLUMNS)
        kept = stored.join(late.select("window_date", "batch_id").distinct(), ["window_date", "batch_id"], "left_anti")
        _switch(spark, name, kept.select(*_COLUMNS).unionAll(late), done, rows_per_file)
    write_serving_batch(rows.where(~in_closed), path)

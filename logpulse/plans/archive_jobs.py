"""Batch jobs over archived JSON-lines log files (``log_archive``).

``log_archive`` holds the archive as a text read gives it: one row per line
with the file's path, line number and modification time.  A landed archive
of files is read into the same shape by
:func:`logpulse.sources.archive.read_archive_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.config import ensure_utc, run_dir, table_path
from logpulse.operators.decode import decode_lines, rejected_lines
from logpulse.operators.windows import level_counts
from logpulse.sinks.parquet import write_quarantine
from logpulse.sources.archive import read_archive_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_archive_table(spark, table_path(tables_dir, "log_archive"))


def decode_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived line decoded into event time, level and message."""
    return decode_lines(_lines(spark, tables_dir))


def rejected_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines whose event time does not decode, written to a quarantine table."""
    path = f"{run_dir(spark, 'rejected_archive_lines')}/quarantine"
    write_quarantine(rejected_lines(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path).select("file_path", "line_no", "value")


def level_counts_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts per 30 s window sliding by 15 s over the archive, as a backfill."""
    lines = decode_lines(_lines(spark, tables_dir), ("event_time", "level"), ())
    return level_counts(lines.select("event_time", "level"))

"""Compaction of a streamed serving table, on rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS
from logpulse.sinks import compacted
from logpulse.sinks.parquet import write_serving_batch

DAY = 86400


def _rows(spark, *rows):
    """(batch_id, first second of the window, error count) as serving rows."""
    return spark.createDataFrame(rows, "batch_id long, s long, n long").select(
        "batch_id", F.to_date(F.timestamp_seconds("s")).alias("window_date"), F.timestamp_seconds("s").alias("window_start"),
        F.timestamp_seconds(F.col("s") + 30).alias("window_end"),
        *[(F.col("n") if c == "error_count" else F.lit(None).cast("long")).alias(c) for c in COUNT_COLUMNS])


def _content(df):
    return sorted(map(tuple, df.select("batch_id", F.unix_seconds("window_start"), F.datediff("window_date", F.lit("1970-01-01")),
                                       "error_count", "info_count").collect()))


def test_compaction_keeps_rows_and_batches_replaceable(spark, tmp_path):
    path, name = str(tmp_path / "serving"), "compaction_test"
    far = 253402300800 + 5 * DAY  # beyond the year 9999
    stored = [(b, d * DAY + 15 * b, b) for b in range(6) for d in (-2, 0, 1, 2)] + [(7, far, 1)]
    write_serving_batch(_rows(spark, *stored), path)
    compacted.create_compacted_dates(spark, name, str(tmp_path / "unused"))
    def as_read():
        return _content(compacted.read_compacted(spark, path, name))

    before = as_read()
    assert before == sorted((b, s, s // DAY, n, None) for b, s, n in stored)

    switched = compacted.compact_streamed_dates(spark, path, name, dt.date(1970, 1, 2))
    assert switched == [dt.date(1969, 12, 30), dt.date(1970, 1, 1)]
    assert as_read() == before
    files = {f.rsplit("/", 1)[0] for f in compacted.read_compacted(spark, path, name).inputFiles()}
    assert sum("/compacted" in f for f in files) == 2 and len(files) == 2 + 2 * 6 + 1
    assert compacted.compact_streamed_dates(spark, path, name, dt.date(1970, 1, 2)) == []

    # Batch 3 again: the same rows change nothing, other rows take the place of its old ones.
    again = [(b, s, n) for b, s, n in stored if b == 3]
    compacted.write_compacted_batch(_rows(spark, *again), path, name)
    assert as_read() == before
    compacted.write_compacted_batch(_rows(spark, (3, 30, 9), (3, DAY + 30, 9)), path, name)
    expected = [r for r in stored if not (r[0] == 3 and r[1] // DAY in (0, 1))] + [(3, 30, 9), (3, DAY + 30, 9)]
    assert as_read() == sorted((b, s, s // DAY, n, None) for b, s, n in expected)


def test_an_empty_table_stays_empty(spark, tmp_path):
    path, name = str(tmp_path / "missing"), "compaction_of_nothing"
    compacted.create_compacted_dates(spark, name, str(tmp_path / "unused"))
    assert compacted.compact_streamed_dates(spark, path, name, dt.date(2025, 1, 1)) == []
    assert compacted.read_compacted(spark, path, name).count() == 0

"""Stores and readers: archive files, table reset, compaction, defaults, JDBC."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS
from logpulse.sinks import parquet as store
from logpulse.sources.archive import read_archive_files

STORED = ["id", "window_start", "window_end", *COUNT_COLUMNS]


def _land(table_path: str, root: str) -> None:
    """Write the lines of an archive table back as files below ``root``."""
    rows = pq.read_table(table_path).to_pylist()
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["file_path"], []).append((r["line_no"], r["value"], r["file_modified"]))
    for path, lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        lines.sort()
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(v + "\n" for _, v, _ in lines))
        mtime = lines[0][2].timestamp()
        os.utime(target, (mtime, mtime))


def test_archive_files_read_back_as_lines(spark, data_root, tmp_path):
    table = os.path.join(data_root, "odd", "log_archive.parquet")
    root = str(tmp_path / "archive")
    _land(table, root)
    # The text reader drops a byte-order mark at the start of a file; the
    # filesystem keeps modification times in milliseconds.
    no_bom = F.regexp_replace("value", "^\ufeff", "").alias("value")
    got = read_archive_files(spark, root).select(
        "file_path", "line_no", no_bom,
        F.floor(F.unix_micros("file_modified") / 1000).alias("ms"))
    want = spark.read.parquet(table).select(
        "file_path", "line_no", no_bom,
        F.floor(F.unix_micros("file_modified") / 1000).alias("ms"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_large_files_are_numbered_across_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    lines = [f'{{"timestamp": {1741000000 + i}, "level": "INFO", "message": "{"x" * 50}"}}'
             for i in range(30000)]
    (root / "host-00.jsonl").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        df = read_archive_files(spark, str(root))
        assert df.rdd.getNumPartitions() > 4
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def _name() -> str:
    return f"t_{uuid.uuid4().hex[:10]}"


def test_reset_only_when_requested(spark, data_root, tmp_path):
    name = _name()
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "log_data.parquet")).select(*STORED)
    store.create_serving_table(spark, name, str(tmp_path / "t"))
    store.insert_with_defaults(spark, name, stored)
    store.create_serving_table(spark, name, str(tmp_path / "t"))
    assert spark.table(name).count() == stored.count()
    store.create_serving_table(spark, name, str(tmp_path / "t"), reset=True)
    assert spark.table(name).count() == 0


def test_missing_counts_take_default_zero_but_nulls_stay(spark, tmp_path):
    name = _name()
    store.create_serving_table(spark, name, str(tmp_path / "t"))
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 0, 0, 30), None, 4)],
        "id long, window_start timestamp, window_end timestamp, info_count long, error_count long")
    store.insert_with_defaults(spark, name, rows)
    r = spark.table(name).first()
    assert (r.debug_count, r.info_count, r.warn_count, r.error_count) == (0, None, 0, 4)


def test_compaction_rewrites_closed_dates_into_few_files(spark, data_root, tmp_path):
    name = _name()
    stored = (spark.read.parquet(os.path.join(data_root, "sf0.1", "log_data.parquet"))
              .select(*STORED).withColumn("window_date", F.to_date("window_start")))
    store.create_serving_table(spark, name, str(tmp_path / "t"), partitioned=True)
    stored.repartition(16).write.insertInto(name)
    before = spark.table(name).select(F.input_file_name()).distinct().count()
    dates = store.compact_closed_dates(spark, name, str(tmp_path), open_from=dt.date(2025, 3, 2))
    after = spark.table(name).select(F.input_file_name()).distinct().count()
    assert dates and after < before
    got = spark.table(name).select(*STORED)
    assert got.exceptAll(stored.select(*STORED)).count() == 0
    assert stored.select(*STORED).exceptAll(got).count() == 0


def _revisions(spark, batch_id, counts_by_start):
    """Made-up revisions of one batch: INFO counts by window start in seconds."""
    rows = [(batch_id, start, info) for start, info in counts_by_start.items()]
    return spark.createDataFrame(rows, "batch_id long, s long, info long").select(
        "batch_id", F.timestamp_seconds("s").alias("window_start"),
        F.timestamp_seconds(F.col("s") + 30).alias("window_end"),
        *[(F.col("info") if c == "info_count" else F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS])


def _current(table, spark):
    rows = table.read(spark).select(F.unix_seconds("window_start").alias("s"), "last_batch_id", "info_count").collect()
    assert len(rows) == len({r.s for r in rows})
    return {r.s: (r.last_batch_id, r.info_count) for r in rows}


def test_dates_of_a_serving_table_are_written_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from logpulse.sinks.parquet import write_serving_backfill

    # Made-up counts of wrong clocks: one window on each of 40 dates.
    start = F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 86_400)
    counts = spark.range(40).select(start.alias("window_start"), (start + F.expr("INTERVAL 30 seconds")).alias("window_end"),
                                    *[F.lit(1).cast("long").alias(f"{lv}_count") for lv in ("debug", "info", "warn", "error")])
    write_serving_backfill(counts, str(tmp_path / "serving"))
    files = [f.name for f in (tmp_path / "serving").rglob("*.parquet")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) >= 3

"""Physical plans: one exchange, no Python, one parse per row, pushed-down filters."""

from __future__ import annotations

import datetime as dt
import os

from logpulse.plans import serving_jobs as S
from logpulse.plans import topic_jobs as J
from logpulse.sinks import parquet as store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> set:
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    return {f.split(":")[0] for f in schema.split(",")}


def test_level_counts_has_one_exchange_and_no_python(spark, data_root):
    plan = _plan(J.level_counts(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json(") == 1
    assert _read_schema(plan) == {"value"}


def test_decoding_reads_only_the_needed_columns(spark, data_root):
    plan = _plan(J.late_arrivals(spark, os.path.join(data_root, "sf0.01")))
    assert _read_schema(plan) == {"partition", "offset", "value", "timestamp"}
    assert plan.count("from_json(") == 1


def test_recent_timeline_pushes_the_range_to_the_scan(spark, data_root):
    plan = _plan(S.timeline_recent(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "PushedFilters" in scan[0] and "window_start" in scan[0].split("PushedFilters")[1]


def test_window_lookup_prunes_dates(spark, data_root, tmp_path):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "log_data.parquet"))
    path = str(tmp_path / "organized")
    store.organize_by_window_date(stored, path)
    lookup = store.lookup_windows(spark, path, dt.datetime(2025, 3, 2, 23, 50, tzinfo=dt.timezone.utc),
                                  dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc))
    plan = _plan(lookup)
    assert "PartitionFilters: [isnotnull(window_date" in plan

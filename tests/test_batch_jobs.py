"""Batch jobs against their DuckDB reference SQL, on sf0.01 and on the odd copy."""

from __future__ import annotations

import os

import pytest

from logpulse.plans import archive_jobs as A
from logpulse.plans import history_jobs as H
from logpulse.plans import reference_sql as R
from logpulse.plans import serving_jobs as S
from logpulse.plans import stream_jobs as SJ
from logpulse.plans import topic_jobs as J
from oracle import assert_matches_sql

CASES = [
    (J.decode_log_messages, R.DECODE_LOG_MESSAGES_SQL),
    (J.rejected_messages, R.REJECTED_MESSAGES_SQL),
    (J.raw_topic_scan, R.RAW_TOPIC_SCAN_SQL),
    (J.valid_time_events, R.VALID_TIME_EVENTS_SQL),
    (J.level_filter, R.LEVEL_FILTER_ERROR_SQL),
    (J.future_event_times, R.FUTURE_EVENT_TIMES_SQL),
    (J.late_arrivals, R.LATE_ARRIVALS_SQL),
    (J.partition_offset_ranges, R.PARTITION_OFFSET_RANGES_SQL),
    (J.repeated_messages, R.REPEATED_MESSAGES_SQL),
    (J.window_assignment, R.WINDOW_ASSIGNMENT_SQL),
    (J.level_counts, R.LEVEL_COUNTS_SQL),
    (J.level_counts_two_hour, R.LEVEL_COUNTS_TWO_HOUR_SQL),
    (J.level_counts_tumbling, R.LEVEL_COUNTS_TUMBLING_SQL),
    (J.level_share_per_window, R.LEVEL_SHARE_PER_WINDOW_SQL),
    (J.error_wave_windows, R.ERROR_WAVE_WINDOWS_SQL),
    (J.error_wave_episodes, R.ERROR_WAVE_EPISODES_SQL),
    (J.watermark_progress, R.WATERMARK_PROGRESS_SQL),
    (J.watermark_dropped_rows, R.WATERMARK_DROPPED_ROWS_SQL),
    (J.decoded_log_store, R.DECODED_LOG_STORE_SQL),
    (J.topic_backfill_serving, R.TOPIC_BACKFILL_SERVING_SQL),
    (S.serving_table_scan, R.SERVING_TABLE_SCAN_SQL),
    (S.latest_revisions, R.LATEST_REVISIONS_SQL),
    (S.repeated_revisions, R.REPEATED_REVISIONS_SQL),
    (S.revision_regressions, R.REVISION_REGRESSIONS_SQL),
    (S.missing_window_slots, R.MISSING_WINDOW_SLOTS_SQL),
    (S.level_totals_from_serving, R.LEVEL_TOTALS_FROM_SERVING_SQL),
    (S.level_totals_per_day, R.LEVEL_TOTALS_PER_DAY_SQL),
    (S.timeline, R.TIMELINE_SQL),
    (S.timeline_recent, R.TIMELINE_RECENT_SQL),
    (S.timeline_as_stored, R.TIMELINE_AS_STORED_SQL),
    (S.level_distribution, R.LEVEL_DISTRIBUTION_SQL),
    (S.level_distribution_as_stored, R.LEVEL_DISTRIBUTION_AS_STORED_SQL),
    (S.top_error_windows, R.TOP_ERROR_WINDOWS_SQL),
    (S.serving_window_lookup, R.SERVING_WINDOW_LOOKUP_SQL),
    (S.serving_compaction, R.SERVING_TABLE_SCAN_SQL),
    (S.serving_insert_defaults, R.SERVING_INSERT_DEFAULTS_SQL),
    (S.serving_table_reset, R.SERVING_TABLE_SCAN_SQL),
    (A.decode_archive_lines, R.DECODE_ARCHIVE_LINES_SQL),
    (A.rejected_archive_lines, R.REJECTED_ARCHIVE_LINES_SQL),
    (A.level_counts_archive, R.LEVEL_COUNTS_ARCHIVE_SQL),
    (SJ.level_counts_replay_batch, R.REPLAY_CHANGELOG_SQL),
    (H.log_event_history, R.LOG_EVENT_HISTORY_SQL),
    (H.archive_load_once, R.ARCHIVE_LOAD_ONCE_SQL),
    (H.streamed_dashboard_panels, R.STREAMED_DASHBOARD_PANELS_SQL),
    (H.serving_repair, R.SERVING_REPAIR_SQL),
    (H.serving_history_cutover, R.SERVING_HISTORY_CUTOVER_SQL),
    (H.error_message_patterns, R.ERROR_MESSAGE_PATTERNS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    tables = os.path.join(data_root, dataset)
    assert_matches_sql(job(spark, tables), tables, sql)

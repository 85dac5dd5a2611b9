"""Reference SQL for DuckDB, stating what the batch jobs return.

Each constant is a complete query over the tables ``log_messages``,
``log_archive`` and ``log_data`` registered as views under those names.  The
tests run them in DuckDB and compare the rows with the Spark jobs.  Times are
returned as UTC timestamps without a zone.
"""

# Decoding of topic records: UTF-8 text (invalid bytes as U+FFFD), one JSON
# object, the numeric timestamp in epoch seconds truncated to microseconds.
_TEXT = """CASE WHEN {c} IS NULL THEN NULL
         WHEN try(decode({c})) IS NOT NULL THEN decode({c})
         ELSE regexp_replace(replace({c}::VARCHAR, '\\x22', '"'),
                             '\\\\x[89A-Fa-f][0-9A-Fa-f]', chr(65533), 'g') END"""

_DECODE_FIELDS = """CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN make_timestamp(try_cast(try(trunc(
             try_cast(json_extract(j, '$.timestamp')::VARCHAR AS DECIMAL(38, 18)) * 1000000))
             AS BIGINT)) END AS event_time,
       json_extract_string(j, '$.level') AS level,
       json_extract_string(j, '$.message') AS message"""

DECODED_MESSAGES_CTE = f"""WITH texts AS (
  SELECT key, value, topic, partition, "offset",
         "timestamp" AT TIME ZONE 'UTC' AS broker_time,
         {_TEXT.format(c='key')} AS key_text,
         {_TEXT.format(c='value')} AS value_text
  FROM log_messages
), objects AS (
  SELECT *, CASE WHEN json_valid(value_text) AND json_type(value_text) = 'OBJECT'
                 THEN value_text::JSON END AS j
  FROM texts
), decoded AS (
  SELECT key, value, topic, partition, "offset", broker_time, key_text, value_text,
       {_DECODE_FIELDS}
  FROM objects
)"""

DECODED_LINES_CTE = f"""WITH objects AS (
  SELECT file_path, line_no, value, file_modified AT TIME ZONE 'UTC' AS file_modified,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM log_archive
), decoded AS (
  SELECT file_path, line_no, value, file_modified,
       {_DECODE_FIELDS}
  FROM objects
)"""

# Sliding windows: the two 15 s-aligned starts s with s <= t < s + 30 s.
_HOPS = """, hops AS (
  SELECT *, make_timestamp(start_us) AS window_start,
         make_timestamp(start_us + {size_us}) AS window_end
  FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % {slide_us}) + {slide_us}) % {slide_us}
                  - k * {slide_us} AS start_us
        FROM decoded, range({n}) r(k)
        WHERE event_time IS NOT NULL)
)"""


def _hops(size_s: int = 30, slide_s: int = 15) -> str:
    return _HOPS.format(size_us=size_s * 1_000_000, slide_us=slide_s * 1_000_000,
                        n=-(-size_s // slide_s))


_COUNTS = """count(*) FILTER (WHERE level = 'DEBUG') AS debug_count,
       count(*) FILTER (WHERE level = 'INFO') AS info_count,
       count(*) FILTER (WHERE level = 'WARN') AS warn_count,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count"""


def _level_counts(size_s: int, slide_s: int, cte: str = DECODED_MESSAGES_CTE) -> str:
    return f"""{cte}{_hops(size_s, slide_s)}
SELECT window_start, window_end, {_COUNTS}
FROM hops GROUP BY window_start, window_end"""


DECODE_LOG_MESSAGES_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", broker_time, event_time, level, message FROM decoded"""

REJECTED_MESSAGES_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", broker_time, value_text AS raw_value
FROM decoded WHERE event_time IS NULL"""

RAW_TOPIC_SCAN_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT topic, partition, "offset", broker_time, key_text, value_text FROM decoded"""

VALID_TIME_EVENTS_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", event_time, level, message
FROM decoded WHERE event_time IS NOT NULL"""

LEVEL_FILTER_ERROR_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", event_time, level, message
FROM decoded WHERE level = 'ERROR'"""

FUTURE_EVENT_TIMES_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", broker_time, event_time,
       (epoch_us(event_time) - epoch_us(broker_time)) / 1e6 AS ahead_seconds
FROM decoded
WHERE event_time IS NOT NULL AND epoch_us(event_time) > epoch_us(broker_time) + 3600000000"""

LATE_ARRIVALS_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", event_time, broker_time, level,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM decoded
WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > 30000000"""

PARTITION_OFFSET_RANGES_SQL = """SELECT partition, min("offset") AS min_offset,
       max("offset") AS max_offset, count(*) AS records,
       count(DISTINCT "offset") AS distinct_offsets,
       min("timestamp") AT TIME ZONE 'UTC' AS first_broker_time,
       max("timestamp") AT TIME ZONE 'UTC' AS last_broker_time
FROM log_messages GROUP BY partition"""

REPEATED_MESSAGES_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT any_value(key_text) AS key_text, any_value(value_text) AS value_text,
       count(*) AS copies, count(DISTINCT (partition, "offset")) AS distinct_offsets
FROM decoded GROUP BY key, value HAVING count(*) > 1"""

WINDOW_ASSIGNMENT_SQL = f"""{DECODED_MESSAGES_CTE}{_hops()}
SELECT partition, "offset", event_time, level, window_start, window_end FROM hops"""

LEVEL_COUNTS_SQL = _level_counts(30, 15)
LEVEL_COUNTS_TWO_HOUR_SQL = _level_counts(7200, 3600)
LEVEL_COUNTS_TUMBLING_SQL = _level_counts(30, 30)
LEVEL_COUNTS_ARCHIVE_SQL = _level_counts(30, 15, DECODED_LINES_CTE)

LEVEL_SHARE_PER_WINDOW_SQL = f"""{DECODED_MESSAGES_CTE}{_hops()}
, counts AS (SELECT window_start, window_end, {_COUNTS} FROM hops GROUP BY ALL)
, longform AS (
  SELECT window_start, window_end, 'DEBUG' AS level, debug_count AS log_count,
         debug_count + info_count + warn_count + error_count AS total FROM counts
  UNION ALL SELECT window_start, window_end, 'INFO', info_count,
         debug_count + info_count + warn_count + error_count FROM counts
  UNION ALL SELECT window_start, window_end, 'WARN', warn_count,
         debug_count + info_count + warn_count + error_count FROM counts
  UNION ALL SELECT window_start, window_end, 'ERROR', error_count,
         debug_count + info_count + warn_count + error_count FROM counts)
SELECT window_start, window_end, level, log_count,
       CASE WHEN total > 0 THEN 100.0 * log_count / total END AS percent
FROM longform"""

ERROR_WAVE_WINDOWS_SQL = f"""{DECODED_MESSAGES_CTE}{_hops()}
, counts AS (SELECT window_start, window_end, {_COUNTS} FROM hops GROUP BY ALL)
SELECT window_start, window_end, error_count,
       debug_count + info_count + warn_count + error_count AS total,
       error_count / (debug_count + info_count + warn_count + error_count) AS error_share
FROM counts
WHERE debug_count + info_count + warn_count + error_count >= 5
  AND error_count > 0.5 * (debug_count + info_count + warn_count + error_count)"""

_BATCHES = """, batches AS (
  SELECT batch_hour, row_number() OVER (ORDER BY batch_hour) - 1 AS batch_id,
         records, max_event_time
  FROM (SELECT date_trunc('hour', broker_time) AS batch_hour, count(*) AS records,
               max(event_time) AS max_event_time
        FROM decoded GROUP BY 1)
), progress AS (
  SELECT *, lag(watermark, 2) OVER (ORDER BY batch_id) AS cutoff
  FROM (SELECT *, max(max_event_time) OVER (ORDER BY batch_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  - INTERVAL 30 SECOND AS watermark
        FROM batches)
)"""

WATERMARK_PROGRESS_SQL = f"""{DECODED_MESSAGES_CTE}{_BATCHES}
SELECT batch_id, batch_hour, records, max_event_time, watermark, cutoff FROM progress"""

_PAIRS = """, pairs AS (
  SELECT h.*, p.batch_id, p.cutoff,
         coalesce(h.window_end <= p.cutoff, false) AS late
  FROM hops h JOIN progress p ON date_trunc('hour', h.broker_time) = p.batch_hour
)"""

WATERMARK_DROPPED_ROWS_SQL = f"""{DECODED_MESSAGES_CTE}{_BATCHES}{_hops()}{_PAIRS}
SELECT p.batch_id, p.batch_hour, coalesce(d.n, 0) AS dropped_rows
FROM progress p LEFT JOIN (SELECT batch_id, count(*) AS n FROM pairs WHERE late GROUP BY 1) d
  USING (batch_id)"""

_CHANGELOG = """, per_batch AS (
  SELECT batch_id, window_start, window_end, {counts}
  FROM pairs WHERE NOT late GROUP BY ALL
)
SELECT batch_id, window_start, window_end,
       sum(debug_count) OVER w AS debug_count, sum(info_count) OVER w AS info_count,
       sum(warn_count) OVER w AS warn_count, sum(error_count) OVER w AS error_count
FROM per_batch
WINDOW w AS (PARTITION BY window_start, window_end ORDER BY batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""".replace("{counts}", _COUNTS)

REPLAY_CHANGELOG_SQL = f"""{DECODED_MESSAGES_CTE}{_BATCHES}{_hops()}{_PAIRS}{_CHANGELOG}"""

# The replay with event times more than an hour ahead of the broker removed
# before batching.
REPLAY_CHANGELOG_TIME_BOUND_SQL = (
    DECODED_MESSAGES_CTE.replace("), decoded AS (", "), decoded_unbounded AS (")
    + """, decoded AS (
  SELECT * FROM decoded_unbounded
  WHERE event_time IS NULL OR epoch_us(event_time) <= epoch_us(broker_time) + 3600000000
)""" + _BATCHES + _hops() + _PAIRS + _CHANGELOG)

DECODED_LOG_STORE_SQL = f"""{DECODED_MESSAGES_CTE}
SELECT partition, "offset", CAST(event_time AS DATE) AS event_date, event_time, level, message
FROM decoded WHERE event_time IS NOT NULL"""

TOPIC_BACKFILL_SERVING_SQL = f"""{DECODED_MESSAGES_CTE}{_hops()}
SELECT 0::BIGINT AS batch_id, CAST(window_start AS DATE) AS window_date,
       window_start, window_end, {_COUNTS}
FROM hops GROUP BY window_start, window_end"""

# Archive lines.
DECODE_ARCHIVE_LINES_SQL = f"""{DECODED_LINES_CTE}
SELECT file_path, line_no, file_modified, event_time, level, message FROM decoded"""

REJECTED_ARCHIVE_LINES_SQL = f"""{DECODED_LINES_CTE}
SELECT file_path, line_no, value FROM decoded WHERE event_time IS NULL"""

# The stored changelog.
_STORED = """WITH stored AS (
  SELECT id, window_start AT TIME ZONE 'UTC' AS window_start,
         window_end AT TIME ZONE 'UTC' AS window_end,
         debug_count, info_count, warn_count, error_count
  FROM log_data
), latest AS (
  SELECT * FROM stored WHERE window_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY id DESC) = 1
), kept AS (
  SELECT * FROM latest
  WHERE epoch_us(window_start) % 30000000 = 0
    AND epoch_us(window_end) - epoch_us(window_start) = 30000000
)"""

SERVING_TABLE_SCAN_SQL = f"""{_STORED}
SELECT * FROM stored"""

LATEST_REVISIONS_SQL = f"""{_STORED}
SELECT window_start, window_end, id, debug_count, info_count, warn_count, error_count
FROM latest"""

REPEATED_REVISIONS_SQL = f"""{_STORED}
SELECT id, window_start, first_id FROM (
  SELECT id, window_start,
         min(id) OVER (PARTITION BY window_start, window_end, debug_count, info_count,
                                    warn_count, error_count) AS first_id
  FROM stored)
WHERE id > first_id"""

REVISION_REGRESSIONS_SQL = f"""{_STORED}
SELECT id, window_start, prev_id FROM (
  SELECT id, window_start, debug_count, info_count, warn_count, error_count,
         lag(id) OVER w AS prev_id, lag(debug_count) OVER w AS pd, lag(info_count) OVER w AS pi,
         lag(warn_count) OVER w AS pw, lag(error_count) OVER w AS pe
  FROM stored WHERE window_start IS NOT NULL
  WINDOW w AS (PARTITION BY window_start, window_end ORDER BY id))
WHERE prev_id IS NOT NULL AND (coalesce(debug_count < pd, false) OR coalesce(info_count < pi, false)
   OR coalesce(warn_count < pw, false) OR coalesce(error_count < pe, false))"""

MISSING_WINDOW_SLOTS_SQL = f"""{_STORED}
, slots AS (
  SELECT make_timestamp(lo + k * 15000000) AS window_start
  FROM (SELECT min(epoch_us(window_start)) AS lo, max(epoch_us(window_start)) AS hi FROM stored),
       range(0, (hi - lo) // 15000000 + 1) r(k)
)
SELECT window_start FROM slots
WHERE window_start NOT IN (SELECT window_start FROM stored WHERE window_start IS NOT NULL)"""

LEVEL_TOTALS_FROM_SERVING_SQL = f"""{_STORED}
SELECT count(*) AS windows, coalesce(sum(debug_count), 0)::BIGINT AS debug_total,
       coalesce(sum(info_count), 0)::BIGINT AS info_total,
       coalesce(sum(warn_count), 0)::BIGINT AS warn_total,
       coalesce(sum(error_count), 0)::BIGINT AS error_total
FROM kept"""

LEVEL_TOTALS_PER_DAY_SQL = f"""{_STORED}
SELECT CAST(window_start AS DATE) AS day, count(*) AS windows,
       coalesce(sum(debug_count), 0)::BIGINT AS debug_total,
       coalesce(sum(info_count), 0)::BIGINT AS info_total,
       coalesce(sum(warn_count), 0)::BIGINT AS warn_total,
       coalesce(sum(error_count), 0)::BIGINT AS error_total
FROM kept GROUP BY 1"""

TIMELINE_SQL = f"""{_STORED}
SELECT window_start, window_end, info_count, error_count, debug_count, warn_count
FROM (SELECT * FROM latest ORDER BY window_start DESC, window_end DESC LIMIT 50)
ORDER BY window_start, window_end"""

TIMELINE_RECENT_SQL = f"""{_STORED}
SELECT window_start, window_end, info_count, error_count, debug_count, warn_count
FROM latest
WHERE window_start BETWEEN TIMESTAMP '2025-03-02 23:45:00' AND TIMESTAMP '2025-03-03 00:00:00'
ORDER BY window_start, window_end"""

TIMELINE_AS_STORED_SQL = f"""{_STORED}
SELECT id, window_start, window_end, info_count, error_count, debug_count, warn_count
FROM stored ORDER BY id LIMIT 50"""

_SHARES = """
SELECT level, log_count,
       CASE WHEN log_count IS NOT NULL AND total > 0 THEN 100.0 * log_count / total END AS percent
FROM (SELECT *, coalesce(d, 0) + coalesce(e, 0) + coalesce(i, 0) + coalesce(w, 0) AS total
      FROM one_row) t,
     LATERAL (VALUES ('Debug', d), ('Error', e), ('Info', i), ('Warning', w)) v(level, log_count)"""

LEVEL_DISTRIBUTION_SQL = f"""{_STORED}
, one_row AS (
  SELECT debug_count AS d, error_count AS e, info_count AS i, warn_count AS w
  FROM latest ORDER BY window_start DESC, window_end DESC LIMIT 1
){_SHARES}"""

LEVEL_DISTRIBUTION_AS_STORED_SQL = f"""{_STORED}
, first_rows AS (SELECT * FROM stored ORDER BY id LIMIT 50)
, one_row AS (
  SELECT arg_max(debug_count, id) FILTER (WHERE debug_count IS NOT NULL) AS d,
         arg_max(error_count, id) FILTER (WHERE error_count IS NOT NULL) AS e,
         arg_max(info_count, id) FILTER (WHERE info_count IS NOT NULL) AS i,
         arg_max(warn_count, id) FILTER (WHERE warn_count IS NOT NULL) AS w
  FROM first_rows
){_SHARES}"""

TOP_ERROR_WINDOWS_SQL = f"""{_STORED}
SELECT CAST(row_number() OVER (ORDER BY error_count DESC, window_start, window_end) AS INTEGER) AS rank,
       window_start, window_end, error_count,
       coalesce(debug_count, 0) + coalesce(info_count, 0) + coalesce(warn_count, 0)
         + coalesce(error_count, 0) AS total
FROM latest WHERE error_count IS NOT NULL
ORDER BY error_count DESC, window_start, window_end LIMIT 10"""

SERVING_WINDOW_LOOKUP_SQL = f"""{_STORED}
SELECT * FROM stored
WHERE window_start >= TIMESTAMP '2025-03-02 23:50:00' AND window_start < TIMESTAMP '2025-03-03 00:00:00'"""

SERVING_INSERT_DEFAULTS_SQL = f"""{_STORED}
SELECT id, window_start, window_end, 0::BIGINT AS debug_count, info_count,
       0::BIGINT AS warn_count, error_count
FROM stored"""

# Replay-derived tables.
SERVING_PARQUET_SINK_SQL = f"""SELECT *, CAST(window_start AS DATE) AS window_date
FROM ({REPLAY_CHANGELOG_SQL})"""

SINK_FAILURE_LOG_AND_CONTINUE_SQL = f"""SELECT * FROM ({REPLAY_CHANGELOG_SQL})
WHERE batch_id <> 3"""

LATEST_WINDOW_UPSERT_SQL = f"""SELECT window_start, window_end, batch_id AS last_batch_id,
       debug_count, info_count, warn_count, error_count
FROM ({REPLAY_CHANGELOG_SQL})
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC) = 1"""

SERVING_FANOUT_TWO_SINKS_SQL = f"""SELECT 'parquet' AS sink, * FROM ({REPLAY_CHANGELOG_SQL})
UNION ALL SELECT 'jdbc' AS sink, * FROM ({REPLAY_CHANGELOG_SQL})"""

APPEND_MODE_FINAL_WINDOWS_SQL = f"""SELECT window_start, window_end,
       debug_count, info_count, warn_count, error_count
FROM ({REPLAY_CHANGELOG_SQL})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM ({DECODE_LOG_MESSAGES_SQL}))
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC) = 1"""

RAW_TOPIC_STREAM_ARCHIVE_SQL = """SELECT partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date, key, value
FROM log_messages"""

# Archive lines replayed by the hour their file landed, latest revision kept.
ARCHIVE_FILE_STREAM_COUNTS_SQL = (
    DECODED_LINES_CTE.replace("file_modified AT TIME ZONE 'UTC' AS file_modified,",
                              "file_modified AT TIME ZONE 'UTC' AS broker_time,")
    .replace("SELECT file_path, line_no, value, file_modified,",
             "SELECT file_path, line_no, value, broker_time,")
    + _BATCHES + _hops() + _PAIRS + _CHANGELOG)
ARCHIVE_FILE_STREAM_COUNTS_SQL = f"""SELECT window_start, window_end, batch_id AS last_batch_id,
       debug_count, info_count, warn_count, error_count
FROM ({ARCHIVE_FILE_STREAM_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC) = 1"""

# The application over the whole topic: every window of the batch counts, in batch 0.
LEVEL_COUNTS_FIRST_BATCH_SQL = f"""SELECT batch_id, window_start, window_end,
       debug_count, info_count, warn_count, error_count
FROM ({TOPIC_BACKFILL_SERVING_SQL})"""

ERROR_WAVE_EPISODES_SQL = f"""WITH waves AS ({ERROR_WAVE_WINDOWS_SQL}),
slots AS (
  SELECT epoch_us(window_start) // 15000000 AS slot, window_end, error_count, error_share
  FROM waves
), gaps AS (
  SELECT *, CASE WHEN slot - lag(slot) OVER (ORDER BY slot) = 1 THEN 0 ELSE 1 END AS new_episode
  FROM slots
), marked AS (
  SELECT *, sum(new_episode) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS episode
  FROM gaps
)
SELECT make_timestamp(min(slot) * 15000000) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, max(error_count) AS max_error_count,
       max(error_share) AS peak_error_share
FROM marked GROUP BY episode"""

# Histories, alerts and patterns.
LOG_EVENT_HISTORY_SQL = f"""SELECT CAST(event_time AS DATE) AS event_date, event_time, level, message,
       count(*) FILTER (WHERE topic) AS topic_copies, count(*) FILTER (WHERE NOT topic) AS archive_copies
FROM (SELECT event_time, level, message, true AS topic FROM ({DECODE_LOG_MESSAGES_SQL})
      UNION ALL SELECT event_time, level, message, false FROM ({DECODE_ARCHIVE_LINES_SQL}))
WHERE event_time IS NOT NULL GROUP BY ALL"""

ARCHIVE_LOAD_ONCE_SQL = f"""WITH files AS (
  SELECT file_path, count(*) AS lines, max(file_modified) AS file_time,
         list(DISTINCT {{'n': line_no, 'v': value}} ORDER BY {{'n': line_no, 'v': value}}) AS content
  FROM log_archive GROUP BY file_path
), decoded_lines AS (
  SELECT file_path, count(event_time) AS events FROM ({DECODE_ARCHIVE_LINES_SQL}) GROUP BY file_path
), named AS (
  SELECT *, first_value(file_path) OVER (PARTITION BY content ORDER BY file_time, file_path) AS loaded FROM files
)
SELECT file_path, lines, events, lines - events AS rejected_lines,
       CASE WHEN loaded <> file_path THEN loaded END AS copy_of
FROM named JOIN decoded_lines USING (file_path)"""

SERVING_REPAIR_SQL = f"""WITH changelog AS ({REPLAY_CHANGELOG_SQL}),
present AS (
  SELECT *, debug_count + info_count + warn_count + error_count AS total FROM changelog
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC) = 1
)
SELECT (SELECT coalesce(max(batch_id) + 1, 0) FROM changelog) AS batch_id, r.*,
       r.debug_count + r.info_count + r.warn_count + r.error_count - coalesce(p.total, 0) AS missed_events
FROM ({LEVEL_COUNTS_SQL}) r LEFT JOIN present p ON r.window_start = p.window_start
WHERE p.window_start IS NULL
   OR (r.debug_count, r.info_count, r.warn_count, r.error_count)
      <> (p.debug_count, p.info_count, p.warn_count, p.error_count)"""

SERVING_HISTORY_CUTOVER_SQL = f"""SELECT window_start, window_end,
       coalesce(sum(debug_count), 0) AS debug_count, coalesce(sum(info_count), 0) AS info_count,
       coalesce(sum(warn_count), 0) AS warn_count, coalesce(sum(error_count), 0) AS error_count,
       CASE count(DISTINCT origin) WHEN 2 THEN 'both' ELSE min(origin) END AS origin
FROM (SELECT window_start, window_end, debug_count, info_count, warn_count, error_count, 'earlier' AS origin
      FROM ({LATEST_REVISIONS_SQL})
      UNION ALL SELECT window_start, window_end, debug_count, info_count, warn_count, error_count, 'topic'
      FROM ({LEVEL_COUNTS_SQL}))
GROUP BY window_start, window_end"""

ERROR_MESSAGE_PATTERNS_SQL = f"""WITH waves AS ({ERROR_WAVE_WINDOWS_SQL}),
errors AS (
  SELECT event_time, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern
  FROM ({DECODE_LOG_MESSAGES_SQL}) WHERE level = 'ERROR' AND message IS NOT NULL
)
SELECT pattern, count(*) AS events,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM waves w WHERE w.window_start <= errors.event_time
                                      AND errors.event_time < w.window_end)) AS wave_events,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM errors GROUP BY pattern"""

ERROR_WAVE_ALERTS_SQL = f"""SELECT batch_id, window_start, window_end, error_count, total,
       error_count / total AS error_share
FROM (SELECT *, debug_count + info_count + warn_count + error_count AS total
      FROM ({REPLAY_CHANGELOG_TIME_BOUND_SQL}))
WHERE total >= 5 AND error_count > 0.5 * total
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id) = 1"""

STREAMED_DASHBOARD_PANELS_SQL = f"""WITH first_rows AS (
  SELECT *, row_number() OVER (ORDER BY batch_id, window_start) AS rank FROM ({REPLAY_CHANGELOG_SQL})
  ORDER BY batch_id, window_start LIMIT 50
), levels AS (
  SELECT f.*, level, log_count, debug_count + info_count + warn_count + error_count AS total
  FROM first_rows f, LATERAL (VALUES ('Debug', debug_count), ('Error', error_count),
                                     ('Info', info_count), ('Warning', warn_count)) v(level, log_count)
)
SELECT 'timeline' AS panel, batch_id, window_start, window_end, level, log_count, NULL::DOUBLE AS percent FROM levels
UNION ALL
SELECT 'distribution', batch_id, window_start, window_end, level, log_count,
       CASE WHEN total > 0 THEN 100.0 * log_count / total END
FROM levels WHERE rank = (SELECT max(rank) FROM first_rows)"""

STREAMED_TABLE_COMPACTION_SQL = f"""SELECT batch_id, CAST(window_start AS DATE) AS window_date,
       window_start, window_end, debug_count, info_count, warn_count, error_count
FROM ({REPLAY_CHANGELOG_TIME_BOUND_SQL})"""

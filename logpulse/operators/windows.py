"""Event-time windows and per-window level counts.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch, also
before 1970.  With the default 30 s size and 15 s slide each event lies in two
windows.  The counts are one hash aggregate keyed by the window: a partial
aggregate per task, one exchange of at most one row per window and task, and a
final aggregate.  The level is a filter of each count, not a grouping key, so
a hot level or a hot window cannot skew the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, LEVELS, WINDOW_SIZE, WINDOW_SLIDE, interval_micros


# Event times this close to the ends of the timestamp range have windows whose
# bounds cannot be represented.
_EDGE_MICROS = 2**63 - 86_400_000_000
_STREAM_LEAD_MICROS = 2_000 * 366 * 86_400_000_000


def _representable(events: DataFrame, time_col: str) -> DataFrame:
    """Events that have windows; computing others would fail the whole job."""
    return events.where(F.col(time_col).between(F.timestamp_micros(F.lit(-_EDGE_MICROS)),
                                                F.timestamp_micros(F.lit(_EDGE_MICROS))))


def level_count_columns(level_col: str = "level", levels=LEVELS):
    """One ``count_if(level = L)`` per level: zero, never null, when a level is absent."""
    return [F.count_if(F.col(level_col) == F.lit(lv)).alias(f"{lv.lower()}_count")
            for lv in levels]


def assign_windows(events: DataFrame, time_col: str = "event_time",
                   size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Add ``window_start`` and ``window_end``: one row per event and window.

    Rows without an event time reach no window and are left out.
    """
    w = F.window(time_col, size, slide)
    return (_representable(events, time_col).withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def level_counts(events: DataFrame, time_col: str = "event_time",
                 level_col: str = "level", size: str = WINDOW_SIZE,
                 slide: str = WINDOW_SLIDE, watermark: str | None = None,
                 levels=LEVELS) -> DataFrame:
    """Count each level per window: ``window_start, window_end, <level>_count...``.

    Works on batch and streaming frames.  Every window holding at least one
    timed event gets a row, whatever the levels: unknown, lower-case or null
    levels add to no count but still create their windows.  ``watermark``
    (a delay such as ``"30 seconds"``) bounds the state of a streaming run.
    """
    df = _representable(events, time_col)
    if watermark is None:
        ahead = 0
    else:
        # A stream's first watermark is 1970-01-01 00:00, which would drop windows
        # that end by then.  Its clock therefore runs some 2,000 years ahead, by
        # whole slides so that windows stay aligned.
        step = interval_micros(slide)
        ahead = -(-_STREAM_LEAD_MICROS // step) * step
        latest = F.timestamp_micros(F.lit(_EDGE_MICROS - ahead))
        df = (df.where(F.col(time_col) <= latest)
              .withColumn(time_col, F.timestamp_micros(F.unix_micros(time_col) + F.lit(ahead)))
              .withWatermark(time_col, watermark))
    counted = (df.groupBy(F.window(time_col, size, slide).alias("window"))
               .agg(*level_count_columns(level_col, levels)))
    bounds = [F.col(f"window.{b}") for b in ("start", "end")]
    if ahead:
        bounds = [F.timestamp_micros(F.unix_micros(b) - F.lit(ahead)) for b in bounds]
    return counted.select(bounds[0].alias("window_start"), bounds[1].alias("window_end"),
                          *[f"{lv.lower()}_count" for lv in levels])


def level_shares(counts: DataFrame, levels=LEVELS) -> DataFrame:
    """Long form: ``window_start, window_end, level, log_count, percent``.

    ``percent`` is the level's share of the window's counted events; all four
    are null where the window holds no counted event.
    """
    cols = [f"{lv.lower()}_count" for lv in levels]
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    stack = ", ".join(f"'{lv}', {c}" for lv, c in zip(levels, cols))
    longform = counts.select(
        "window_start", "window_end", total.alias("_total"),
        F.expr(f"stack({len(levels)}, {stack}) AS (level, log_count)"))
    return longform.select(
        "window_start", "window_end", "level", "log_count",
        F.try_divide(F.col("log_count") * F.lit(100.0), F.nullif("_total", F.lit(0)))
        .cast("double").alias("percent"))


def error_waves(counts: DataFrame, min_events: int = 5,
                share: float = 0.5) -> DataFrame:
    """Windows dominated by ERROR events: ``error_count > share * total``.

    Windows with fewer than ``min_events`` counted events are never reported.
    """
    total = sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))
    return (counts.select("window_start", "window_end", "error_count",
                          total.alias("total"))
            .where((F.col("total") >= min_events)
                   & (F.col("error_count") > F.lit(share) * F.col("total")))
            .withColumn("error_share",
                        (F.col("error_count") / F.col("total")).cast("double")))


def error_wave_episodes(counts: DataFrame, min_events: int = 5, share: float = 0.5,
                        slide_seconds: int = 15) -> DataFrame:
    """Merge runs of consecutive ERROR-dominated windows into episodes.

    Dominated windows (see :func:`error_waves`) whose starts follow each
    other every ``slide_seconds`` form one episode: ``episode_start`` (start
    of its first window), ``episode_end`` (end of its last), ``windows``,
    ``max_error_count`` and ``peak_error_share``.

    Runs are found per UTC day with a window partitioned by day, so no sort
    spans the whole input; runs that touch midnight are then joined across
    days on the small table of per-day runs.
    """
    step = slide_seconds * 1_000_000
    per_day_slots = 86_400 // slide_seconds
    waves = error_waves(counts, min_events, share).select(
        F.expr(f"unix_micros(window_start) div {step}").alias("slot"),
        "window_end", "error_count", "error_share")
    waves = waves.withColumn("day", F.expr(f"floor(slot / {per_day_slots})"))
    in_day = Window.partitionBy("day").orderBy("slot")
    starts = F.coalesce(F.col("slot") - F.lag("slot").over(in_day) != 1, F.lit(True))
    runs = (waves.withColumn("_new", starts.cast("int"))
            .withColumn("_run", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("day", "_run")
            .agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"),
                 F.count(F.lit(1)).alias("windows"),
                 F.max("window_end").alias("episode_end"),
                 F.max("error_count").alias("max_error_count"),
                 F.max("error_share").alias("peak_error_share")))
    # One row per run: far fewer than windows.  A run continues the previous
    # day's run when it starts right after it; chains over days are numbered
    # by a running count of run starts in time order.
    prev_last = F.lag("last_slot").over(Window.orderBy("first_slot"))
    chained = runs.withColumn(
        "_episode", F.sum(F.coalesce(F.col("first_slot") - prev_last != 1, F.lit(True))
                          .cast("int")).over(Window.orderBy("first_slot")
                                             .rowsBetween(Window.unboundedPreceding, 0)))
    return (chained.groupBy("_episode")
            .agg(F.min("first_slot").alias("_first"), F.max("episode_end").alias("episode_end"),
                 F.sum("windows").cast("bigint").alias("windows"),
                 F.max("max_error_count").alias("max_error_count"),
                 F.max("peak_error_share").alias("peak_error_share"))
            .select(F.timestamp_micros(F.col("_first") * F.lit(step)).alias("episode_start"),
                    "episode_end", "windows", "max_error_count", "peak_error_share"))

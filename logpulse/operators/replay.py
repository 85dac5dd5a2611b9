"""Batch model of a replayed stream: hourly micro-batches, watermark, late drops.

A replay feeds the topic to the streaming counts one broker-time hour per
micro-batch.  Spark's streaming aggregation then behaves as follows, and the
functions here compute the same quantities with batch operators:

* batches are the hours that hold input rows, numbered 0, 1, 2 in time order;
* the watermark after batch ``b`` is the greatest event time of batches
  ``<= b`` minus the delay;
* batch ``b`` drops an (event, window) pair when ``window_end <= cutoff(b)``,
  the watermark after batch ``b - 2`` (the late-event filter uses the
  watermark the previous batch started with);
* each emitted row carries the window's counts over all kept pairs so far.

Everything is first reduced to one row per hour, or per hour and window, so
the window functions below run over small tables whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.config import LEVELS, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE, interval_micros


def batch_hours(events: DataFrame, batch_col: str = "broker_time") -> DataFrame:
    """``batch_hour, batch_id, records, max_event_time`` per hour holding input rows."""
    hours = (events.groupBy(F.date_trunc("hour", batch_col).alias("batch_hour"))
             .agg(F.count(F.lit(1)).alias("records"),
                  F.max("event_time").alias("max_event_time")))
    # One row per hour of input: a small table, numbered in time order.
    order = Window.orderBy("batch_hour")
    return hours.withColumn("batch_id", (F.row_number().over(order) - 1).cast("bigint"))


def watermark_progress(events: DataFrame, delay: str = WATERMARK_DELAY,
                       batch_col: str = "broker_time") -> DataFrame:
    """Per batch: ``batch_id, batch_hour, records, max_event_time, watermark, cutoff``."""
    hours = batch_hours(events, batch_col)
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    with_wm = hours.withColumn(
        "watermark", F.max("max_event_time").over(upto) - F.expr(f"INTERVAL {delay}"))
    return with_wm.select(
        "batch_id", "batch_hour", "records", "max_event_time", "watermark",
        F.lag("watermark", 2).over(Window.orderBy("batch_id")).alias("cutoff"))


def hourly_window_summary(events: DataFrame, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE, batch_col: str = "broker_time",
                          levels=LEVELS) -> DataFrame:
    """One pass over the events: a small table keyed by ``(batch_hour, window_start)``.

    Each event gives one row with a null window (counted in ``records``, its
    time in ``max_event_time``) and, when timed, one row per window it falls
    in (counted in ``pairs`` and in the level counts).  Grouping by hour and
    window leaves about one row per window and hour, so everything the replay
    model needs comes from a single scan with one partial-aggregated exchange.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    n = -(-size_us // slide_us)
    t = F.unix_micros("event_time")
    first = t - F.pmod(t, F.lit(slide_us))
    entries = [F.struct(F.lit(True).alias("record"), F.lit(None).cast("bigint").alias("start"))]
    for k in range(n):
        start = first - F.lit(k * slide_us)
        entries.append(F.struct(F.lit(False).alias("record"),
                                F.when(t < start + F.lit(size_us), start).alias("start")))
    hourly = events.select(F.date_trunc("hour", batch_col).alias("batch_hour"),
                           "event_time", "level",
                           F.explode(F.array(*entries)).alias("_e"))
    rows = hourly.where(F.col("_e.record") | F.col("_e.start").isNotNull()).select(
        "batch_hour", "event_time", "level", F.col("_e.record").alias("_record"),
        F.timestamp_micros("_e.start").alias("window_start"))
    pair = ~F.col("_record")
    summary = rows.groupBy("batch_hour", "window_start").agg(
        F.count_if(F.col("_record")).alias("records"),
        F.max(F.when(F.col("_record"), F.col("event_time"))).alias("max_event_time"),
        F.count_if(pair).alias("pairs"),
        *[F.count_if(pair & (F.col("level") == F.lit(lv))).alias(f"{lv.lower()}_count")
          for lv in levels])
    return summary.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size}"))


def _progress_from_summary(summary: DataFrame, delay: str) -> DataFrame:
    hours = (summary.where(F.col("window_start").isNull())
             .select("batch_hour", "records", "max_event_time"))
    order = Window.orderBy("batch_hour")
    numbered = hours.withColumn("batch_id", (F.row_number().over(order) - 1).cast("bigint"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    with_wm = numbered.withColumn(
        "watermark", F.max("max_event_time").over(upto) - F.expr(f"INTERVAL {delay}"))
    return with_wm.select(
        "batch_id", "batch_hour", "records", "max_event_time", "watermark",
        F.lag("watermark", 2).over(Window.orderBy("batch_id")).alias("cutoff"))


def _pairs_with_cutoff(summary: DataFrame, progress: DataFrame) -> DataFrame:
    """Per hour and window: the pair counts, the batch and whether the pairs are late.

    A pair is late when ``window_end <= cutoff`` of its batch, which depends
    only on the batch and the window, so all pairs of a row share the answer.
    """
    pairs = summary.where(F.col("window_start").isNotNull())
    joined = pairs.join(progress.select("batch_hour", "batch_id", "cutoff"), "batch_hour")
    late = F.coalesce(F.col("window_end") <= F.col("cutoff"), F.lit(False))
    return joined.withColumn("_late", late)


def watermark_dropped_rows(events: DataFrame, delay: str = WATERMARK_DELAY,
                           size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                           batch_col: str = "broker_time") -> DataFrame:
    """Per batch: ``batch_id, batch_hour, dropped_rows``, the late (event, window) pairs."""
    summary = hourly_window_summary(events, size, slide, batch_col)
    progress = _progress_from_summary(summary, delay)
    # Every hour has its marker row, so every batch appears, also without drops.
    joined = summary.join(progress.select("batch_hour", "batch_id", "cutoff"), "batch_hour")
    late = F.coalesce(F.col("window_end") <= F.col("cutoff"), F.lit(False))
    return (joined.groupBy("batch_id", "batch_hour")
            .agg(F.sum(F.when(late, F.col("pairs")).otherwise(F.lit(0)))
                 .cast("bigint").alias("dropped_rows")))


def replay_changelog(events: DataFrame, delay: str = WATERMARK_DELAY,
                     size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                     batch_col: str = "broker_time", levels=LEVELS) -> DataFrame:
    """The rows an hourly replay in update mode emits, computed as one batch job.

    ``batch_id, window_start, window_end`` and cumulative level counts for
    every batch and window that received a kept pair in that batch.
    """
    return changelog_of_summary(hourly_window_summary(events, size, slide, batch_col, levels), delay, levels)


def changelog_of_summary(summary: DataFrame, delay: str = WATERMARK_DELAY, levels=LEVELS) -> DataFrame:
    """:func:`replay_changelog` from an :func:`hourly_window_summary`, which it reads twice."""
    progress = _progress_from_summary(summary, delay)
    counts = [f"{lv.lower()}_count" for lv in levels]
    per_batch = (_pairs_with_cutoff(summary, progress)
                 .where(~F.col("_late") & (F.col("pairs") > 0))
                 .select("batch_id", "window_start", "window_end", *counts))
    # One row per batch and window: a hot window holds at most one row per hour.
    so_far = (Window.partitionBy("window_start", "window_end").orderBy("batch_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    return per_batch.select("batch_id", "window_start", "window_end",
                            *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in counts])

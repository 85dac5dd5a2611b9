"""What the errors say: messages grouped by pattern, and how they relate to error waves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, WINDOW_SIZE, WINDOW_SLIDE, interval_micros
from logpulse.operators.windows import error_waves, level_count_columns


def message_pattern(message: Column | str) -> Column:
    """The first line of a message, each number in it replaced by ``#``."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")


def pattern_summary(events: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Events summed by time slot and error pattern, from one pass over them.

    ``slot`` numbers the spans of ``slide`` since 1970, null for events without a
    time.  ``pattern`` is null for all events but errors with a message.  Patterns
    and waves both follow from this table, which is far smaller than the events.
    """
    step, micros = F.lit(interval_micros(slide)), F.unix_micros("event_time")
    slot = F.call_function("div", micros - F.pmod(micros, step), step)
    pattern = F.when(F.col("level") == "ERROR", message_pattern("message"))
    return (events.select("event_time", "level", slot.alias("slot"), pattern.alias("pattern"))
            .groupBy("slot", "pattern")
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time"), *level_count_columns()))


def wave_slots(summary: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, min_events: int = 5,
               share: float = 0.5) -> DataFrame:
    """The slots that lie in a window dominated by ERROR events; ``size`` must be a multiple of ``slide``."""
    width, rest = divmod(interval_micros(size), interval_micros(slide))
    if rest:
        raise ValueError("the window size must be a multiple of the slide")
    steps = F.sequence(F.lit(0), F.lit(width - 1))
    windows = (summary.where("slot IS NOT NULL").select(F.explode(steps).alias("back"), "slot", *COUNT_COLUMNS)
               .groupBy((F.col("slot") - F.col("back")).alias("window_start"))
               .agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS)).withColumn("window_end", F.col("window_start") + width))
    return (error_waves(windows, min_events, share)
            .select("window_start", F.explode(steps).alias("on"))
            .select((F.col("window_start") + F.col("on")).alias("slot")).distinct())


def error_patterns(summary: DataFrame, waves: DataFrame) -> DataFrame:
    """Each error pattern with its events, those inside ``waves``, and its first and last time."""
    errors = summary.where("pattern IS NOT NULL").join(waves.withColumn("in_wave", F.lit(True)), "slot", "left")
    return (errors.groupBy("pattern")
            .agg(F.sum("events").alias("events"), F.coalesce(F.sum(F.when(F.col("in_wave"), F.col("events"))), F.lit(0))
                 .alias("wave_events"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")))

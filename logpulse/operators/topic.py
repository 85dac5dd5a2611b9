"""Checks over the records of the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.codec import utf8_text


def _seconds_between(later: str, earlier: str):
    # Decimals, since the difference of two valid times may not fit a long.
    exact = [F.unix_micros(F.col(c)).cast("decimal(20,0)") for c in (later, earlier)]
    return ((exact[0] - exact[1]).cast("double")
            / F.lit(1_000_000.0)).cast("double")


def late_arrivals(events: DataFrame, delay_seconds: float = 30.0) -> DataFrame:
    """Events that reached the broker more than ``delay_seconds`` after their event time.

    Input: decoded records.  Any level counts, null included.
    """
    lateness = _seconds_between("broker_time", "event_time")
    return (events.where(F.col("event_time").isNotNull())
            .select("partition", "offset", "event_time", "broker_time", "level",
                    lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > F.lit(delay_seconds)))


def future_event_times(events: DataFrame, lead_seconds: float = 3600.0) -> DataFrame:
    """Events dated more than ``lead_seconds`` after their broker time.

    Such a time (milliseconds sent as seconds, a clock days ahead) would move
    the watermark past all later real events.
    """
    ahead = F.col("event_time") > F.col("broker_time") + F.make_dt_interval(
        secs=F.lit(lead_seconds))
    return (events.where(F.col("event_time").isNotNull() & ahead)
            .select("partition", "offset", "broker_time", "event_time",
                    _seconds_between("event_time", "broker_time").alias("ahead_seconds")))


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, distinct offsets, broker-time range.

    ``count(DISTINCT offset)`` is planned by Spark as a two-level aggregate
    keyed first by ``(partition, offset)``, so one large partition is still
    spread over many tasks before the final per-partition merge.
    """
    return (records.groupBy("partition")
            .agg(F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_distinct("offset").alias("distinct_offsets"),
                 F.min("timestamp").alias("first_broker_time"),
                 F.max("timestamp").alias("last_broker_time")))


def repeated_messages(records: DataFrame) -> DataFrame:
    """Messages delivered more than once: groups of equal ``(key, value)`` bytes.

    A null key equals a null key, and likewise for value.  ``copies`` counts
    the group's rows and ``distinct_offsets`` its different
    ``(partition, offset)`` pairs, so an export repeated at the same offset
    and a resend at a new offset both show.

    Two passes keep the full payloads out of the big exchange: first the
    rows are counted per fingerprint of ``(key, value)`` (a 64-bit and a
    32-bit hash and the value length) with a
    map-side combine, which shuffles a few bytes per distinct message; then
    only rows whose fingerprint occurs more than once are grouped exactly on
    their bytes.  A fingerprint collision can only add a candidate, never
    lose one, and the exact grouping removes it again.
    """
    nk = F.col("key").isNull().cast("int")
    nv = F.col("value").isNull().cast("int")
    keyed = records.select(
        "key", "value", "partition", "offset",
        F.xxhash64(nk, F.col("key"), nv, F.col("value")).alias("_h1"),
        F.hash(nv, F.col("value"), nk, F.col("key")).alias("_h2"),
        F.coalesce(F.length(F.col("value")), F.lit(-1)).alias("_len"))
    fingerprint = ["_h1", "_h2", "_len"]
    candidates = (keyed.groupBy(*fingerprint).count()
                  .where(F.col("count") > 1).select(*fingerprint))
    repeated = keyed.join(candidates, fingerprint, "left_semi")
    groups = (repeated.groupBy(F.col("key"), F.col("value"))
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct("partition", "offset").alias("distinct_offsets"))
              .where(F.col("copies") > 1))
    return groups.select(utf8_text("key").alias("key_text"),
                         utf8_text("value").alias("value_text"),
                         "copies", "distinct_offsets")

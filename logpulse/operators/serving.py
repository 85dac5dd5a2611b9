"""Views over the serving table, a changelog of window counts.

Each stored row is one revision of one window with cumulative counts; a later
revision (higher ``id``, or higher ``batch_id`` in the tables this library
writes) supersedes the earlier ones.  Summing rows over-counts twice: once for
superseded revisions and once because sliding windows overlap.  The views
here reduce the changelog correctly and keep null counts as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS, DISPLAY_NAMES, TIMELINE_COLUMNS

WINDOW_KEY = ("window_start", "window_end")


def latest_revisions(changelog: DataFrame, order_col: str = "id") -> DataFrame:
    """One row per window ``(window_start, window_end)``: its row of greatest ``order_col``.

    Rows without a ``window_start`` belong to no window and are left out.
    ``max_by`` is a partial aggregate, so a window with many revisions is
    reduced map-side before the exchange.
    """
    cols = [c for c in changelog.columns if c not in WINDOW_KEY]
    latest = (changelog.where(F.col("window_start").isNotNull())
              .groupBy(*WINDOW_KEY)
              .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r")))
    return latest.select(*WINDOW_KEY, "_r.*")


def _newest_first(df: DataFrame):
    return df.orderBy(F.col("window_start").desc(), F.col("window_end").desc())


def timeline(changelog: DataFrame, n: int = 50, order_col: str = "id") -> DataFrame:
    """The ``n`` newest windows' latest counts, in ascending time, timeline column order.

    The top ``n`` is a per-task top-k merged on the driver side of the plan
    (``TakeOrderedAndProject``), so no full sort of the table is needed.
    """
    newest = _newest_first(latest_revisions(changelog, order_col)).limit(n)
    return newest.select(*TIMELINE_COLUMNS).orderBy("window_start", "window_end")


def timeline_recent(changelog: DataFrame, as_of: dt.datetime,
                    lookback: dt.timedelta = dt.timedelta(minutes=15),
                    order_col: str = "id") -> DataFrame:
    """Latest window counts with ``as_of - lookback <= window_start <= as_of``.

    The range is a predicate on a grouping key, so Catalyst applies it below
    the aggregate and it reaches the scan as a pushed filter (and as a
    partition filter on a table partitioned by ``window_date``).
    """
    lo, hi = F.lit(as_of - lookback).cast("timestamp"), F.lit(as_of).cast("timestamp")
    in_range = changelog.where(F.col("window_start").between(lo, hi))
    return (latest_revisions(in_range, order_col).select(*TIMELINE_COLUMNS)
            .orderBy("window_start", "window_end"))


def timeline_as_stored(changelog: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` stored rows in write order, superseded revisions included."""
    return (changelog.orderBy("id").limit(n)
            .select("id", *TIMELINE_COLUMNS).orderBy("id"))


def shares_of_levels() -> Column:
    """The four counts of a row as ``level, log_count, percent``, under display names."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for _, c in DISPLAY_NAMES), F.lit(0))
    return F.array(*(F.struct(
        F.lit(name).alias("level"), F.col(c).cast("bigint").alias("log_count"),
        F.try_divide(F.col(c) * F.lit(100.0), F.nullif(total, F.lit(0))).cast("double").alias("percent"))
        for name, c in DISPLAY_NAMES))


def _distribution(one_row: DataFrame) -> DataFrame:
    """Four rows ``level, log_count, percent`` from one row of the four counts."""
    return one_row.select(F.inline(shares_of_levels()))


def level_distribution(changelog: DataFrame, order_col: str = "id") -> DataFrame:
    """Each level's share of the newest window's latest counts, under display names.

    The newest window has the greatest ``window_start``, ties broken by the
    greater ``window_end``.  A null count keeps a null share; a zero total
    gives null shares.
    """
    newest = _newest_first(latest_revisions(changelog, order_col)).limit(1)
    return _distribution(newest)


def level_distribution_as_stored(changelog: DataFrame, n: int = 50) -> DataFrame:
    """Shares from the last non-null value of each count over the first ``n`` stored rows.

    Each count column is reduced on its own to its value in the row of
    greatest ``id`` where it is not null; the counts are never summed.
    """
    first_n = changelog.orderBy("id").limit(n)
    reduced = first_n.agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)
        for c in COUNT_COLUMNS])
    return _distribution(reduced)


def top_error_windows(changelog: DataFrame, k: int = 10, order_col: str = "id") -> DataFrame:
    """The ``k`` windows with the most ERROR events by their latest counts, ranked 1..k."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in COUNT_COLUMNS[1:]),
                F.coalesce(F.col(COUNT_COLUMNS[0]), F.lit(0)))
    ranked_order = [F.col("error_count").desc(), F.col("window_start").asc(),
                    F.col("window_end").asc()]
    top = (latest_revisions(changelog, order_col)
           .where(F.col("error_count").isNotNull())
           .select("window_start", "window_end", "error_count", total.alias("total"))
           .orderBy(*ranked_order).limit(k))
    # The window below ranks at most k rows, already cut by the top-k above.
    return top.select(F.row_number().over(Window.orderBy(*ranked_order))
                      .cast("int").alias("rank"),
                      "window_start", "window_end", "error_count", "total")


def tumbling_latest(changelog: DataFrame, order_col: str = "id",
                    size_seconds: int = 30) -> DataFrame:
    """Latest revisions of the epoch-aligned windows ``[k * size, (k + 1) * size)``.

    Of the overlapping sliding windows, these never overlap, so each stored
    event is in exactly one of them.
    """
    latest = latest_revisions(changelog, order_col)
    start_us = F.unix_micros("window_start")
    aligned = (F.pmod(start_us, F.lit(size_seconds * 1_000_000)) == 0) & (
        F.unix_micros("window_end") - start_us == F.lit(size_seconds * 1_000_000))
    return latest.where(aligned)


def _totals(df: DataFrame):
    return [F.count(F.lit(1)).alias("windows")] + [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c.replace("_count", "_total"))
        for c in COUNT_COLUMNS]


def level_totals(changelog: DataFrame, order_col: str = "id") -> DataFrame:
    """Events per level over the whole changelog, each event counted once."""
    return tumbling_latest(changelog, order_col).agg(*_totals(changelog))


def level_totals_per_day(changelog: DataFrame, order_col: str = "id") -> DataFrame:
    """Events per level and UTC day of ``window_start``, each event counted once."""
    kept = tumbling_latest(changelog, order_col)
    return (kept.groupBy(F.to_date("window_start").alias("day"))
            .agg(*_totals(changelog)))


def missing_window_slots(spark: SparkSession, changelog: DataFrame,
                         slide_seconds: int = 15) -> DataFrame:
    """Window starts ``S0 + k * slide`` up to ``S1`` that have no stored row.

    ``S0`` and ``S1`` are the least and greatest stored ``window_start``.  The
    slots are generated by a distributed ``range`` (two scalars come back to
    the driver, not the table), then anti-joined with the stored starts.
    """
    bounds = changelog.agg(F.min(F.unix_micros("window_start")).alias("lo"),
                           F.max(F.unix_micros("window_start")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp")
    step = slide_seconds * 1_000_000
    n_slots = (bounds["hi"] - bounds["lo"]) // step + 1
    parts = max(1, min(n_slots // 200_000 + 1, 10_000))
    slots = spark.range(0, n_slots, 1, parts).select(
        F.timestamp_micros(F.lit(bounds["lo"]) + F.col("id") * F.lit(step))
        .alias("window_start"))
    stored = changelog.select("window_start").where(F.col("window_start").isNotNull())
    return slots.join(stored, "window_start", "left_anti")


def repeated_revisions(changelog: DataFrame) -> DataFrame:
    """Rows equal to an earlier row in both bounds and all four counts (null equals null).

    ``first_id`` is the least id of the set of equal rows, which itself is
    not listed.  The least id per set is a partial aggregate, joined back to
    the rows on null-safe keys.
    """
    keys = ["window_start", "window_end", *COUNT_COLUMNS]
    rows = changelog.select("id", *keys).alias("r")
    firsts = (changelog.groupBy(*keys).agg(F.min("id").alias("first_id"))
              .where(F.col("first_id").isNotNull()).alias("f"))
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    joined = rows.join(firsts, cond, "inner")
    return (joined.where(F.col("r.id") > F.col("f.first_id"))
            .select(F.col("r.id").alias("id"), F.col("r.window_start").alias("window_start"),
                    F.col("f.first_id").alias("first_id")))


def revision_regressions(changelog: DataFrame) -> DataFrame:
    """Revisions with a count below the same count of the window's previous revision.

    The previous revision is the same window's row with the next smaller id.
    A null on either side is never a regression.
    """
    w = Window.partitionBy(*WINDOW_KEY).orderBy("id")
    prev = changelog.where(F.col("window_start").isNotNull()).select(
        "id", "window_start", *COUNT_COLUMNS,
        F.lag("id").over(w).alias("prev_id"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in COUNT_COLUMNS])
    fell = None
    for c in COUNT_COLUMNS:
        cond = F.coalesce(F.col(c) < F.col(f"_prev_{c}"), F.lit(False))
        fell = cond if fell is None else fell | cond
    return (prev.where(F.col("prev_id").isNotNull() & fell)
            .select("id", "window_start", "prev_id"))


def panels_as_stored(changelog: DataFrame, n: int = 50) -> DataFrame:
    """Both panels over the first ``n`` stored rows of a streamed table, superseded revisions included.

    A table written by a stream has no generated id: its write order is the batch,
    then the window.  ``panel`` timeline gives every row as four levels, with a
    null ``percent``; panel distribution gives the shares of the last row alone.
    """
    order = ["batch_id", "window_start"]
    rank = F.row_number().over(Window.orderBy(*order))  # of n rows at most
    first = changelog.orderBy(*order).limit(n).withColumn("rank", rank)
    last = F.col("rank") == F.max("rank").over(Window.partitionBy())
    panels = F.when(last, F.array(F.lit("timeline"), F.lit("distribution"))).otherwise(F.array(F.lit("timeline")))
    return (first.withColumn("panels", panels).withColumn("panel", F.explode("panels"))
            .select("panel", *order, "window_end", F.inline(shares_of_levels()))
            .select("panel", *order, "window_end", "level", "log_count",
                    F.when(F.col("panel") == "distribution", F.col("percent")).alias("percent")))

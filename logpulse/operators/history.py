"""Exact merges of histories: events of two sources, repeated files, window counts.

Nothing here looks at single rows in Python: each merge groups on the compared
columns themselves, where a null equals a null, and sums in every task before
rows are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.config import COUNT_COLUMNS

EVENT = ("event_time", "level", "message")
WINDOW = ("window_start", "window_end")


def merged_events(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per event found in either source, with the rows that carry it in each.

    Events carry no id: those with equal time, level and message are the same.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = (topic.select(*EVENT, one.alias("topic_copies"), none.alias("archive_copies"))
            .unionByName(archive.select(*EVENT, none.alias("topic_copies"), one.alias("archive_copies"))))
    return (both.groupBy(*EVENT)
            .agg(F.sum("topic_copies").alias("topic_copies"), F.sum("archive_copies").alias("archive_copies"))
            .select(F.to_date("event_time").alias("event_date"), *EVENT, "topic_copies", "archive_copies"))


def file_summaries(lines: DataFrame) -> DataFrame:
    """Per file: lines, events, rejected_lines, its time, and a fingerprint of its content.

    ``lines`` has file_path, line_no, value, file_modified and event_time.  The
    fingerprint covers the set of (line_no, value) pairs, in any order and
    however often a pair is repeated.
    """
    hashes = [F.xxhash64(F.lit(seed), "line_no", "value", F.isnull("value")) for seed in (1, 2)]
    pairs = (lines.select("file_path", "line_no", "file_modified", "event_time", hashes[0].alias("a"), hashes[1].alias("b"))
             .groupBy("file_path", "line_no", "a", "b")
             .agg(F.count(F.lit(1)).alias("copies"), F.count("event_time").alias("events"),
                  F.max("file_modified").alias("file_time")))
    return (pairs.groupBy("file_path")
            .agg(F.sum("copies").alias("lines"), F.sum("events").alias("events"), F.max("file_time").alias("file_time"),
                 F.count(F.lit(1)).alias("pairs"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
            .withColumn("rejected_lines", F.col("lines") - F.col("events"))
            .withColumn("content", F.struct("pairs", "a", "b")))


def copies_of_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that repeat another: file_path and copy_of, the file to load instead.

    Of files with the same content the earliest is loaded, then the one whose
    path comes first.  Equal fingerprints only suggest a copy; its lines are then
    compared with those of the file to load.
    """
    first = files.groupBy("content").agg(F.min(F.struct("file_time", "file_path")).alias("first"), F.count("*").alias("files"))
    suspects = (files.join(first.where("files > 1"), "content").where("file_path <> first.file_path")
                .select("file_path", F.col("first.file_path").alias("copy_of"), "pairs"))
    own = (lines.join(suspects, "file_path").select("file_path", "copy_of", "pairs", "line_no", "value").distinct())
    other = (lines.join(suspects.select(F.col("copy_of").alias("file_path")).distinct(), "file_path", "left_semi")
             .select(F.col("file_path").alias("path"), F.col("line_no").alias("line"), F.col("value").alias("text")).distinct())
    same = (F.col("copy_of") == F.col("path")) & (F.col("line_no") == F.col("line")) & F.col("value").eqNullSafe(F.col("text"))
    return (own.join(other, same).groupBy("file_path", "copy_of", "pairs").count()
            .where("count = pairs").select("file_path", "copy_of"))


def _total() -> Column:
    return sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))


def corrections(current: DataFrame, recount: DataFrame) -> DataFrame:
    """Rows of ``recount`` for windows that ``current`` lacks or counts differently.

    ``missed_events`` says by how much the sum of the counts rises.
    """
    had = current.select(*WINDOW, F.struct(*COUNT_COLUMNS).alias("had"), _total().alias("before"))
    joined = recount.join(had, list(WINDOW), "left")
    return (joined.where(~F.struct(*COUNT_COLUMNS).eqNullSafe(F.col("had")))
            .select(*WINDOW, *COUNT_COLUMNS, (_total() - F.coalesce("before", F.lit(0))).alias("missed_events")))


def joined_history(earlier: DataFrame, topic: DataFrame) -> DataFrame:
    """Window counts of two deployments that never counted the same record, as one history.

    A window that both counted gets the sums; ``origin`` says where it was found
    (earlier, topic or both).  A null count is taken as 0.
    """
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS]
    both = (earlier.select(*WINDOW, *counts, F.lit("earlier").alias("origin"))
            .unionByName(topic.select(*WINDOW, *counts, F.lit("topic").alias("origin"))))
    return (both.groupBy(*WINDOW)
            .agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS), F.min("origin").alias("low"), F.max("origin").alias("high"))
            .select(*WINDOW, *COUNT_COLUMNS, F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("both").alias("origin")))

"""Readers of archived JSON-lines log files.

An archive is a tree of files, one per host and hour
(``server-logs/YYYY/MM/DD/<host>-HH.jsonl``), with late copies under
``retry/``.  The reader gives one row per line with the file's path (relative
to the archive root), its 1-based line number and its modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.codec import ARCHIVE_LINE_SCHEMA

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_LINE_SCHEMA.fields]


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines already landed as a Parquet table of the reader's columns."""
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def _root_path(spark: SparkSession, path: str) -> str:
    """The path component of ``path`` made absolute, as file URIs spell it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getRawPath().rstrip("/")


def read_archive_files(spark: SparkSession, root: str,
                       glob: str = "*.jsonl") -> DataFrame:
    """Text read of every file below ``root`` matching ``glob``, with line numbers.

    Lines end at a line feed only, so a carriage return written by a CRLF host
    stays at the end of its line, as stored; a byte-order mark at the start
    of a file is dropped by the text reader.  Large files are split over many
    tasks: each split's lines are counted, the counts are summed per file in
    split order (a table with one row per split), and a line's number is the
    lines of the earlier splits plus its position within its own split.  No
    file is ever read by one task as a whole or gathered in one row.
    """
    base = _root_path(spark, root)
    raw = (spark.read.option("lineSep", "\n")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob)
           .text(root)
           .select("value",
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.col("_metadata.file_modification_time").alias("file_modified"),
                   F.monotonically_increasing_id().alias("_row")))
    per_split = raw.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    per_split = per_split.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(per_split.select("_path", "_split", "_before", "_first"),
                     ["_path", "_split"])
    relative = F.expr(f"url_decode(substring(try_parse_url(_path, 'PATH'), {len(base) + 2}))")
    return lines.select(
        relative.alias("file_path"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "value", "file_modified")

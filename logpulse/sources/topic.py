"""Readers of the log topic: Kafka, or a columnar copy of its records.

Both give the Kafka source schema (``key, value, topic, partition, offset,
timestamp, timestampType``), so everything downstream is the same whether the
records come from the brokers, a landed archive or a test table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.config import TOPIC
from logpulse.functions.codec import RECORD_SCHEMA, utf8_text

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_kafka(spark: SparkSession, brokers: str, topic: str = TOPIC,
               starting_offsets: str = "earliest", ending_offsets: str = "latest",
               **options: str) -> DataFrame:
    """Bounded read of a topic from ``starting_offsets`` to ``ending_offsets``.

    Needs the Spark Kafka connector on the classpath.  Extra options such as
    ``minPartitions`` pass through, so a large topic splits into many tasks.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str = TOPIC,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Streaming read of a topic; a new query starts from ``starting_offsets``.

    ``maxOffsetsPerTrigger`` and ``minPartitions`` can be passed to bound and
    spread each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of topic records stored as Parquet (a landed copy of the topic)."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def read_records_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of topic records landing as Parquet files below ``path``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*RECORD_COLUMNS)


def records_as_text(records: DataFrame) -> DataFrame:
    """Undecoded records with key and value as UTF-8 text (invalid bytes as U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))

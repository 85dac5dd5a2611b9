"""Publishing encoded log events as keyed topic records.

Records are ``key, value`` pairs in the producer's format: the key is the
event time in epoch seconds with six decimals, the value the JSON payload.
They go to Kafka from the executors (batch or stream), or, where no broker
is available, to a Parquet folder that holds the topic's records in the same
envelope shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logpulse.config import LEVELS, TOPIC
from logpulse.functions.codec import encode_key, encode_value

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
])


def encode_events(events: DataFrame, levels=LEVELS) -> DataFrame:
    """Timed events of the known levels as ``key, value`` text records.

    Only events with an event time and a level exactly one of ``levels``
    are published; a missing message becomes ``Sample <LEVEL> log``.
    """
    keep = events.where(F.col("event_time").isNotNull()
                        & F.col("level").isin(*levels))
    return keep.select(encode_key("event_time").alias("key"),
                       encode_value("event_time", "level", "message").alias("value"))


def as_topic_records(encoded: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Text records as the binary ``key, value`` a topic stores, with the topic name."""
    return encoded.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"),
                          F.lit(topic).alias("topic"))


def publish_kafka(encoded: DataFrame, brokers: str, topic: str = TOPIC, **options) -> None:
    """Publish a table of records to Kafka (needs the Spark Kafka connector)."""
    w = (as_topic_records(encoded, topic).write.format("kafka")
         .option("kafka.bootstrap.servers", brokers))
    for k, v in options.items():
        w = w.option(k, v)
    w.save()


def publish_kafka_stream(encoded: DataFrame, brokers: str, checkpoint: str,
                         topic: str = TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of records to Kafka, resuming from ``checkpoint``."""
    return (as_topic_records(encoded, topic).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def publish_table(encoded: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Append a table of records to a Parquet topic folder."""
    as_topic_records(encoded, topic).write.mode("append").parquet(path)


def publish_table_stream(encoded: DataFrame, path: str, checkpoint: str,
                         topic: str = TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of records to a Parquet topic folder, exactly once per record.

    The file sink's commit log makes a restarted query neither lose nor repeat
    records.
    """
    return (as_topic_records(encoded, topic).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Records of a Parquet topic folder with key and value as text."""
    return (spark.read.schema(PUBLISHED_SCHEMA).parquet(path)
            .select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))

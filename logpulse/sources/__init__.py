"""Sources: the log topic (Kafka or a landed copy) and archived JSON-lines files."""

from logpulse.sources.archive import read_archive_files, read_archive_table
from logpulse.sources.topic import (
    read_kafka,
    read_kafka_stream,
    read_records,
    read_records_stream,
    records_as_text,
)

__all__ = [
    "read_archive_files", "read_archive_table", "read_kafka", "read_kafka_stream",
    "read_records", "read_records_stream", "records_as_text",
]

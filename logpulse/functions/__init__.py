"""Column-level functions: the payload codec."""

from logpulse.functions.codec import (
    ARCHIVE_LINE_SCHEMA,
    PAYLOAD_SCHEMA,
    RECORD_SCHEMA,
    event_time_of,
    encode_key,
    encode_value,
    epoch_seconds,
    message_or_template,
    utf8_text,
)

__all__ = [
    "ARCHIVE_LINE_SCHEMA", "PAYLOAD_SCHEMA", "RECORD_SCHEMA", "event_time_of",
    "encode_key", "encode_value", "epoch_seconds", "message_or_template", "utf8_text",
]

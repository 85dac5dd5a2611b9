"""Payload codec: topic records and JSON lines to log events, and back.

A payload is one JSON object with the fields ``timestamp`` (epoch seconds, a
JSON number), ``level`` and ``message``.  Decoding is a pure column expression,
so it runs inside whole-stage code generation in batch and streaming plans
alike and never fails a job on bad input:

* the bytes are read as UTF-8, invalid sequences becoming U+FFFD;
* text that is not a single JSON object gives three nulls;
* field names are case-sensitive and other fields are ignored;
* ``event_time`` is the numeric ``timestamp`` times 1,000,000, rounded toward
  zero to microseconds.  It is null when the field is missing, JSON null,
  quoted (``"NaN"`` included), not a number, or too large for 64-bit
  microseconds.  Very old and far-future times are kept;
* ``level`` and ``message`` are the field text as sent (a number gives its
  digits, ``3.50`` included), without trimming or case change.

The payload is parsed once into a VARIANT, which keeps JSON numbers as exact
decimals, so event times are exact to the microsecond where a DOUBLE parse
would round them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The payload's fields; the variant keeps a number's exact decimals.
PAYLOAD_SCHEMA = "array<struct<timestamp: variant, level: string, message: string>>"

# Fixed schema of a topic record, as a bounded or streaming read delivers it.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Fixed schema of one archived JSON line with its file's path and time.
ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("file_modified", T.TimestampType(), True),
])

# Variant types that hold a JSON number.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def utf8_text(col: Column | str) -> Column:
    """Binary (or string) to valid UTF-8 text; invalid bytes become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parsed_elements(text: Column) -> Column:
    """The text parsed once, for ``payload_of``.

    The text is parsed as the first of two elements of an array, so anything
    after the object breaks the array, ends it early or adds an element.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), PAYLOAD_SCHEMA,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def payload_of(elements: Column) -> Column:
    """The payload's three fields as a struct; null unless the text was one JSON object."""
    return F.when(F.size(elements) == 2, elements[0])


def text_as_sent(parsed: Column, text: Column, field: str) -> Column:
    """A text field's value as it stands in the payload ``text``.

    Parsing rewrites values that are not JSON strings, such as ``3.50`` or
    ``{"a": 1}``.  Those are taken from the payload itself; all others, and values
    nested more than one level deep, stay as parsed.
    """
    raw = F.regexp_extract(text, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*|\{{[^{{}}]*\}}|\[[^\[\]]*\])', 1)
    rest = [F.regexp_replace(c, r"[\s0-9.eE+-]", "") for c in (raw, parsed)]  # what parsing leaves alone
    same = F.when(raw.rlike(r"^[{\[]"), rest[0] == rest[1]).otherwise(raw.try_cast("double") == parsed.try_cast("double"))
    return F.when(parsed.rlike(r"^[-0-9{\[]") & (raw != "") & same, raw).otherwise(parsed)


def event_time_of(timestamp: Column) -> Column:
    """Event time from the ``timestamp`` field, null unless it is a JSON number."""
    numeric = F.schema_of_variant(timestamp).rlike(_NUMERIC_VARIANT)
    seconds = F.try_variant_get(timestamp, "$", "decimal(38,18)")
    micros = (seconds * F.lit(1_000_000)).try_cast("bigint")
    return F.when(numeric, F.timestamp_micros(micros))


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp to epoch seconds as an exact DECIMAL with six decimals."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(t).cast("decimal(24,0)") * F.lit(Decimal("0.000001"))


def message_or_template(level: Column | str, message: Column | str) -> Column:
    """The message, or ``Sample <LEVEL> log`` when there is none."""
    lv = F.col(level) if isinstance(level, str) else level
    msg = F.col(message) if isinstance(message, str) else message
    return F.coalesce(msg, F.format_string("Sample %s log", lv))


def encode_key(event_time: Column | str) -> Column:
    """Message key: event time in epoch seconds, plain digits, six decimals."""
    return epoch_seconds(event_time).cast("string")


def encode_value(event_time: Column | str, level: Column | str,
                 message: Column | str) -> Column:
    """Message value: ``{"timestamp": <seconds>, "level": ..., "message": ...}``."""
    return F.to_json(F.struct(
        epoch_seconds(event_time).alias("timestamp"),
        (F.col(level) if isinstance(level, str) else level).alias("level"),
        message_or_template(level, message).alias("message"),
    ))

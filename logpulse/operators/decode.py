"""Decode topic records and archived lines into log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.codec import event_time_of, parsed_elements, payload_of, text_as_sent, utf8_text


ALL_FIELDS = ("event_time", "level", "message")


def _payload_fields(fields) -> list:
    payload = payload_of(F.col("_payload"))
    exprs = {
        "event_time": event_time_of(payload["timestamp"]),
        "level": text_as_sent(payload["level"], F.col("_text"), "level"),
        "message": text_as_sent(payload["message"], F.col("_text"), "message"),
    }
    return [exprs[f].alias(f) for f in fields]


def decode_text(df: DataFrame, text: Column, keep: list[Column],
                fields=ALL_FIELDS) -> DataFrame:
    """``keep`` columns plus the decoded ``fields`` of the payload ``text``.

    The payload is parsed once per row.  The parsed value feeds a one-row
    generator, which filter pushdown does not cross: a later filter on
    ``event_time`` (such as the one a window adds) is evaluated on the
    decoded column instead of parsing the payload again.
    """
    parsed = df.select(*keep, text.alias("_text")).select("*", parsed_elements(F.col("_text")).alias("_payload"))
    names = parsed.columns[:-2]
    row = F.struct(*[F.col(f"`{n}`") for n in names], *_payload_fields(fields))
    return parsed.select(F.inline(F.array(row)))


ENVELOPE = ("partition", "offset", "broker_time")


def decode_records(records: DataFrame, fields=ALL_FIELDS, envelope=ENVELOPE) -> DataFrame:
    """Topic records to the ``envelope`` columns and the decoded ``fields``.

    By default: ``partition, offset, broker_time`` (the record timestamp) and
    ``event_time, level, message``.  One row per record; repeated records
    stay repeated.  Columns not asked for are not read from the source.
    """
    source = {"partition": F.col("partition"), "offset": F.col("offset"),
              "broker_time": F.col("timestamp").alias("broker_time")}
    keep = [source[c] for c in envelope]
    return decode_text(records, utf8_text("value"), keep, fields)


def with_event_time(df: DataFrame, text: Column) -> DataFrame:
    """All columns of ``df`` plus the ``event_time`` decoded from ``text``."""
    return decode_text(df, text, [F.col(f"`{c}`") for c in df.columns], ("event_time",))


LINE_ENVELOPE = ("file_path", "line_no", "file_modified")


def decode_lines(lines: DataFrame, fields=ALL_FIELDS, envelope=LINE_ENVELOPE) -> DataFrame:
    """Archived JSON lines to ``file_path, line_no, file_modified`` and the decoded ``fields``.

    White space around the object, a trailing carriage return included, is
    allowed.  Blank lines, fragments of records split over several lines and
    cut lines give a null event time.
    """
    return decode_text(lines, utf8_text("value"), [F.col(c) for c in envelope], fields)


def timed(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Only events with an event time: the rows that can reach a window."""
    return events.where(F.col(time_col).isNotNull())


def untimed(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Only events whose event time did not decode: the quarantine."""
    return events.where(F.col(time_col).isNull())


def with_level(events: DataFrame, level: str, level_col: str = "level") -> DataFrame:
    """Events of one level, by exact, case-sensitive match; null matches nothing."""
    return events.where(F.col(level_col) == F.lit(level))


def bounded_event_time(events: DataFrame, lead: str = "1 hour",
                       time_col: str = "event_time",
                       broker_col: str = "broker_time") -> DataFrame:
    """Null the event time of events dated more than ``lead`` after their broker time.

    Such times (milliseconds sent as seconds, a clock days ahead) would move a
    watermark past every later real event.  Times exactly ``lead`` ahead stay.
    """
    ahead = F.col(time_col) > F.col(broker_col) + F.expr(f"INTERVAL {lead}")
    return events.withColumn(time_col, F.when(~ahead | F.col(time_col).isNull(),
                                              F.col(time_col)))


def rejected_records(records: DataFrame) -> DataFrame:
    """Topic records whose event time does not decode: ``partition, offset, broker_time, raw_value``.

    ``raw_value`` is the value as UTF-8 text, null for a null value.  With the
    timed rows of :func:`decode_records` these hold every record exactly once.
    """
    keep = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_time"),
            utf8_text("value").alias("raw_value")]
    decoded = decode_text(records, utf8_text("value"), keep, ("event_time",))
    return decoded.where(F.col("event_time").isNull()).drop("event_time")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Archived lines whose event time does not decode: ``file_path, line_no, value``.

    ``value`` is the line exactly as stored, a trailing carriage return included.
    """
    keep = [F.col("file_path"), F.col("line_no"), F.col("value")]
    decoded = decode_text(lines, utf8_text("value"), keep, ("event_time",))
    return decoded.where(F.col("event_time").isNull()).drop("event_time")

"""The live application and its alerts, on a small made-up topic."""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException
from logpulse.functions.codec import RECORD_SCHEMA
from logpulse.plans import stream_jobs as SJ
from logpulse.sources import topic
from logpulse.streaming.alerts import ErrorWaveAlerts
from logpulse.streaming.counting import BatchWriter

UTC = dt.timezone.utc
T0 = 1704067200


def _write(spark, folder, events):
    """Made-up records: (broker hour, seconds after T0, level)."""
    rows = [(None, json.dumps({"timestamp": T0 + at, "level": level, "message": "m"}).encode(), "server-logs", 0, i,
             dt.datetime.fromtimestamp(T0 + 3600 * hour, UTC), 0) for i, (hour, at, level) in enumerate(events)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_topic_options():
    class Reader:
        def __init__(self):
            self.options = {}

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return self.options

    class Session:
        readStream = property(lambda self: Reader())

    assert topic.read_kafka_stream(Session(), "a:1,b:2", "t", maxOffsetsPerTrigger="9") == {
        "format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "t", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9"}


# Window [0, 30) is alarming in batch 0, calm in batch 1 and alarming again in batch 2.
WAVES = [*[(0, i, "ERROR") for i in range(5)], *[(1, 20, "INFO")] * 6, *[(2, 25, "ERROR")] * 9]


@pytest.mark.parametrize("crash", [None, 0, 2])
def test_each_window_is_alerted_once_also_after_a_restart(spark, tmp_path, crash):
    _write(spark, tmp_path / "log_messages.parquet", WAVES)
    replay = SJ.TopicReplay(spark, str(tmp_path), "alerts-test", lead_bound="1 hour")
    alerts = ErrorWaveAlerts(f"{replay.root}/alerts")

    def crashing(rows, batch_id):
        alerts(rows, batch_id)
        if batch_id == crash:
            raise RuntimeError("stopped after the alerts were stored")

    if crash is not None:
        with pytest.raises(StreamingQueryException):
            replay.run(BatchWriter([crashing]))
    replay.run(BatchWriter([alerts]))
    got = alerts.read(spark).select("batch_id", (F.unix_seconds("window_start") - T0).alias("s"), "error_count", "total")
    assert sorted(map(tuple, got.collect())) == [(0, -15, 5, 5), (0, 0, 5, 5), (2, 15, 9, 15)]


def test_no_alerts(spark, tmp_path):
    _write(spark, tmp_path / "log_messages.parquet", [(0, 1, "INFO")])
    assert SJ.error_wave_alerts(spark, str(tmp_path)).count() == 0

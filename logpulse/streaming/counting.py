"""The streaming counting job and its per-batch sinks.

The job decodes records, applies the watermark and counts levels per sliding
window in update mode: each micro-batch emits the cumulative row of every
window it changed.  One ``foreachBatch`` callback receives those rows with
the batch number, materialises them once, and hands them to every sink, so
decoding and state are shared by all outputs.

Failure policy: by default a failed write raises, the query stops, and a
restart from the checkpoint runs the same batch again; the sinks overwrite
their own batch, so nothing is lost or repeated.  ``on_error="log"`` selects
log-and-continue instead: the error is logged with the batch number and the
stream goes on without that batch's rows.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.config import COUNT_COLUMNS, WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE
from logpulse.operators.decode import bounded_event_time, decode_records
from logpulse.operators.windows import level_counts

log = logging.getLogger("logpulse.streaming")

BatchSink = Callable[[DataFrame, int], None]


def stream_counts(records: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                  delay: str = WATERMARK_DELAY, lead_bound: str | None = None) -> DataFrame:
    """Streaming level counts from topic records.

    ``lead_bound`` (such as ``"1 hour"``) rejects event times further than
    that ahead of the broker time before they reach the watermark.
    """
    if lead_bound is None:
        events = decode_records(records, ("event_time", "level"), ())
    else:
        events = bounded_event_time(
            decode_records(records, ("event_time", "level"), ("broker_time",)), lead_bound)
    return level_counts(events.select("event_time", "level"), size=size, slide=slide,
                        watermark=delay)


def changelog_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """A batch of window counts as serving rows tagged with the batch number."""
    return batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                        "window_start", "window_end", *COUNT_COLUMNS)


class BatchWriter:
    """``foreachBatch`` callback: tag, materialise once, write to every sink.

    With several sinks, hooks or the logging policy, the batch is persisted
    and counted before any sink runs, so a stateful query always consumes its
    whole batch and computes it once, also when a sink fails or writes only
    part of the rows.  A single sink that raises on failure writes straight
    from the batch.
    """

    def __init__(self, sinks: Iterable[BatchSink], on_error: str = "raise",
                 after_batch: Iterable[Callable[[int], None]] = ()):
        if on_error not in ("raise", "log"):
            raise ValueError("on_error must be 'raise' or 'log'")
        self.sinks = list(sinks)
        self.on_error = on_error
        self.after_batch = list(after_batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = changelog_rows(batch, batch_id)
        if len(self.sinks) == 1 and self.on_error == "raise" and not self.after_batch:
            # One sink that raises on failure: its write consumes the batch.
            self.sinks[0](rows, batch_id)
            return
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.count()
            try:
                for sink in self.sinks:
                    sink(rows, batch_id)
            except Exception as exc:
                if self.on_error == "raise":
                    raise
                log.error("writing batch %d failed, batch skipped: %s", batch_id, exc)
                return
            for hook in self.after_batch:
                hook(batch_id)
        finally:
            rows.unpersist()


@contextlib.contextmanager
def session_confs(spark: SparkSession, confs: dict[str, str]):
    """Set SQL confs while a query starts; a started query keeps its own copy."""
    old = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_counts_query(counts: DataFrame, writer: BatchWriter, checkpoint: str,
                       trigger: dict | None = None, output_mode: str = "update",
                       state_partitions: int | None = None,
                       replay: bool = False, name: str | None = None) -> StreamingQuery:
    """Start the counting query with its per-batch writer and a required checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every 15
    seconds).  ``state_partitions`` fixes the number of state-store
    partitions on the first start; the state holds only windows the
    watermark has not closed, so a few partitions serve any input volume.
    A ``replay`` runs no extra micro-batches between input files, so batch
    numbers follow the input hours.  A bounded trigger in update mode runs
    none either: such a batch only evicts state and emits nothing.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    trigger = trigger or {"processingTime": "15 seconds"}
    bounded = any(k in trigger for k in ("availableNow", "once"))
    confs = {}
    if state_partitions:
        confs["spark.sql.shuffle.partitions"] = str(state_partitions)
    if replay or (bounded and output_mode == "update"):
        confs["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    w = (counts.writeStream.outputMode(output_mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint)
         .trigger(**trigger))
    if name:
        w = w.queryName(name)
    with session_confs(spark_of(counts), confs):
        return w.start()


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def run_until_terminated(spark: SparkSession, queries: list[StreamingQuery],
                         poll_seconds: float = 0.5) -> None:
    """Block until any of ``queries`` stops or fails.

    A failure is raised after the other queries are stopped.  When a query
    ends normally, the others go on; with a bounded trigger such as
    ``availableNow``, wait for each of them to have every output complete.
    Only the given queries are watched, not other queries of the session.
    """
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(poll_seconds)
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise

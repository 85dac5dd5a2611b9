"""Alerts on error waves while the counts are streamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.windows import error_waves
from logpulse.sinks.parquet import path_exists

SCHEMA = ("batch_id long, window_date date, window_start timestamp, window_end timestamp, "
          "error_count long, total long, error_share double")


class ErrorWaveAlerts:
    """Per-batch sink: one alert for each window, when ERROR events first dominate it.

    The alert table is the memory: a window alerted in an earlier batch is never
    alerted again, whatever its later counts.  A batch replaces its own alerts and
    looks only at those of lesser batches, so a batch that runs again after a
    crash neither loses nor repeats one.  Alerts are stored by date, and a batch
    reads only the dates on which it has alarming windows.
    """

    def __init__(self, path: str, min_events: int = 5, share: float = 0.5):
        self.path = path
        self.min_events = min_events
        self.share = share

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        alarming = (error_waves(rows, self.min_events, self.share)
                    .select(F.lit(batch_id).cast("long").alias("batch_id"), F.to_date("window_start").alias("window_date"),
                            "window_start", "window_end", "error_count", "total", "error_share").persist())
        try:
            days = [r[0] for r in alarming.select(F.unix_date("window_date")).distinct().collect()]
            if not days:
                return
            known = (self.read(rows.sparkSession)
                     .where((F.col("batch_id") < batch_id) & F.unix_date("window_date").isin(days)))
            (alarming.join(known.select("window_start"), "window_start", "left_anti").coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("window_date", "batch_id").parquet(self.path))
        finally:
            alarming.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(self.path)

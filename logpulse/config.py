"""Shared defaults and session helpers.

The defaults are the operating point of the log-count job: 30 s windows that
slide every 15 s, a 30 s watermark delay and a 15 s processing-time trigger.
Every function that uses them takes them as keyword arguments.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The four counted log levels, in the column order of the serving table.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")

# Count column of each level in the serving table.
COUNT_COLUMNS = tuple(f"{level.lower()}_count" for level in LEVELS)

# Names the distribution panel shows for the debug, error, info and warn counts.
DISPLAY_NAMES = (("Debug", "debug_count"), ("Error", "error_count"),
                 ("Info", "info_count"), ("Warning", "warn_count"))

# Timeline column order: bounds, then info, error, debug and warn counts.
TIMELINE_COLUMNS = ("window_start", "window_end", "info_count", "error_count",
                    "debug_count", "warn_count")

WINDOW_SIZE = "30 seconds"
WINDOW_SLIDE = "15 seconds"
WATERMARK_DELAY = "30 seconds"
TRIGGER_INTERVAL = "15 seconds"
TOPIC = "server-logs"

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def interval_micros(text: str) -> int:
    """A duration such as ``"30 seconds"`` in microseconds."""
    value, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
             "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(float(value) * scale * 1_000_000)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: dates, hours and days are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, replay staging and serving tables written by the
    bundled jobs live below it, so that they survive the loss of an executor
    and are visible to every node of the cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root and _is_local(spark):
        # A single-machine session: its own temporary folder is shared by
        # every task.  Record it so that later jobs reuse it.
        root = tempfile.mkdtemp(prefix="logpulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "the streaming and serving jobs keep their state there")
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/logpulse/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"

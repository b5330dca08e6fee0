"""Engine constants and session helpers.

The defaults are the tracking rules of the store: a drone keeps its 10 newest
locations, counts as silent 2 minutes after its newest report, and a sweep pass
reports at most 300 drones from a 500 ms band below the latest deadline.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

KEEP_PER_DRONE = 10
SILENCE_TIMEOUT = "2 minutes"
SWEEP_BAND = "500 milliseconds"
SWEEP_LIMIT = 300
MAX_ZONE_NAME_LENGTH = 20

# Mean Earth radius in metres used by the haversine distance.
EARTH_RADIUS_M = 6371008.8

# The reporting week the tables cover.
WEEK_START = datetime(2024, 3, 4, tzinfo=timezone.utc)
WEEK_END = datetime(2024, 3, 11, tzinfo=timezone.utc)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "skyfence") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and streaming checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session with no such
    setting gets a fresh temporary folder of its own; on a cluster the setting
    must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="skyfence-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that using it twice does not compute it twice."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

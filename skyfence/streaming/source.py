"""Streaming sources and sink helpers.

Reports arrive as Parquet files in a landing folder; each micro-batch takes the
next file(s) in arrival order. Writes from ``foreachBatch`` go to a folder per
batch id and overwrite it, so a batch replayed after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.validation import report_reason
from ..schemas import POSITION_REPORTS, REPORT_COLUMNS

# A row with nothing but received_at says that the clock has reached that time; see the clock module.
_HEARTBEAT = " AND ".join(f"{c} IS NULL" for c in REPORT_COLUMNS if c != "received_at")


def read_report_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1, heartbeats: bool = False
) -> DataFrame:
    """Raw reports as a stream, with the declared schema, in file arrival order.

    ``max_files_per_trigger`` bounds each micro-batch; None takes all available
    files. Heartbeats are left out unless asked for.
    """
    reader = spark.readStream.schema(POSITION_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing_dir).select(*REPORT_COLUMNS)
    return rows if heartbeats else rows.where(f"NOT ({_HEARTBEAT})")


def read_sink_stream(spark: SparkSession, sink_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read another query's file sink as a stream; only committed files are seen."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(sink_dir)


def stream_rejects(raw: DataFrame) -> DataFrame:
    """Reports with a NULL field or impossible coordinates, with the reason.

    Repeated keys need other rows and are not checked on a stream.
    """
    return raw.withColumn("reason", report_reason()).where(F.col("reason").isNotNull())


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:08d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def written_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """``df`` written as by ``write_batch`` and read back, so that using it again does not compute it again."""
    write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_folder(root, batch_id))


def newest_batch(spark: SparkSession, root: str, before: int) -> str | None:
    """The newest complete folder that a batch with an id below ``before`` wrote under ``root``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [n for n in names if n.startswith("batch=") and int(n[6:]) < before and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]
    return f"{root}/{max(done)}" if done else None


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


ForeachBatch = Callable[[DataFrame, int], None]

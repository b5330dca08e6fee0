"""Live geofence that follows the zone list while it runs.

Reports and zone changes are read as two streams by one query. A micro-batch
with zone changes first writes all changes known so far to a folder of its own.
Reports are then judged by the history that follows from the first load and
those changes: each by the versions in force when it arrived. A change read
before its time therefore does no harm, and a batch that is repeated after a
stop starts from the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.geo import point
from ..operators.geofence import find_incursions
from ..operators.reports import stream_valid
from ..operators.zones import zone_versions
from ..schemas import REPORT_COLUMNS, TABLE_SCHEMAS
from ..sources.csv_export import incursion_lines
from .source import batch_folder, newest_batch, read_report_stream, write_batch

_CHANGES = TABLE_SCHEMAS["zone_updates"]


def judge_on_arrival(reports: DataFrame, first_load: DataFrame, changes: DataFrame) -> DataFrame:
    """Alerts of stream-valid raw reports against the zone versions in force at their ``received_at``, which follows each."""
    located = stream_valid(reports).withColumn("drone_location", point("longitude", "latitude"))
    return find_incursions(located, zone_versions(first_load, changes), judged_at="received_at", keep=("received_at",))


def start_live_zones(
    spark: SparkSession,
    landing_dir: str,
    changes_dir: str,
    first_load: DataFrame,
    root: str,
    trigger: dict,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write alerts to ``root/incursions`` and their export lines to ``root/export/incursions``, a folder per micro-batch.

    ``landing_dir`` gets files of raw reports and ``changes_dir`` files of raw
    zone changes; both may be empty at first. A change must have landed when the
    reports that arrive after it do.
    """
    reports = read_report_stream(spark, landing_dir, files_per_trigger)
    changes = spark.readStream.schema(_CHANGES).parquet(changes_dir).select(*_CHANGES.names)
    both = reports.select(F.struct(*REPORT_COLUMNS).alias("report"), F.lit(None).cast(_CHANGES).alias("change")).unionByName(
        changes.select(F.struct(*_CHANGES.names).alias("change")), allowMissingColumns=True
    )

    log, first_changes = f"{root}/zone_changes", spark.createDataFrame([], _CHANGES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        read = batch.sparkSession.read.schema(_CHANGES)
        before = newest_batch(batch.sparkSession, log, batch_id)
        known = read.parquet(before) if before else first_changes
        new = rows.where("change is not null").select("change.*")
        if not new.isEmpty():
            write_batch(known.unionByName(new).coalesce(1), log, batch_id)
            known = read.parquet(batch_folder(log, batch_id))
        alerts = judge_on_arrival(rows.where("report is not null").select("report.*"), first_load, known).persist()
        write_batch(alerts, f"{root}/incursions", batch_id)
        write_batch(incursion_lines(alerts), f"{root}/export/incursions", batch_id, "text")
        alerts.unpersist()
        rows.unpersist()

    return both.writeStream.option("checkpointLocation", f"{root}/checkpoints/incursions").trigger(**trigger).foreachBatch(sink).start()

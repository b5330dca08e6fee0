"""Global row numbers without a single-partition window.

``row_number()`` over a window with no partition moves every row to one task.
Here rows are range-partitioned and sorted on the ordering columns, each
partition numbers its own rows, and a tiny table of per-partition counts gives
each partition its offset. The numbered frame is checkpointed so that both
uses of it see the same partitioning, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir


def global_row_number(df: DataFrame, order_cols: list, out_col: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in the order of ``order_cols``, which must be a total order."""
    spark = df.sparkSession
    shared_dir(spark)  # checkpoint() needs the folder to be set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window without partition is cheap here.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_pid", "_mid", "_off")
    )

"""Intermediate tables in the shared folder, so that a lost executor never repeats a long lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfence.config import new_work_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the session's shared folder and read it back."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

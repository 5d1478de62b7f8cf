"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps never recompute it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Batch scans of the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas

TABLE_SCHEMAS = {
    "tick_messages": schemas.TICK_MESSAGES,
    "raw_ticks": schemas.RAW_TICKS,
    "minute_bars": schemas.MINUTE_BARS,
    "watchlists": schemas.WATCHLISTS,
}


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table by its declared schema (bar frames keep their own wide schema)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name), name)


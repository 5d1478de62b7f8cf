"""The staging view over the stored tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.symbols import staged_symbol


def stage(raw: DataFrame) -> DataFrame:
    """Stored ticks with normalised symbols and declared types; no row is dropped.

    The symbol loses leading and trailing spaces and is upper-cased, so keys
    that differed only by padding can repeat after staging.
    """
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        staged_symbol(F.col("symbol")).alias("symbol"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )

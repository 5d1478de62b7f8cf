"""Declared schemas of every table the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(10, 2)

TICK_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("kafka_timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

RAW_TICKS = StructType([
    StructField("id", LongType()),
    StructField("symbol", StringType()),
    StructField("price", PRICE),
    StructField("volume", LongType()),
    StructField("event_timestamp", TimestampType()),
    StructField("ingested_at", TimestampType()),
    StructField("event_month", StringType()),
])

RAW_TICK_COLUMNS = [f.name for f in RAW_TICKS.fields]
STAGED_COLUMNS = ["id", "symbol", "price", "volume", "event_timestamp", "ingested_at"]

BAR_VALUE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

MINUTE_BARS = StructType([
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("symbol", StringType()),
    StructField("bar_timestamp", TimestampType()),
] + [StructField(f, DoubleType()) for f in BAR_VALUE_FIELDS])

BAR_COLUMNS = [f.name for f in MINUTE_BARS.fields]

WATCHLISTS = StructType([
    StructField("list_name", StringType()),
    StructField("symbols", StringType()),
    StructField("updated_at", TimestampType()),
])

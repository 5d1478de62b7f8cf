"""Publishing quote messages and the end-to-end path from bars to stored ticks.

Messages go to a topic: Kafka when a ``kafka.bootstrap.servers`` option is
given, otherwise a folder of Parquet files with the same record columns
(``partition``, ``offset``, ``key``, ``value``) that the ingest job reads.
Offsets follow ``fetch_id`` order within partition 0: the messages are range
sorted by (fetch_id, key) and numbered with ``monotonically_increasing_id``,
which increases along the sorted partitions, so an earlier fetch always wins
a shared key on load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import snapshots
from ticklake.plans import load as loader


def number_messages(messages: DataFrame) -> DataFrame:
    """Give messages topic positions in (fetch_id, key) order: partition 0, increasing offsets."""
    return messages.orderBy("fetch_id", "key").select(
        "fetch_id", "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("kafka_timestamp"),
        F.lit("stock_ticks").alias("topic"))


def publish_messages(messages: DataFrame, topic: str, kafka_options: dict[str, str] | None = None) -> str:
    """Write messages keyed by symbol to a Kafka topic or a file topic; returns the topic location."""
    if kafka_options:
        (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**kafka_options).option("topic", topic).save())
        return topic
    number_messages(messages).write.mode("errorifexists").parquet(topic)
    return topic


def read_published_messages(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.parquet(topic)


def snapshots_to_table(spark: SparkSession, bars: DataFrame, symbols: list[str], run: str,
                       ingested_at: Column) -> str:
    """Snapshot every fetch, publish the messages and load them into a new tick table; returns its path."""
    messages = snapshots.quote_messages(snapshots.quote_snapshots(bars, symbols))
    topic = publish_messages(messages, f"{run}/topic")
    table = f"{run}/ticks"
    loader.load_messages(spark, read_published_messages(spark, topic), table, ingested_at,
                         quarantine=f"{run}/quarantine")
    return table

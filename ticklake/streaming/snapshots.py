"""Quote snapshots from a stream of landed minute bars.

All rows of a fetch arrive together.  Each micro-batch lands its bars (in a
folder keyed by stream and batch id, overwritten on replay), reduces every
fetch in it to quote messages under the batch rules, skips fetches whose
messages were already emitted by another batch (a fetch landed twice, or a
restart), and writes the messages keyed by symbol to the topic folder for
the batch.  With Kafka options they are then sent to a Kafka topic too; the
folder tells which fetches are done.  The checkpoint commits only after the
function returns, so a batch that a crash stopped is sent again, and loads
pass over repeated messages.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators import snapshots
from ticklake.plans import publishing
from ticklake.sources import files
from ticklake.sources.messages import read_bar_stream

# monotonically_increasing_id: the task's number above these bits, the row's place in the task below.
_PLACE_BITS = 33


class StreamSnapshots:
    def __init__(self, spark: SparkSession, work: str, symbols: list[str], *, kafka_topic: str = "stock_ticks",
                 kafka_options: dict[str, str] | None = None):
        self.spark, self.work, self.symbols = spark, work, list(symbols)
        self.kafka_topic, self.kafka_options = kafka_topic, kafka_options
        self.landed = f"{work}/landed_bars"
        self.topic = f"{work}/topic"
        self.checkpoint = f"{work}/checkpoint"
        self._stream_id: str | None = None

    def stream_id(self) -> str:
        if self._stream_id is None:
            meta = files.read_text(self.spark, f"{self.checkpoint}/metadata")
            self._stream_id = json.loads(meta)["id"] if meta else "batch"
        return self._stream_id

    def _key(self, batch_id: int) -> str:
        return f"stream={self.stream_id()}/batch={batch_id}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = f"{self.landed}/{self._key(batch_id)}"
        snapshots.distinct_bars(batch).write.mode("overwrite").parquet(landed)
        bars = self.spark.read.parquet(landed)
        messages = snapshots.quote_messages(snapshots.quote_snapshots(bars, self.symbols))
        bounds = bars.agg(F.min("fetch_id").alias("lo"), F.max("fetch_id").alias("hi")).first()
        next_offset = 0
        if bounds.lo is not None and files.path_exists(self.spark, self.topic):
            others = self.spark.read.parquet(self.topic).where(
                ~((F.col("stream") == self.stream_id()) & (F.col("batch") == batch_id)))
            last = others.agg(F.max("offset")).first()[0]
            next_offset = 0 if last is None else last + 1
            emitted = others.where(F.col("fetch_id").between(bounds.lo, bounds.hi)).select("fetch_id")
            messages = messages.join(emitted.distinct(), "fetch_id", "left_anti")
        written = f"{self.topic}/{self._key(batch_id)}"
        self._numbered(messages, next_offset, f"{self.work}/ordered/{self._key(batch_id)}").write.mode("overwrite").parquet(written)
        if self.kafka_options:
            publishing.publish_messages(self.spark.read.parquet(written), self.kafka_topic, self.kafka_options)

    def _numbered(self, messages: DataFrame, first: int, path: str) -> DataFrame:
        """Messages by fetch and key with gapless offsets from ``first``; their order is written to ``path`` before it is counted."""
        messages.orderBy("fetch_id", "key").select("fetch_id", "key", "value", F.monotonically_increasing_id().alias("place")).write.mode(
            "overwrite").parquet(path)
        ordered = self.spark.read.parquet(path).withColumn("task", F.shiftright("place", _PLACE_BITS))
        before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
        # one row for each task of the sort
        starts = ordered.groupBy("task").count().select("task", (F.coalesce(before, F.lit(0)) + first).alias("start"))
        return ordered.join(F.broadcast(starts), "task").select(
            "fetch_id", "key", "value", F.lit(0).alias("partition"),
            (F.col("start") + F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1)).alias("offset"))

    def start(self, source: str, *, max_files_per_trigger: int | None = None, available_now: bool = False,
              processing_time: str | None = None):
        stream = read_bar_stream(self.spark, source, max_files_per_trigger=max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, source: str, **options) -> None:
        query = self.start(source, available_now=True, **options)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def messages(self) -> DataFrame:
        """Every emitted message: ``(fetch_id, key, value)``."""
        if not files.path_exists(self.spark, self.topic):
            return self.spark.createDataFrame([], "fetch_id bigint, key string, value string")
        return self.spark.read.parquet(self.topic).select("fetch_id", "key", "value")

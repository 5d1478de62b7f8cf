"""Streaming load: batch boundaries, restarts, crashes mid-batch and replays change nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ticklake.operators import ingest, snapshots
from ticklake.plans import publishing
from ticklake.plans.load import InvalidMessage
from ticklake.sources.tables import read_named
from ticklake.streaming.snapshots import StreamSnapshots

KEY_COLS = ["id", "symbol", "price", "volume", "event_timestamp", "event_month"]


def land_files(df, folder, pieces, column):
    """Land a table as several Parquet files, split by ranges of ``column`` (the test's own input)."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        table = pa.Table.from_pandas(part.toPandas(), preserve_index=False)
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet", coerce_timestamps="us",
                       allow_truncated_timestamps=False)
    return folder


def split_messages(spark, msgs, folder, pieces):
    """Land the messages as several files in offset order (a copy of each delivered record stays)."""
    return land_files(msgs, folder, pieces, "offset")


def rows(df, cols=KEY_COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def setup(spark, data_root):
    base = f"{data_root}/odd"
    msgs = read_named(spark, base, "tick_messages")
    raw = read_named(spark, base, "raw_ticks")
    work = tempfile.mkdtemp(prefix="ticklake-stream-")
    source = split_messages(spark, msgs, f"{work}/topic", 4)
    classified = ingest.classify(msgs)
    winners = ingest.resolve(classified, raw)
    expected_table = raw.unionByName(ingest.new_tick_rows(winners, F.current_timestamp()))
    return {
        "spark": spark, "work": work, "source": source, "raw": raw,
        "table": rows(expected_table),
        "rejects": rows(ingest.rejected_messages(classified), ["partition", "offset", "reason", "value"]),
        "status": sorted(tuple(r) for r in ingest.ingest_status(classified, winners).collect()),
    }


def test_streamed_quotes_are_sent_to_kafka(spark, monkeypatch):
    """The writer is replaced, as no broker runs in tests; a batch that is run again sends the same messages."""
    from test_bars import history

    sent = []
    monkeypatch.setattr(publishing, "publish_messages", lambda messages, topic, options: sent.append((topic, options, sorted((r.key, r.value) for r in messages.collect()))))
    options = {"kafka.bootstrap.servers": "broker:9092"}
    publisher = StreamSnapshots(spark, tempfile.mkdtemp(prefix="ticklake-kafka-"), ["A", "B"], kafka_topic="quotes", kafka_options=options)
    fetch = history(spark, [(s, "2024-01-01 10:00:00", 1.0, 1.0, 1.0, 1.5, 3.0) for s in "ABC"])
    publisher.process_batch(fetch, 0)
    publisher.process_batch(fetch, 0)
    publisher.process_batch(fetch, 1)
    want = sorted((r.key, r.value) for r in publisher.messages().collect())
    assert [key for key, _ in want] == ["A", "B"]
    assert sent == [("quotes", options, want), ("quotes", options, want), ("quotes", options, [])]


def test_stream_snapshots_emit_each_fetch_once(spark, data_root):
    base = f"{data_root}/odd"
    bars = read_named(spark, base, "minute_bars")
    from ticklake.functions.symbols import watch_symbols

    symbols = watch_symbols(read_named(spark, base, "watchlists"))
    work = tempfile.mkdtemp(prefix="ticklake-bars-")
    fetch_ids = sorted(r.fetch_id for r in bars.select("fetch_id").distinct().collect())
    cut = fetch_ids[len(fetch_ids) // 2]
    # Land the fetches in two files, and the first fetch a second time in a later file.
    land_files(bars.where(F.col("fetch_id") < cut), f"{work}/landing/a", 1, "fetch_id")
    land_files(bars.where(F.col("fetch_id") >= cut), f"{work}/landing/b", 1, "fetch_id")
    land_files(bars.where(F.col("fetch_id") == fetch_ids[0]), f"{work}/landing/c", 1, "fetch_id")
    import os
    import shutil
    os.makedirs(f"{work}/arrivals")
    for name in ("a", "b", "c"):
        shutil.copy(f"{work}/landing/{name}/part-000.parquet", f"{work}/arrivals/{name}.parquet")
    publisher = StreamSnapshots(spark, f"{work}/state", symbols)
    publisher.run_available(f"{work}/arrivals", max_files_per_trigger=1)
    publisher.run_available(f"{work}/arrivals", max_files_per_trigger=1)
    want = snapshots.quote_messages(snapshots.quote_snapshots(bars, symbols))
    assert rows(publisher.messages(), ["fetch_id", "key", "value"]) == rows(want, ["fetch_id", "key", "value"])
    offsets = sorted(r.offset for r in spark.read.parquet(publisher.topic).select("offset").collect())
    assert offsets == list(range(want.count()))


def test_message_offsets_have_no_gaps_over_many_sort_tasks(spark):
    work = tempfile.mkdtemp(prefix="ticklake-offsets-")
    messages = spark.range(1000).select(F.col("id").alias("fetch_id"), F.lit("KVRA").alias("key"), F.lit("{}").alias("value"))
    shuffles, adaptive = "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"
    before = {name: spark.conf.get(name) for name in (shuffles, adaptive)}
    spark.conf.set(shuffles, "150")
    spark.conf.set(adaptive, "false")
    try:
        numbered = StreamSnapshots(spark, work, ["KVRA"])._numbered(messages, 7, f"{work}/ordered").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.offset for r in sorted(numbered, key=lambda r: r.fetch_id)] == list(range(7, 1007))

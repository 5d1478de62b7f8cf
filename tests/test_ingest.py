"""Ingest rules against a plain-Python oracle, the worked cases and the load laws."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import brute_ingest
from helpers import ticks
from ticklake import schemas
from ticklake.operators import ingest
from ticklake.plans.load import load_messages
from ticklake.sources.tables import read_named


def now():
    return F.lit("2025-06-01T00:00:00Z").cast("timestamp")


def messages(spark, values, partition=0, start=0):
    rows = [("stock_ticks", partition, start + i, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), None, v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TICK_MESSAGES)


# Worked ingest case: made-up payloads covering every reject reason and the duplicate rules.
CASE_D = [
    '{"symbol": "aapl", "price": 2.675, "volume": 12.9, "timestamp": "2024-02-01T00:00:00Z"}',
    '{"symbol": "AAPL", "price": 9, "volume": 1, "timestamp": "2024-02-01T05:30:00+05:30"}',
    '{"symbol": "AAPL", "price": 9, "volume": 1, "timestamp": "2024-02-01T00:00:00.000001Z"}',
    '{"symbol": " AAPL", "price": 9, "volume": 1, "timestamp": "2024-02-01T00:00:00Z"}',
    '{"symbol": "MSFT", "price": 9, "volume": 1, "timestamp": "2024-02-01T01:00:00+05:30"}',
    '{"symbol": "NFLX", "price": -1, "volume": 0, "timestamp": "2023-12-31T23:59:59Z"}',
    '{"symbol": "ABCDEFGHIJK", "price": 9, "volume": 1, "timestamp": "2024-02-01T00:01:00Z"}',
    '{"symbol": "TSLA", "price": 100000000, "volume": 1, "timestamp": "2024-02-01T00:01:00Z"}',
    '{"symbol": "TSLA", "price": 9, "timestamp": "2024-02-01T00:01:00Z"}',
    '{"symbol": "TSLA", "price": 9, "volume": 1, "timestamp": "junk"}',
    '{bad',
]


def test_worked_ingest_case(spark):
    raw = ticks(spark, [])
    c = ingest.classify(messages(spark, CASE_D))
    reasons = {r.offset: r.reason for r in c.collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: None, 4: None, 5: None, 6: "symbol_too_long",
                       7: "price_out_of_range", 8: "missing_field", 9: "bad_timestamp", 10: "malformed"}
    winners = ingest.resolve(c, raw)
    new = {r.offset: r for r in ingest.new_tick_rows(winners, now()).withColumn("offset", F.col("id")).collect()}
    assert sorted(new) == [0, 2, 3, 4, 5]
    assert (new[0].symbol, new[0].price, new[0].volume, new[0].event_month) == ("AAPL", D("2.67"), 12, "2024_02")
    assert new[4].event_month == "2024_01" and new[5].event_month == "2023_12"
    assert new[3].symbol == " AAPL"
    status = ingest.ingest_status(c, winners).collect()[0]
    assert (status.messages, status.stored, status.duplicate, status.rejected) == (11, 5, 1, 5)
    table = ingest.new_tick_rows(winners, now())
    again = ingest.resolve(ingest.classify(messages(spark, CASE_D)), table)
    assert again.count() == 0


def test_odd_values(spark):
    # Made-up payloads: non-finite tokens, wrong JSON types, non-objects and edge timestamps.
    values = [
        '{"symbol": "A", "price": Infinity, "volume": 1, "timestamp": "2024-01-01T00:00:00Z"}',
        '{"symbol": "A", "price": "1.5", "volume": 1, "timestamp": "2024-01-01T00:00:00Z"}',
        '{"symbol": 5, "price": 1.5, "volume": 1, "timestamp": "2024-01-01T00:00:00Z"}',
        '{"symbol": "A", "price": 1.5, "volume": NaN, "timestamp": 20240101}',
        '{"symbol": "A", "price": 0.125, "volume": -7.9, "timestamp": "2024-02-30T00:00:00Z"}',
        '{"symbol": "a", "price": 0.125, "volume": -7.9, "timestamp": "2024-02-29T23:59:59.5-04:00"}',
        '[]', 'null', '"tick"', '{}', None, '{"symbol": "A", "price": 1, "volume": 1, "time',
        '{"symbol": "straße", "price": 1e2, "volume": 1e3, "timestamp": "2024-01-01T00:00:00"}',
        '{"symbol": "ÅKRA", "price": true, "volume": 1, "timestamp": "2024-01-01T00:00:00Z"}',
    ]
    got = {r.offset: r for r in ingest.classify(messages(spark, values)).collect()}
    for i, v in enumerate(values):
        want = brute_ingest.classify(v)
        r = got[i]
        assert r.reason == want[0], (v, r.reason, want[0])
        assert (r.symbol, r.price, r.volume, r.event_timestamp) == want[1:5], v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_oracle(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    msgs = read_named(spark, base, "tick_messages")
    raw = read_named(spark, base, "raw_ticks")
    stored_keys = {(r.symbol, r.event_timestamp) for r in raw.select("symbol", "event_timestamp").collect()}
    want, want_new = brute_ingest.load(
        [(r.partition, r.offset, r.kafka_timestamp, r.value) for r in msgs.collect()], stored_keys)
    c = ingest.classify(msgs).cache()
    got = {(r.partition, r.offset): r for r in c.collect()}
    assert set(got) == set(want)
    for k, ((reason, symbol, price, volume, ts, decoded), _) in want.items():
        r = got[k]
        assert r.reason == reason, (k, r.value, r.reason, reason)
        assert (r.symbol, r.price, r.volume, r.event_timestamp) == (symbol, price, volume, ts), (k, r.value)
        if decoded is not None:
            assert (r.symbol_raw, r.timestamp_raw) == (decoded[0], decoded[3]), r.value
            for x, y in ((r.price_raw, decoded[1]), (r.volume_raw, decoded[2])):
                assert x == y or (x != x and y != y), r.value
    winners = ingest.resolve(c, raw)
    new = {(r.symbol, r.event_timestamp): (r.partition, r.offset) for r in winners.collect()}
    assert new == {k: v[:2] for k, v in want_new.items()}
    labelled = {(r.partition, r.offset): r.outcome for r in ingest.outcomes(c, winners).collect()}
    assert labelled == {k: v[1] for k, v in want.items()}
    status = ingest.ingest_status(c, winners).collect()
    from_labels = ingest.status_from_outcomes(ingest.outcomes(c, winners)).collect()
    assert sorted(status) == sorted(from_labels)
    for s in status:
        assert s.messages == s.stored + s.duplicate + s.rejected


def test_results_ignore_input_order_and_partitioning(spark, data_root):
    from ticklake.operators import rolling
    from ticklake.operators.staging import stage

    base = f"{data_root}/odd"
    msgs = read_named(spark, base, "tick_messages")
    raw = read_named(spark, base, "raw_ticks")
    shuffled = msgs.orderBy(F.rand(3)).repartition(7)

    def keyed(m):
        winners = ingest.resolve(ingest.classify(m), raw)
        return sorted(tuple(r) for r in winners.select("symbol", "event_timestamp", "partition", "offset").collect())

    assert keyed(msgs) == keyed(shuffled)
    ma = rolling.moving_averages(stage(raw))
    ma_shuffled = rolling.moving_averages(stage(raw.orderBy(F.rand(5)).repartition(5)))
    assert ma.exceptAll(ma_shuffled).count() == 0 and ma_shuffled.exceptAll(ma).count() == 0


def test_second_load_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="ticklake-load-")
    outputs = {name: f"{work}/{name}" for name in ("table", "quarantine", "status")}

    def load():
        load_messages(spark, messages(spark, CASE_D), outputs["table"], now(), quarantine=outputs["quarantine"], status=outputs["status"])
        return {name: sorted(map(str, spark.read.parquet(path).collect())) for name, path in outputs.items()}

    first = load()
    assert {name: len(rows) for name, rows in first.items()} == {"table": 5, "quarantine": 5, "status": 1}
    assert load() == first


def test_arrival_delay_worked_case(spark):
    hour = dt.datetime(2024, 2, 1, 10, tzinfo=dt.timezone.utc)
    # partition, minutes past the hour that the record arrived, delay in seconds
    arrivals = [(0, 5, 10.5), (0, 6, 20.0), (0, 7, 20.0), (0, 8, 7200.0), (0, 61, -3.0), (1, 59, 3600.0)]
    rows = [(p, hour + dt.timedelta(minutes=m), hour + dt.timedelta(minutes=m) - dt.timedelta(seconds=d)) for p, m, d in arrivals]
    winners = spark.createDataFrame(rows, "partition int, kafka_timestamp timestamp, event_timestamp timestamp")
    got = ingest.arrival_delay_by_hour(winners).withColumn("hour", F.unix_seconds("hour") - int(hour.timestamp()))
    assert sorted(map(tuple, got.collect())) == [
        (0, 0, 4, 1, 7200.0, 20.0), (0, 3600, 1, 0, -3.0, -3.0), (1, 0, 1, 0, 3600.0, 3600.0)]


def test_loads_aggregate_keys_by_hash_and_sort_records_only_after_the_shuffle(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    classified = ingest.classified_ticks(messages(spark, CASE_D))
    before_shuffle = plan(classified).rpartition("Exchange")[2]
    assert "Sort" not in before_shuffle
    known = spark.createDataFrame(classified.collect(), classified.schema)
    stored = ticks(spark, [(1, "AAPL", 1, 1, "2024-02-01 00:00:00")])
    for result in (ingest.resolve(known, stored), ingest.corrections(known, stored, now())):
        assert "HashAggregate" in plan(result) and "SortAggregate" not in plan(result)

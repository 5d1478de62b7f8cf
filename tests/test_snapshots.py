"""Quote snapshots from bars (worked case), watchlist parsing and the publish/decode round trip."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions.symbols import parse_watchlists, watch_symbols
from ticklake.operators import ingest, snapshots
from ticklake.operators.staging import stage

NAN = float("nan")
UTC = dt.timezone.utc
FETCHED = dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)

# Per symbol: bars oldest first as (close, volume), and the expected (price, volume) or None.
CASE_C = {
    "A": ([(10, 5), (11, 7)], (D("11.00"), 7)),
    "B": ([(10, 5), (11, 0), (12, None)], (D("12.00"), 5)),
    "C": ([(10, 5), (None, None)], (D("10.00"), 5)),
    "D": ([(10, 5), (NAN, 7)], None),
    "E": ([(10, 0), (11, NAN)], None),
    "F": ([(2.675, 1)], (D("2.67"), 1)),
    "G": ([(10, 5), (11, float("inf"))], None),
    "H": ([(10, 5), (11, 1e19)], None),
    "I": ([(10, 5), (1e9, 7)], None),
}


def bars(spark):
    rows = []
    for symbol, (series, _) in CASE_C.items():
        for i, (close, volume) in enumerate(series):
            ts = dt.datetime(2024, 1, 1, 9, 50 + i, tzinfo=UTC)
            empty = close is None and volume is None
            o = None if empty else 1.0
            c = None if close is None else float(close)
            rows.append((1, FETCHED, symbol, ts, o, o, o, c, c, None if volume is None else float(volume)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.MINUTE_BARS)


def test_snapshot_worked_case(spark):
    watched = list(CASE_C) + ["NOBARS"]
    got = {r.symbol: (r.price, r.volume) for r in snapshots.quote_snapshots(bars(spark), watched).collect()}
    want = {s: exp for s, (_, exp) in CASE_C.items() if exp is not None}
    assert got == want
    skipped = {r.symbol: r.reason for r in snapshots.skipped_snapshots(bars(spark), watched).collect()}
    assert skipped == {"D": "no_price", "E": "no_positive_volume", "G": "no_positive_volume", "H": "no_positive_volume", "I": "no_price"}
    missing = [r.symbol for r in snapshots.missing_watched_symbols(bars(spark), watched).collect()]
    assert missing == ["NOBARS"]


def test_published_messages_decode_back(spark):
    snaps = snapshots.quote_snapshots(bars(spark), list(CASE_C))
    msgs = snapshots.quote_messages(snaps).select(
        F.lit("stock_ticks").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("kafka_timestamp"),
        F.col("key"), F.col("value"))
    decoded = {r.symbol: (r.price, r.volume, r.event_timestamp) for r in ingest.coerced_ticks(ingest.classify(msgs)).collect()}
    want = {r.symbol: (r.price, r.volume, r.sampled_at) for r in snaps.collect()}
    assert decoded == want
    assert FETCHED.replace(tzinfo=None) in {v[2] for v in decoded.values()}


def test_watchlist_parsing(spark):
    # Made-up watchlists typed with mixed case, padding, blanks and repeats.
    lists = spark.createDataFrame(
        [("default", " aapl, ,msft,", FETCHED), ("spaced", "\tmoxl\t, ZOLT ,wyde\n,MOXL", FETCHED),
         ("blank", " , ,", FETCHED), ("unset", None, FETCHED)], schemas.WATCHLISTS)
    got = {(r.list_name, r.symbol) for r in parse_watchlists(lists).collect()}
    assert got == {("default", "AAPL"), ("default", "MSFT"), ("spaced", "MOXL"), ("spaced", "ZOLT"),
                   ("spaced", "WYDE")}
    assert watch_symbols(lists, "default") == ["AAPL", "MSFT"]
    assert watch_symbols(lists, "unset") == []


def test_wide_frames_to_long(spark):
    bar = "struct<open:double,high:double,low:double,close:double,adj_close:double,volume:double>"
    frames = spark.createDataFrame(
        [(1, FETCHED, FETCHED, (1.0, 2.0, 0.5, 1.5, 1.5, 10.0), None),
         (1, FETCHED, FETCHED, (None, None, None, None, None, None), (NAN, 1.0, 1.0, 1.0, 1.0, 0.0))],
        f"fetch_id bigint, fetched_at timestamp, bar_timestamp timestamp, AAA {bar}, BBB {bar}")
    got = snapshots.wide_bars_to_long(frames).collect()
    assert sorted(r.symbol for r in got) == ["AAA", "AAA", "BBB"]
    assert got[0].__fields__ == schemas.BAR_COLUMNS


def test_staging_keeps_every_row(spark):
    from helpers import ticks

    raw = ticks(spark, [(1, " KVRA", 1, 1, "2024-01-01 10:00:00"), (2, "KVRA", 2, 1, "2024-01-01 10:00:00"),
                        (3, "kvra ", 3, 1, "2024-01-01 10:00:01")])
    got = sorted((r.id, r.symbol) for r in stage(raw).collect())
    assert got == [(1, "KVRA"), (2, "KVRA"), (3, "KVRA")]


def test_flat_single_ticker_frame(spark):
    frame = spark.createDataFrame(
        [(1, FETCHED, FETCHED, 1.0, 2.0, 0.5, 1.5, 1.5, 10.0)],
        "fetch_id bigint, fetched_at timestamp, bar_timestamp timestamp, open double, high double, low double, "
        "close double, adj_close double, volume double")
    got = snapshots.wide_bars_to_long(frame, symbol="AAA").collect()
    assert [(r.symbol, r.close, r.volume) for r in got] == [("AAA", 1.5, 10.0)]

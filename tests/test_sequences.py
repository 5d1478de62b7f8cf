"""Crossovers, outages, later prices and corrections on a few ticks with answers worked out by hand, and against plain loops."""

import datetime as dt
import random
from decimal import Decimal as D

from helpers import at, rows_by, ticks
from ticklake import schemas
from ticklake.operators import ingest, sequences
from ticklake.operators.staging import stage

SECOND = 1_000_000
WIDTHS = (7 * SECOND, 300 * SECOND, 3600 * SECOND, 10**14)


def test_directions_alternate_over_equal_stretches(spark):
    sides = "=uu=d====" + "=" * 30 + "dduud="
    rows = [("A", at("2024-01-01 10:00:00") + dt.timedelta(minutes=7 * i), D({"u": 2, "d": 1, "=": 3}[s]), D({"u": 1, "d": 2, "=": 3}[s])) for i, s in enumerate(sides)]
    rows += [("C", *row[1:]) for row in rows[:4]] + rows[:6]
    averages = spark.createDataFrame(rows, "symbol string, event_timestamp timestamp, moving_average_5m decimal(10,2), moving_average_15m decimal(10,2)")
    for width in WIDTHS:
        got = sorted((r.symbol, (r.event_timestamp - dt.datetime(2024, 1, 1, 10)) // dt.timedelta(minutes=7), r.direction) for r in sequences.average_crossovers(averages, width).collect())
        assert got == [("A", 4, "down"), ("A", 41, "up"), ("A", 43, "down")]


def test_outages_across_stretches(spark):
    raw = ticks(spark, [(i, s, 1, 1, t) for i, (s, t) in enumerate([
        ("A", "2024-01-01 09:58:00"), ("B", "2024-01-01 10:03:00"), ("A", "2024-01-01 10:08:00.000001"), ("A", "2024-01-01 10:08:00.000001"), ("B", "2024-01-03 10:00:00")])])
    minutes = [("10:03:00", 1.0), ("10:04:00", 1.0), ("10:04:00", 2.0), ("10:05:00", 0.0), ("10:06:00", float("nan")), ("10:07:00", None), ("10:08:00", 5.0), ("10:09:00", 5.0)]
    bars = spark.createDataFrame([(i, at("2024-01-01 12:00:00"), "X", at(f"2024-01-01 {t}"), *[None] * 5, v) for i, (t, v) in enumerate(minutes)], schemas.MINUTE_BARS)
    for width in WIDTHS:
        got = sorted(tuple(r) for r in sequences.feed_outages(raw, bars, 300, width).collect())
        assert got == [(dt.datetime(2024, 1, 1, 10, 3), dt.datetime(2024, 1, 1, 10, 8, 0, 1), 300.000001, 2),
                       (dt.datetime(2024, 1, 1, 10, 8, 0, 1), dt.datetime(2024, 1, 3, 10), 172319.999999, 1)]
    assert sequences.feed_outages(raw.limit(1), bars).collect() == []


def test_later_prices_match_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("AAAB"), rng.choice([0, 1.05, 2, 3.33]), 1, f"2024-01-01 {10 + s // 3600}:{s // 60 % 60:02}:{s % 60:02}.{rng.choice([0, 0, 1]):06}")
            for i, s in enumerate(rng.randrange(9000) for _ in range(400))]
    staged = stage(ticks(spark, rows))
    known = [(i, s, D(str(p)).quantize(D("0.01")), at(t)) for i, s, p, _, t in rows]

    def change(i, symbol, price, time, length):
        later = [(t, -j, p) for j, s, p, t in known if s == symbol and time < t <= time + length]
        return None if not later or not price else (100 * (max(later)[2] - price) / price).quantize(D("0.01"), "ROUND_HALF_UP")

    for width in WIDTHS:
        got = rows_by(sequences.price_reactions(staged.where("id % 3 = 0"), staged, width), "id")
        assert len(got) == sum(r[0] % 3 == 0 for r in known)
        for row in known:
            if row[0] % 3 == 0:
                assert [got[row[0]][f"change_{h}"] for h in ("5m", "15m", "1h")] == [change(*row, dt.timedelta(minutes=m)) for m in (5, 15, 60)], row


def test_corrections_of_stored_and_new_keys(spark):
    def record(offset, symbol, price, volume, partition=0):
        value = f'{{"symbol": "{symbol}", "price": {price}, "volume": {volume}, "timestamp": "2024-01-01T10:00:00Z"}}'
        return ("stock_ticks", partition, offset, at("2024-01-01 10:00:01"), symbol, value)

    messages = spark.createDataFrame([
        record(1, "a", 10.1, 5), record(2, "A", "10.10", 5), record(3, "A", 10.1, "5.9"), record(4, " A", 11, 5), record(5, "B", 1, 1), record(6, "B", 2, 1), record(7, "B", 1, 1),
        record(0, "B", 3, 1, partition=1), record(8, "C", 4, 4), record(8, "C", 4, 4), record(9, "C", '"x"', 4), record(10, "D", 7, 7)], schemas.TICK_MESSAGES)
    stored = ticks(spark, [(1, "C", 4, 5, "2024-01-01 10:00:00"), (2, "A", "10.10", 5, "2024-01-01 10:00:00"), (3, "E", 1, 1, "2024-01-01 10:00:00")])
    got = {r.symbol: tuple(r)[2:] for r in ingest.discarded_corrections(ingest.classify(messages), stored).collect()}
    assert got == {"B": (3, D("1.00"), 1, D("3.00"), 1), "C": (2, D("4.00"), 5, D("4.00"), 4)}

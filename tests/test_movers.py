"""Movers: baseline as-of rules, rounding, direction and rank (worked case)."""

from decimal import Decimal as D

from helpers import ticks
from ticklake.operators import movers
from ticklake.operators.staging import stage

AS_OF = "2024-01-01T12:00:00Z"
ROWS = [
    ("FUT", [("11:00", 10), ("12:30", 12)]),
    ("AAPL", [("10:30", 90), ("11:00", 100), ("11:00:01", 105), ("12:00", 110)]),
    ("GOOGL", [("10:00", 200), ("11:00:01", 150), ("11:59", 220)]),
    ("AMZN", [("09:00", 80), ("10:00", 70)]),
    ("TSLA", [("10:59", 1000), ("11:30", 999.99)]),
    ("ZZZ", [("11:30", 10)]),
    ("MSFT", [("11:20", 50), ("11:40", 45)]),
    ("HALF", [("11:00", 200), ("11:30", 199.99)]),
    ("ZERO", [("10:00", 0), ("11:30", 5)]),
]


def staged(spark):
    data, i = [], 0
    for symbol, series in ROWS:
        for hhmm, price in series:
            i += 1
            t = hhmm if hhmm.count(":") == 2 else hhmm + ":00"
            data.append((i, symbol, price, 1, f"2024-01-01 {t}"))
    return stage(ticks(spark, data))


def test_top_movers_worked_case(spark):
    got = {(r.direction, r.rank): r for r in movers.top_movers(staged(spark), AS_OF).collect()}
    gainers = [got[("gainer", k)].symbol for k in range(1, 6)]
    assert gainers == ["FUT", "AAPL", "GOOGL", "AMZN", "TSLA"]
    assert [got[("loser", k)].symbol for k in (1, 2)] == ["MSFT", "HALF"]
    assert ("loser", 3) not in got and ("gainer", 6) not in got
    assert got[("gainer", 3)].baseline_price == D("200.00")
    assert got[("gainer", 5)].percent_change == D("0.00")
    assert got[("loser", 2)].percent_change == D("-0.01")
    assert got[("loser", 1)].baseline_price == D("50.00")


def test_price_changes_keep_zero_baseline(spark):
    got = {r.symbol: r for r in movers.price_changes(staged(spark), AS_OF).collect()}
    assert got["ZERO"].percent_change is None and got["ZERO"].direction is None
    assert got["ZZZ"].direction == "gainer"
    ranking = movers.mover_ranking(staged(spark), AS_OF).collect()
    by_dir = {}
    for r in ranking:
        by_dir.setdefault(r.direction, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_dir.values())
    assert "ZERO" not in {r.symbol for r in ranking}


def test_ties_at_one_instant_go_to_lowest_id(spark):
    rows = [(7, "X", 10, 1, "2024-01-01 10:00:00"), (3, "X", 20, 1, "2024-01-01 10:00:00"),
            (9, "X", 30, 1, "2024-01-01 12:00:00"), (5, "X", 40, 1, "2024-01-01 12:00:00")]
    s = stage(ticks(spark, rows))
    latest = movers.latest_prices(s).collect()[0]
    base = movers.baseline_prices(s, AS_OF).collect()[0]
    assert (latest.id, base.id) == (5, 3)


def test_daily_replay_with_a_far_off_date(spark):
    rows = [(1, "AAPL", 10, 1, "2024-01-01 10:00:00"), (2, "AAPL", 12, 1, "2024-01-02 10:00:00"),
            (3, "MSFT", 5, 1, "9000-01-01 10:00:00")]
    got = movers.top_movers_daily(stage(ticks(spark, rows))).collect()
    assert sorted((str(r.as_of_date), r.symbol) for r in got) == [
        ("2024-01-01", "AAPL"), ("2024-01-02", "AAPL"), ("9000-01-01", "AAPL"), ("9000-01-01", "MSFT")]

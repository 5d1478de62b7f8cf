"""Bar history, daily bars and correlations on a few bars with answers worked out by hand."""

import math

import numpy as np
import pytest

from helpers import at
from ticklake import schemas
from ticklake.operators import bars

NAN = float("nan")


def history(spark, rows, fetch=1, fetched="2024-01-02 12:00:00"):
    """Bars from (symbol, time, open, high, low, close, volume)."""
    return spark.createDataFrame([(fetch, at(fetched), s, at(t), o, h, lo, c, c, v) for s, t, o, h, lo, c, v in rows], schemas.MINUTE_BARS)


def test_latest_report_wins_as_a_whole(spark):
    minute, other = "2024-01-01 10:00:00", "2024-01-01 10:01:00"
    first = history(spark, [("A", minute, 1.0, 2.0, 0.5, 1.5, 10.0), ("A", other, 1.0, 1.0, 1.0, 1.0, 1.0)], 1, "2024-01-01 10:02:00")
    later = history(spark, [("A", minute, 3.0, NAN, None, 3.5, 0.0), ("A", other, None, NAN, None, None, NAN)], 2, "2024-01-01 10:03:00")
    wide = history(spark, [("A", minute, 9.0, 9.0, 9.0, 9.0, 9.0), ("a", minute, 7.0, 7.0, 7.0, 7.0, 7.0)], 2, "2024-01-01 10:03:00")
    got = {(r.symbol, r.bar_timestamp.minute): tuple(r)[2:9] for r in bars.consolidated_bars(first.union(first).union(later), wide).collect()}
    assert got == {("A", 0): (3.0, None, None, 3.5, 3.5, 0.0, 2), ("A", 1): (1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1), ("a", 0): (7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 2)}


def test_daily_bars_carry_the_last_close(spark):
    rows = [("A", "2024-01-01 23:58:00", None, 5.0, None, 4.0, 10.0), ("A", "2024-01-01 23:59:00", 3.0, 4.0, 2.0, None, None), ("A", "2024-01-02 00:00:00", 6.0, 7.0, 5.0, None, 2.0),
            ("A", "2024-01-05 10:00:00", 8.0, 8.0, 8.0, 8.0, None), ("A", "2024-01-06 10:00:00", None, None, None, None, 5.0), ("B", "2024-01-05 10:00:00", 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = {(r.symbol, r.day.day): tuple(r)[2:] for r in bars.daily_bars(bars.consolidated_bars(history(spark, rows))).collect()}
    assert got == {("A", 1): (3.0, 5.0, 2.0, 4.0, 10.0, 2, None), ("A", 2): (6.0, 7.0, 5.0, None, 2.0, 1, 4.0), ("A", 5): (8.0, 8.0, 8.0, 8.0, None, 1, 4.0),
                   ("A", 6): (None, None, None, None, 5.0, 1, 8.0), ("B", 5): (1.0, 1.0, 1.0, 1.0, 1.0, 1, None)}


def test_correlations_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(1)
    closes = {"A": 1e9 * np.exp(rng.normal(0, 1e-4, 40).cumsum()), "B": np.exp(rng.normal(0, 1e-3, 40).cumsum()), "C": 2.0 ** np.arange(40), "D": np.ones(40), "X": np.arange(1.0, 41)}
    closes["B"][7], closes["B"][20], closes["A"][30] = 0, math.inf, math.nan
    rows = [(s, f"2024-01-01 10:{m:02}:00", 1.0, 1.0, 1.0, float(c), 1.0) for s, series in closes.items() for m, c in enumerate(series) if s != "D" or m < 3]
    got = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in bars.correlations(history(spark, rows), ["D", "A", "B", "C", "NONE"]).collect()}

    def change(s):
        c = closes[s]
        return {m: c[m] / c[m - 1] - 1 for m in range(1, 40 if s != "D" else 3) if 0 < c[m] < math.inf and 0 < c[m - 1] < math.inf}

    a, b = change("A"), change("B")
    both = sorted(set(a) & set(b))
    assert got[("A", "B")] == (len(both), pytest.approx(np.corrcoef([a[m] for m in both], [b[m] for m in both])[0, 1], abs=1e-9))
    assert {pair: found for pair, found in got.items() if pair != ("A", "B")} == {
        ("A", "C"): (37, None), ("B", "C"): (35, None), ("A", "D"): (2, None), ("B", "D"): (2, None), ("C", "D"): (2, None)}

"""Holes filled from bars, corrections put in, prices audited and a watchlist's index, on made-up ticks with answers worked out by hand."""

import tempfile

import pytest

from helpers import at, ticks
from test_bars import history
from ticklake import jobs
from ticklake.operators import bars
from ticklake.operators.staging import stage

NAN = float("nan")


def message(offset, symbol, price, time, volume=5, partition=0):
    value = f'{{"symbol": "{symbol}", "price": {price}, "volume": {volume}, "timestamp": "{time}"}}'
    return ("stock_ticks", partition, offset, at("2024-02-01 12:00:00"), symbol, value)


def content(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_a_minute_is_covered_by_its_first_or_last_tick(spark):
    day = "2024-02-01 10:0"
    stored = ticks(spark, [(i, "A", 1, 1, f"{day}{time}") for i, time in enumerate(["0:10", "0:29.999999", "1:30", "1:40", "4:00", "4:30", "8:29.999999", "8:50"])])
    found = bars.consolidated_bars(history(spark, [("A", f"{day}{time}", 1.0, 1.0, 1.0, 1.0, 9.0) for time in ("0:30", "4:30", "7:30")]))
    missed = bars.missed_ticks(found, stored, ["A"])
    assert content(missed, "event_timestamp") == content(spark.createDataFrame([(at(f"{day}0:30"),)], "event_timestamp timestamp"))
    plan = missed._jdf.queryExecution().optimizedPlan().toString()
    # The plan reads from the result down: ticks are reduced to two per minute before they meet the bars.
    assert "Aggregate" in plan[plan.index("Generate inline"):]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_table_differs_by_the_discarded_corrections(spark, data_root, scale):
    base, key = f"{data_root}/{scale}", ["symbol", "event_timestamp"]
    values = [*key, "id", "price", "volume", "event_month"]
    loaded, corrected = set(content(jobs.ingest_ticks(spark, base), *values)), set(content(jobs.apply_corrections(spark, base), *values))
    assert {r[:3] for r in loaded} == {r[:3] for r in corrected}
    wanted = jobs.discarded_corrections(spark, base).where("last_price is distinct from kept_price or last_volume is distinct from kept_volume")
    assert sorted((r[0], r[1], r[3], r[4]) for r in corrected - loaded) == sorted(content(wanted, *key, "last_price", "last_volume"))


def test_audit_of_prices(spark):
    found = bars.consolidated_bars(history(spark, [("A", "2024-01-01 10:00:00", 1.0, 12.0, 10.0, 1.0, 1.0), ("A", "2024-01-01 10:01:00", 1.0, 9.0, 10.0, 1.0, 1.0),
                                                   ("A", "2024-01-01 10:02:00", 1.0, NAN, 10.0, 1.0, 1.0), ("A", "2024-01-01 10:03:00", 1.0, 5.0, 0.004, 1.0, 1.0)]))
    raw = ticks(spark, [(i, s, p, 1, f"2024-01-01 10:0{t}") for i, (s, p, t) in enumerate(
        [("A", 10, "0:00"), (" a", 12, "0:59.999999"), ("A", 5, "0:10"), ("A", 15, "0:10"), ("A", 1, "1:00"), ("A", 1, "2:00"), ("A", 1, "3:00"), ("A", 1, "4:00"), ("B", 1, "0:00")])])
    got = {r.symbol: tuple(r)[2:] for r in bars.audited_ticks(stage(raw), found).collect()}
    assert got == {"A": (8, 4, 2, 12.5, 50.0), "B": (1, 0, 0, None, None)}


def test_index_starts_when_every_symbol_has_a_price(spark):
    raw = ticks(spark, [(1, "A", 4, 1, "2024-01-01 10:00:00"), (2, "A", 10, 1, "2024-01-01 23:59:00"), (3, "B", 100, 1, "2024-01-03 10:00:10"), (4, "B", 200, 1, "2024-01-03 10:00:50"),
                        (6, " B", 150, 1, "2024-01-03 10:00:50"), (7, "A", 0, 1, "2024-01-03 10:01:00"), (8, "X", 1, 1, "2024-01-03 10:02:00"), (9, "A", 15, 1, "2024-01-05 00:00:00"),
                        (10, "B", 100, 1, "2024-01-05 00:00:59"), (11, "B", 300, 1, "2024-01-05 00:01:00")])
    line = bars.watchlist_index(stage(raw), ["B", "A", "NEVER"]).orderBy("minute")
    assert [(str(r.minute), r.index_value, r.updated) for r in line.collect()] == [
        ("2024-01-03 10:00:00", 100.0, 1), ("2024-01-05 00:00:00", 100.0, 2), ("2024-01-05 00:01:00", 150.0, 1)]
    assert bars.watchlist_index(stage(raw), ["NEVER"]).count() == bars.watchlist_index(stage(raw), []).count() == 0

"""Storage upkeep, candles kept while loading, and marts updated by what a load changes, on ticks made up for the tests."""

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import at, ticks
from ticklake import schemas
from ticklake.operators import ingest
from ticklake.operators.staging import stage
from ticklake.plans import refresh
from ticklake.sources import files
from ticklake.sources.monthly import MonthlyStore

UTC_DAY = "2024-01-31"


def record(offset, symbol, price, time, volume=5, partition=0):
    value = f'{{"symbol": "{symbol}", "price": {price}, "volume": {volume}, "timestamp": "{time}"}}'
    return ("stock_ticks", partition, offset, at("2024-02-01 12:00:00"), symbol, value)


@pytest.fixture(scope="module")
def batches(spark):
    """Five batches over two months with repeated keys, late ticks, re-delivered and broken records."""
    rng, out = random.Random(1), []
    for b in range(5):
        rows = [record(b * 40 + i, rng.choice("ABC"), rng.randrange(100, 999) / 100, f"{rng.choice(['2024-01-31T23:5', '2024-02-01T00:0'])}{rng.randrange(10)}:{rng.randrange(60):02}Z")
                for i in range(40)]
        rows[3] = ("stock_ticks", 0, b * 40 + 3, at("2024-02-01 12:00:00"), "A", "broken")
        out.append(spark.createDataFrame(rows + (rows[:5] if b else []), schemas.TICK_MESSAGES))
    return out


@pytest.fixture(scope="module")
def stored(spark):
    return ticks(spark, [(-1, "A", 1, 1, f"{UTC_DAY} 23:55:00"), (-2, " A", 2, 1, f"{UTC_DAY} 23:55:00"), (-3, "D", 3, 1, "2023-12-01 10:00:00")]).persist()


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or ["id", "symbol", "price", "volume", "event_timestamp", "event_month"]).collect()), key=str)


def expected(batches, stored):
    everything = batches[0]
    for batch in batches[1:]:
        everything = everything.unionAll(batch)
    classified = ingest.classify(everything)
    winners = ingest.resolve(classified, stored)
    table = stored.unionByName(ingest.new_tick_rows(winners, F.current_timestamp()))
    return table, ingest.ingest_status(classified, winners)


def test_updated_marts_equal_rebuilt_ones(spark, monkeypatch):
    rng = random.Random(2)
    series = [(i, rng.choice(["A", "A", "B", " A"]), rng.randrange(100, 140) / 10, rng.randrange(0, 9), f"2024-{'01-31' if s < 7200 else '02-01'} {(22 + s // 3600) % 24:02}:{s // 60 % 60:02}:{s % 60:02}")
              for i, s in enumerate(rng.randrange(21600) for _ in range(260))]
    root, before, grown = tempfile.mkdtemp(prefix="ticklake-marts-"), ticks(spark, series[:250]), ticks(spark, series)
    refresh.refresh_marts(spark, before, root, "2024-02-01T04:00:00Z")
    old = {r.id: r for r in refresh.read_mart(spark, root, "volume_spikes").collect()}
    write = files.write_text
    monkeypatch.setattr(files, "write_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        refresh.update_marts(spark, grown, root)
    monkeypatch.setattr(files, "write_text", write)
    assert {r.id: r for r in refresh.read_mart(spark, root, "volume_spikes").collect()} == old
    changes = refresh.update_marts(spark, grown, root, ["2024_01", "2024_02"]).collect()
    assert {r.id for r in changes if r.change == "new"} == set(range(250, 260)) and any(r.change == "changed" for r in changes)
    both = refresh.rolling_marts(stage(grown))
    for name, (_, columns, _) in list(refresh.MARTS.items())[:2]:
        want = both.selectExpr(*columns)
        assert rows(refresh.read_mart(spark, root, name), *want.columns) == rows(want, *want.columns)
    assert refresh.update_marts(spark, grown, root).collect() == []


def test_update_of_a_month_reaches_an_hour_into_the_next(spark):
    stored = [(1, "A", 10, 4, "2023-12-31 23:30:00"), (2, "A", 20, 4, "2024-01-01 00:10:00"), (3, "A", 30, 4, "2024-02-01 00:20:00"), (4, "A", 40, 4, "2024-02-01 00:59:59"),
              (5, "A", 50, 4, "2024-02-01 01:00:00"), (6, "B", 60, 4, "2024-03-01 00:00:00")]
    root, grown = tempfile.mkdtemp(prefix="ticklake-marts-"), ticks(spark, [*stored, (7, "A", 70, 400, "2024-01-31 23:59:59")])
    refresh.refresh_marts(spark, ticks(spark, stored), root, "2024-03-01T04:00:00Z")
    before = MonthlyStore(spark, root).folders("rolling")
    changes = refresh.update_marts(spark, grown, root, ["2024_01"])
    after = MonthlyStore(spark, root).folders("rolling")
    assert {month for month in before if before[month] != after[month]} == {"2024_01", "2024_02"}
    assert sorted((r.id, r.change) for r in changes.collect()) == [(3, "changed"), (4, "changed"), (7, "new")]
    want = refresh.rolling_marts(stage(grown)).selectExpr(*refresh.MARTS["volume_spikes"][1])
    assert rows(refresh.read_mart(spark, root, "volume_spikes"), *want.columns) == rows(want, *want.columns)


def test_loads_that_count_no_records_do_not_shuffle_them(spark, batches):
    plan = ingest.classified_ticks(batches[1], distinct=False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan

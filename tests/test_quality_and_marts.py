"""Quality checks (worked case) and atomic mart publishing."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from ticklake import schemas
from ticklake.operators import quality
from ticklake.operators.staging import stage
from ticklake.plans import refresh
from ticklake.sources import files

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)


def staged(spark):
    rows = [(1, "AAPL", D("10.00"), 1, T, T, "2024_01"), (1, "NFLX", D("0.00"), 1, T, T, "2024_01"),
            (2, "NFLX", None, 0, T, T, "2024_01"), (3, None, D("10.00"), None, None, T, "2024_01")]
    return stage(spark.createDataFrame(rows, schemas.RAW_TICKS))


def test_quality_worked_case(spark):
    report = {r.check: (r.failures, r.status) for r in quality.quality_report(staged(spark), ["AAPL"]).collect()}
    assert report == {
        "unique_id": (1, "fail"), "not_null_symbol": (1, "fail"), "accepted_values_symbol": (1, "fail"),
        "not_null_price": (1, "fail"), "positive_price": (2, "fail"), "positive_volume": (2, "fail"),
        "not_null_event_timestamp": (1, "fail"),
    }
    assert [(r.id, r.n) for r in quality.check_unique(staged(spark)).collect()] == [(1, 2)]
    assert [(r.symbol, r.ticks) for r in quality.check_accepted(staged(spark), ["AAPL"]).collect()] == [("NFLX", 2)]
    positive = sorted((r.id, r.column_name) for r in quality.check_positive(staged(spark)).collect())
    assert positive == [(1, "price"), (2, "price"), (2, "volume"), (3, "volume")]


def test_full_run_replaces_marts_then_fails(spark):
    root = tempfile.mkdtemp(prefix="ticklake-marts-")
    raw = spark.createDataFrame([(1, "AAPL", D("10.00"), 5, T, T, "2024_01"),
                                 (2, "NOPE", D("11.00"), 5, T, T, "2024_01")], schemas.RAW_TICKS)
    with pytest.raises(refresh.QualityCheckFailed) as failed:
        refresh.full_refresh_run(spark, raw, ["AAPL"], root, "2024-01-01T12:00:00Z")
    assert ("accepted_values_symbol", "fail", 1) in failed.value.report
    assert refresh.read_mart(spark, root, "moving_average").count() == 2
    first = files.read_text(spark, f"{root}/{files.POINTER}")
    report = refresh.refresh_marts(spark, raw.limit(1), root, "2024-01-01T12:00:00Z").collect()
    assert {r.mart: r.rows for r in report}["moving_average"] == 1
    assert files.read_text(spark, f"{root}/{files.POINTER}") != first
    assert refresh.read_mart(spark, root, "moving_average").count() == 1


def test_failed_refresh_keeps_previous_marts(spark):
    root = tempfile.mkdtemp(prefix="ticklake-marts-")
    raw = spark.createDataFrame([(1, "AAPL", D("10.00"), 5, T, T, "2024_01")], schemas.RAW_TICKS)
    refresh.refresh_marts(spark, raw, root, "2024-01-01T12:00:00Z")
    before = files.read_text(spark, f"{root}/{files.POINTER}")
    bad = raw.withColumn("price", raw.price / 0)
    with pytest.raises(Exception):
        refresh.refresh_marts(spark, bad, root, "2024-01-01T12:00:00Z")
    assert files.read_text(spark, f"{root}/{files.POINTER}") == before
    assert refresh.read_mart(spark, root, "moving_average").count() == 1


def test_mart_freshness(spark):
    root = tempfile.mkdtemp(prefix="ticklake-marts-")
    raw = spark.createDataFrame([(1, "AAPL", D("10.00"), 5, T, T, "2024_01"),
                                 (2, "AAPL", D("11.00"), 5, T + dt.timedelta(minutes=1), T, "2024_01")],
                                schemas.RAW_TICKS)
    refresh.refresh_marts(spark, raw, root, "2024-01-01T12:00:00Z")
    got = {r.mart: r for r in refresh.mart_freshness(spark, root).collect()}
    assert {m: got[m].rows for m in got} == {"moving_average": 2, "volume_spikes": 2, "top_gainers_losers": 1}
    newest = (T + dt.timedelta(minutes=1)).replace(tzinfo=None)
    assert got["moving_average"].newest_event_at == newest
    lag = (got["moving_average"].refreshed_at - newest).total_seconds()
    assert abs(got["moving_average"].lag_seconds - lag) < 1e-6 and lag > 0

"""Chart- and dashboard-ready queries over the staging view and the marts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timeutil import as_instant, lit_instant, months_between_labels, now_utc, utc_date
from ticklake.operators.staging import stage


def _range(start, end) -> tuple[_dt.datetime, _dt.datetime]:
    end = as_instant(end) if end is not None else now_utc()
    start = as_instant(start) if start is not None else end - _dt.timedelta(hours=1)
    return start, end


def in_range(df: DataFrame, start=None, end=None, time: str = "event_timestamp") -> DataFrame:
    """Rows with ``start <= time <= end``, both inclusive (default: the hour ending now)."""
    s, e = _range(start, end)
    return df.where(F.col(time).between(lit_instant(s), lit_instant(e)))


def ticks_in_range(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Staged ticks within a time range, reading only the month partitions it touches.

    The ``event_month`` predicate is derived from the range because Spark does
    not infer partition values from the timestamp.
    """
    s, e = _range(start, end)
    if s > e:
        return stage(raw.limit(0))
    pruned = raw.where(F.col("event_month").isin(months_between_labels(s, e)))
    return in_range(stage(pruned), s, e)


def price_series(raw: DataFrame, start=None, end=None) -> DataFrame:
    """``(time, metric = symbol, value = price)`` for every staged tick in range, ordered by time, metric
    (then value, so repeated keys come out in a fixed order)."""
    return ticks_in_range(raw, start, end).select(
        F.col("event_timestamp").alias("time"), F.col("symbol").alias("metric"),
        F.col("price").cast("double").alias("value"),
    ).orderBy("time", "metric", "value")


SERIES_LABELS = (
    ("Actual Price", "actual_price"),
    ("Moving Average 5m", "moving_average_5m"),
    ("Moving Average 15m", "moving_average_15m"),
)


def average_series(moving_average_mart: DataFrame, symbol: str, start=None, end=None) -> DataFrame:
    """One symbol's actual price and its 5m and 15m moving averages as three labelled series."""
    rows = in_range(moving_average_mart.where(F.col("symbol") == symbol), start, end)
    long = rows.select(
        F.col("event_timestamp").alias("time"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("_series"), F.lit(label).alias("metric"),
                                    F.col(col).cast("double").alias("value"))
                           for i, (label, col) in enumerate(SERIES_LABELS)])),
    )
    return long.orderBy("time", "_series").drop("_series")


def movers_board(movers_mart: DataFrame) -> DataFrame:
    """The movers mart as the dashboard table: eight columns, gainers first, then by rank."""
    return movers_mart.select(
        "direction", "rank", "symbol", "latest_price", "baseline_price", "price_change", "percent_change",
        "latest_timestamp",
    ).orderBy("direction", "rank")


def spike_counts(spike_mart: DataFrame, start=None, end=None) -> DataFrame:
    """Spikes per symbol with mart rows in range (as a double, 0 when none), most first."""
    return (
        in_range(spike_mart, start, end)
        .groupBy("symbol")
        .agg(F.count_if(F.col("is_volume_spike")).cast("double").alias("spike_count"))
        .orderBy(F.col("spike_count").desc(), F.col("symbol"))
    )


def spike_counts_daily(spike_mart: DataFrame) -> DataFrame:
    """Ticks, spikes and the largest spike ratio per UTC day and symbol."""
    return spike_mart.groupBy(utc_date(F.col("event_timestamp")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("is_volume_spike")).alias("spikes"),
        F.max("spike_ratio").alias("max_spike_ratio"),
    )


def symbol_options(staged: DataFrame) -> DataFrame:
    """Distinct staged symbols for the symbol picker, as ``__text`` and ``__value``."""
    return staged.select("symbol").distinct().select(
        F.col("symbol").alias("__text"), F.col("symbol").alias("__value")).orderBy("__text")


def tick_count(raw: DataFrame) -> DataFrame:
    """Number of stored ticks, all months included."""
    return raw.agg(F.count(F.lit(1)).alias("ticks"))


def watchlist_coverage_daily(staged: DataFrame, symbols: list[str]) -> DataFrame:
    """Ticks per UTC day for every watched symbol, 0 on a tick day the symbol missed.

    The days are those holding any staged tick (one row per calendar day); each
    day is expanded to the bounded watchlist and left-joined with the per-day
    counts of the watched symbols.
    """
    day = utc_date(F.col("event_timestamp"))
    days = staged.select(day.alias("day")).distinct()
    expected = days.select("day", F.explode(F.array(*[F.lit(s) for s in symbols] or [F.lit(None)])).alias("symbol"))
    counts = (staged.where(F.col("symbol").isin(list(symbols)))
              .groupBy(day.alias("day"), "symbol").agg(F.count(F.lit(1)).alias("ticks")))
    return (expected.where(F.col("symbol").isNotNull()).join(counts, ["day", "symbol"], "left")
            .select("day", "symbol", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks")))

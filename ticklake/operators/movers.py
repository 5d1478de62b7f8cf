"""Latest and baseline prices, price changes and the top-movers ranking.

Everything per symbol is one aggregate with partial (map-side) combining, so
a hot symbol never gathers its ticks in one task: the latest tick, the last
tick at or before the target and the earliest tick are struct maxima and
minima.  Ties at one instant go to the lowest id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import cents, hundredths, round_half_away
from ticklake.functions.timeutil import as_instant, lit_instant, utc_date

DEFAULT_LOOKBACK = _dt.timedelta(hours=1)
DEFAULT_K = 5


def _pick(ts: Column, order_id: Column) -> Column:
    return F.struct(ts.alias("ts"), order_id.alias("oid"), F.col("id").alias("id"), F.col("price").alias("price"))


def _endpoints(staged: DataFrame, target: Column, group: list[str] | None = None) -> DataFrame:
    """Per symbol: latest tick, last tick at or before ``target`` and earliest tick."""
    ts = F.col("event_timestamp")
    keys = group or ["symbol"]
    return staged.groupBy(*keys).agg(
        F.max(_pick(ts, -F.col("id"))).alias("latest"),
        F.max(F.when(ts <= target, _pick(ts, -F.col("id")))).alias("before"),
        F.min(_pick(ts, F.col("id"))).alias("earliest"),
    )


def latest_prices(staged: DataFrame) -> DataFrame:
    """The latest tick of every staged symbol (lowest id among ties)."""
    latest = staged.groupBy("symbol").agg(F.max(_pick(F.col("event_timestamp"), -F.col("id"))).alias("p"))
    return latest.select("symbol", F.col("p.id").alias("id"), F.col("p.ts").alias("latest_timestamp"),
                         F.col("p.price").alias("latest_price"))


def baseline_prices(staged: DataFrame, as_of=None, lookback: _dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """As-of lookup: each symbol's last tick at or before ``as_of - lookback``, else its first tick.

    A tick at or before the target always beats ticks after it.
    """
    target = lit_instant(as_instant(as_of or _dt.datetime.now(_dt.timezone.utc)) - lookback)
    ends = _endpoints(staged, target)
    base = F.coalesce(F.col("before"), F.col("earliest"))
    return ends.select("symbol", base.id.alias("id"), base.ts.alias("baseline_timestamp"),
                       base.price.alias("baseline_price"))


def _changes(ends: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.col("latest")
    base = F.coalesce(F.col("before"), F.col("earliest"))
    change_cents = cents(latest.price) - cents(base.price)
    pct = hundredths(round_half_away(change_cents * 10000, cents(base.price)), 18)
    return ends.select(
        *keys,
        latest.ts.alias("latest_timestamp"),
        base.ts.alias("baseline_timestamp"),
        latest.price.alias("latest_price"),
        base.price.alias("baseline_price"),
        (latest.price - base.price).cast("decimal(11,2)").alias("price_change"),
        pct.alias("percent_change"),
    ).withColumn(
        "direction",
        F.when(F.col("percent_change") >= 0, F.lit("gainer")).when(F.col("percent_change") < 0, F.lit("loser")),
    )


def price_changes(staged: DataFrame, as_of=None, lookback: _dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Every symbol's change from its baseline to its latest price, with direction.

    percent_change is exact and rounded once (half away from zero); it is null
    for a zero baseline.  Direction uses the rounded percent.
    """
    target = lit_instant(as_instant(as_of or _dt.datetime.now(_dt.timezone.utc)) - lookback)
    return _changes(_endpoints(staged, target), ["symbol"])


def _ranked(changes: DataFrame, partition: list[str]) -> DataFrame:
    order = F.when(F.col("direction") == "gainer", -F.col("percent_change")).otherwise(F.col("percent_change"))
    w = Window.partitionBy(*partition, "direction").orderBy(order, F.col("symbol"))
    return changes.where(F.col("percent_change").isNotNull()).withColumn(
        "rank", F.row_number().over(w).cast("bigint"))


MOVER_COLUMNS = ["symbol", "latest_timestamp", "baseline_timestamp", "latest_price", "baseline_price",
                 "price_change", "percent_change", "direction", "rank"]


def mover_ranking(staged: DataFrame, as_of=None, lookback: _dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """All gainers (percent descending) and losers (ascending) ranked without gaps; ties by symbol."""
    return _ranked(price_changes(staged, as_of, lookback), []).select(*MOVER_COLUMNS)


def top_movers(staged: DataFrame, as_of=None, lookback: _dt.timedelta = DEFAULT_LOOKBACK,
               k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` gainers and top ``k`` losers against the baseline ``lookback`` before ``as_of``.

    The rank filter plans as a per-partition group limit before the final
    window, so only ``k`` rows per direction leave each task.
    """
    return mover_ranking(staged, as_of, lookback).where(F.col("rank") <= k)


def top_movers_daily(staged: DataFrame, lookback: _dt.timedelta = DEFAULT_LOOKBACK, k: int = DEFAULT_K) -> DataFrame:
    """Historical replay: the top movers as a refresh at each UTC midnight would have shown them.

    For each UTC date d holding ticks, as_of = d + 1 day 00:00 and only ticks
    at or before as_of count.  Ticks are reduced to per-(symbol, day) maxima
    first; a running maximum over each symbol's days then carries the latest
    tick and the last tick before the target forward, so no tick-level state
    is ever gathered per symbol.
    """
    ts = F.col("event_timestamp")
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    # A tick counts for as_of of day d when d 00:00 < ts <= d+1 00:00 (or earlier).
    asof_day = utc_date(ts - one_us)
    # ...and as baseline candidate of day d when ts <= d 23:00, i.e. from the day of ts + lookback - 1us.
    base_day = utc_date(ts + F.lit(lookback) - one_us)
    pick = _pick(ts, -F.col("id"))
    latest_by_day = staged.groupBy("symbol", asof_day.alias("d")).agg(F.max(pick).alias("latest_day"))
    before_by_day = staged.groupBy("symbol", base_day.alias("d")).agg(F.max(pick).alias("before_day"))
    first = staged.groupBy("symbol").agg(F.min(_pick(ts, F.col("id"))).alias("earliest"),
                                         F.min(asof_day).alias("first_day"))
    # The dates that hold ticks: at most one per calendar day.
    dates = sorted(row.d for row in staged.select(utc_date(ts).alias("d")).distinct().collect())
    if not dates:
        return _ranked(_changes(first.select("symbol", F.lit(None).cast("date").alias("d"), "earliest",
                                             F.col("earliest").alias("latest"), F.col("earliest").alias("before")),
                                ["d", "symbol"]), ["d"]).select(F.col("d").alias("as_of_date"), *MOVER_COLUMNS)
    # One row per symbol and tick date from the symbol's first day on. Summaries join them as rows of their
    # own, since they can sit on days without ticks (a late tick is a baseline candidate from the next day on).
    shown = first.select("symbol", "earliest", F.explode(
        F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= F.col("first_day"))).alias("d"))
    cells = (shown.unionByName(latest_by_day, allowMissingColumns=True).unionByName(before_by_day, allowMissingColumns=True))
    running = Window.partitionBy("symbol").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = cells.select(
        "symbol", "d", "earliest",
        F.max("latest_day").over(running).alias("latest"),
        F.max("before_day").over(running).alias("before"),
    ).where(F.col("earliest").isNotNull())
    changes = _changes(carried, ["d", "symbol"])
    ranked = _ranked(changes, ["d"]).where(F.col("rank") <= k)
    return ranked.select(F.col("d").alias("as_of_date"), *MOVER_COLUMNS)

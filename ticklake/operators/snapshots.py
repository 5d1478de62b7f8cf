"""Quote snapshots from landed minute bars.

A fetch returns, per symbol, the trailing one-minute bars up to the fetch
minute.  Each (fetch, watched symbol) reduces to one quote: the close of the
latest non-empty bar (no fallback to older bars) and the volume of the latest
bar with a positive volume, stamped with the fetch time, so the two values
can come from different bars.  NaN is treated as missing everywhere (in
Spark ``NaN > 0`` is true, so it is excluded explicitly).

All reductions are struct maxima per ``(fetch_id, symbol)``, which combine
map-side; bars landed twice are removed by one ``dropDuplicates`` first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import round_double_2, truncate_to_long
from ticklake.functions.timeutil import as_instant, lit_instant, utc_iso
from ticklake.schemas import BAR_COLUMNS, BAR_VALUE_FIELDS

BAR_KEY = ["fetch_id", "symbol", "bar_timestamp"]


def present(x: Column) -> Column:
    """A bar value that is neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def _value_or_null(x: Column) -> Column:
    return F.when(present(x), x)


def is_empty_bar() -> Column:
    """All six bar values are null or NaN."""
    cond = F.lit(True)
    for f in BAR_VALUE_FIELDS:
        cond = cond & ~present(F.col(f))
    return cond


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Bars landed twice count once: one row per (fetch_id, symbol, bar_timestamp)."""
    return bars.dropDuplicates(BAR_KEY)


def bars_for_day(bars: DataFrame, day) -> DataFrame:
    """One UTC day of bars, [day 00:00, next day 00:00), each bar once; values as stored."""
    start = as_instant(day)
    start = start.replace(hour=0, minute=0, second=0, microsecond=0)
    end = start + _dt.timedelta(days=1)
    ts = F.col("bar_timestamp")
    day_bars = bars.where((ts >= lit_instant(start)) & (ts < lit_instant(end)))
    return distinct_bars(day_bars).select(*BAR_COLUMNS)


def wide_bars_to_long(frames: DataFrame, tickers: list[str] | None = None, symbol: str | None = None) -> DataFrame:
    """One row per frame row and non-null ticker struct: the long bar of that symbol.

    Ticker columns default to every struct column of the frame.  A flat
    single-ticker frame (plain ``open`` ... ``volume`` columns, no ticker
    structs) is accepted too, with its ticker given as ``symbol``.
    """
    if tickers is None:
        tickers = [f.name for f in frames.schema.fields if f.dataType.typeName() == "struct"]
    if not tickers:
        if symbol is None:
            raise ValueError("a flat bar frame needs its symbol")
        return frames.select("fetch_id", "fetched_at", F.lit(symbol).alias("symbol"), "bar_timestamp",
                             *BAR_VALUE_FIELDS).select(*BAR_COLUMNS)
    entries = F.array(*[
        F.when(F.col(t).isNotNull(), F.struct(
            F.lit(t).alias("symbol"), *[F.col(f"{t}.{f}").alias(f) for f in BAR_VALUE_FIELDS]))
        for t in tickers
    ])
    long = frames.select("fetch_id", "fetched_at", "bar_timestamp",
                         F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return long.select(*BAR_COLUMNS)


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Every bar except those whose six values are all null or NaN (copies stay)."""
    return bars.where(~is_empty_bar())


def watched_bars(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Bars whose symbol is on the list (an ``isin`` filter that reaches the scan)."""
    return bars.where(F.col("symbol").isin(list(symbols)))


def _reduce(bars: DataFrame) -> DataFrame:
    """Per (fetch_id, symbol): fetch time, latest non-empty bar and latest positive-volume bar; repeated bars change no maximum."""
    non_empty = ~is_empty_bar()
    positive = present(F.col("volume")) & (F.col("volume") > 0)
    return bars.groupBy("fetch_id", "symbol").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max(F.when(non_empty, F.struct("bar_timestamp", "close"))).alias("latest"),
        F.max(F.when(positive, F.struct("bar_timestamp", "volume"))).alias("positive"),
    )


def latest_close(bars: DataFrame) -> DataFrame:
    """Close of the latest non-empty bar per fetch and symbol, null when that close is missing."""
    reduced = _reduce(bars).where(F.col("latest").isNotNull())
    return reduced.select("fetch_id", "symbol", F.col("latest.bar_timestamp").alias("bar_timestamp"),
                          _value_or_null(F.col("latest.close")).alias("close"))


def last_positive_volume(bars: DataFrame) -> DataFrame:
    """The latest bar with a volume above 0 per fetch and symbol present; nulls when none."""
    return _reduce(bars).select("fetch_id", "symbol", F.col("positive.bar_timestamp").alias("bar_timestamp"),
                                F.col("positive.volume").alias("volume"))


def _candidates(bars: DataFrame, symbols: list[str]) -> DataFrame:
    reduced = _reduce(watched_bars(bars, symbols))
    close = _value_or_null(F.col("latest.close"))
    price = round_double_2(close).try_cast("decimal(10,2)")
    volume = truncate_to_long(F.col("positive.volume"))
    reason = (F.when(F.col("latest").isNull(), F.lit("no_bars"))
              .when(price.isNull(), F.lit("no_price"))
              .when(volume.isNull(), F.lit("no_positive_volume")))
    return reduced.select(
        "fetch_id", "symbol", price.alias("price"), volume.alias("volume"),
        F.col("fetched_at").alias("sampled_at"), reason.alias("reason"))


def quote_snapshots(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """One quote per fetch and watched symbol with bars: rounded latest close and latest positive volume."""
    return _candidates(bars, symbols).where(F.col("reason").isNull()).drop("reason")


def skipped_snapshots(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Watched (fetch, symbol) pairs with bars but no quote, with the first reason that applies.

    A price or volume too large for its column counts as missing.
    """
    return _candidates(bars, symbols).where(F.col("reason").isNotNull()).select("fetch_id", "symbol", "reason")


def missing_watched_symbols(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Listed symbols a fetch returned no bars for (empty bars count as returned)."""
    fetches = bars.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    if not symbols:
        return fetches.select("fetch_id", "fetched_at", F.lit(None).cast("string").alias("symbol")).limit(0)
    expected = fetches.select("fetch_id", "fetched_at",
                              F.explode(F.array(*[F.lit(s) for s in symbols])).alias("symbol"))
    returned = watched_bars(bars, symbols).select("fetch_id", "symbol").distinct()
    return expected.join(returned, ["fetch_id", "symbol"], "left_anti").select("fetch_id", "fetched_at", "symbol")


def quote_messages(snapshots: DataFrame) -> DataFrame:
    """Snapshots as tick-topic messages: key = symbol, value = JSON with four fields.

    The timestamp is the sample time in UTC with microseconds (the fraction
    left out when zero), so decoding a message gives back the snapshot.
    """
    value = F.to_json(F.struct(
        F.col("symbol"), F.col("price").cast("double").alias("price"), F.col("volume"),
        utc_iso(F.col("sampled_at")).alias("timestamp")))
    return snapshots.select("fetch_id", F.col("symbol").alias("key"), value.alias("value"))

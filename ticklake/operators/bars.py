"""One minute-bar history from overlapping fetches, and what is derived from it.

Fetches overlap, so a symbol's minute is reported many times. All reductions
here are aggregates per symbol and minute or per symbol and day, which combine
before the shuffle and spread a busy symbol over its minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import price_cents, round_double_2, truncate_to_long
from ticklake.functions.symbols import staged_symbol
from ticklake.functions.timeutil import minute_start, utc_date, utc_month
from ticklake.operators.ingest import MAX_SYMBOL_LENGTH
from ticklake.operators.snapshots import drop_empty_bars, present
from ticklake.schemas import BAR_VALUE_FIELDS

HISTORY_COLUMNS = ["symbol", "bar_timestamp", *BAR_VALUE_FIELDS, "fetch_id", "fetched_at"]


def consolidated_bars(*sources: DataFrame) -> DataFrame:
    """Each symbol's minute once, as last reported: one row per symbol and ``bar_timestamp``.

    ``sources`` are long minute bars. The latest fetch that holds a value for
    the minute wins as a whole: its missing values stay missing and are null.
    Ties go to the greatest ``fetch_id``, then to the source named first.
    """
    values = [F.when(present(F.col(c)), F.col(c)).alias(c) for c in BAR_VALUE_FIELDS]
    reports = [drop_empty_bars(bars).select("symbol", "bar_timestamp", F.struct("fetched_at", "fetch_id", F.lit(-i).alias("source"), *values).alias("bar"))
               for i, bars in enumerate(sources)]
    merged = reports[0]
    for other in reports[1:]:
        merged = merged.unionAll(other)
    return merged.groupBy("symbol", "bar_timestamp").agg(F.max("bar").alias("bar")).select("symbol", "bar_timestamp", "bar.*").select(*HISTORY_COLUMNS)


def daily_bars(history: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of bars per UTC day and symbol, with the last close before the day.

    Each value comes from the bars of the day that have it; it is null when
    none does. ``previous_close`` looks back over days without a close.
    """
    def at_end(pick, value: str) -> Column:
        return pick(F.when(F.col(value).isNotNull(), F.struct("bar_timestamp", value)))[value].alias(value)

    days = history.groupBy(utc_date(F.col("bar_timestamp")).alias("day"), "symbol").agg(
        at_end(F.min, "open"), F.max("high").alias("high"), F.min("low").alias("low"), at_end(F.max, "close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("previous_close", F.last("close", ignorenulls=True).over(earlier))


def minute_returns(history: DataFrame) -> DataFrame:
    """``symbol, minute, change``: close / close one minute earlier - 1, where both are finite and above 0.

    Each close also visits the next minute, so that no symbol's history must be sorted in one task.
    """
    usable = history.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    nothing = F.lit(None).cast("double")
    visits = F.array(*[F.struct(minute.alias("minute"), now.alias("now"), before.alias("before")) for minute, now, before in (
        (F.col("bar_timestamp"), F.col("close"), nothing), (F.col("bar_timestamp") + F.expr("INTERVAL 1 MINUTE"), nothing, F.col("close")))])
    return (usable.select("symbol", F.inline(visits)).groupBy("symbol", "minute").agg(F.max("now").alias("now"), F.max("before").alias("before"))
            .where("now is not null and before is not null").select("symbol", "minute", (F.col("now") / F.col("before") - 1).alias("change")))


def correlations(history: DataFrame, symbols: list[str]) -> DataFrame:
    """Pearson correlation of one-minute returns for each pair of listed symbols that share at least two minutes.

    Only minutes at which both have a return count. The correlation is null
    when the returns of either are all the same there. A minute holds at most
    one return per listed symbol; pairs are reduced to their moments before
    the shuffle.
    """
    changes = minute_returns(history.where(F.col("symbol").isin(list(symbols))))
    together = changes.groupBy("minute").agg(F.array_sort(F.collect_list(F.struct("symbol", "change"))).alias("all")).where(F.size("all") > 1)
    first = together.select("all", F.posexplode("all").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b"))
    x, y = F.col("a.change"), F.col("b.change")
    reduced = pairs.groupBy(F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b")).agg(
        F.count(F.lit(1)).alias("minutes"), (F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))).alias("correlation"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("moves"))
    inside = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation")))
    return reduced.where("minutes > 1").select("symbol_a", "symbol_b", "minutes", F.when(F.col("moves"), inside).alias("correlation"))


def audited_ticks(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Ticks outside the price range that the market reported for their minute, per UTC day and symbol.

    A tick is checked if its symbol has a bar of its minute whose low and high
    are usable prices. Its deviation is how far it lies outside them, in percent
    of the nearer one; 0 inside. Equal deviations are counted before the
    shuffle, and the exact median is read off their running count.
    """
    low, high = (price_cents(round_double_2(F.col(c)).try_cast("decimal(10,2)")) for c in ("low", "high"))
    ranges = history.select(F.col("symbol").alias("bar_symbol"), F.col("bar_timestamp"), low.alias("low"), high.alias("high")).where("low > 0 and low <= high")
    price = price_cents(F.col("price"))
    outside = F.when(price < F.col("low"), (F.col("low") - price) * 100.0 / F.col("low")).when(price > F.col("high"), (price - F.col("high")) * 100.0 / F.col("high"))
    deviation = F.when(F.col("low").isNotNull(), F.coalesce(outside, F.lit(0.0)))
    checked = staged.join(ranges, (F.col("symbol") == F.col("bar_symbol")) & (minute_start(F.col("event_timestamp")) == F.col("bar_timestamp")), "left")
    counted = checked.groupBy(utc_date(F.col("event_timestamp")).alias("day"), "symbol", deviation.alias("deviation")).agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("deviation").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy("day", "symbol")
    ranked = counted.select("*", known.alias("known"), F.sum(known).over(group).alias("total"), F.sum(known).over(group.orderBy("deviation")).alias("up_to"))
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("total") + more, F.col("deviation"))) for more in (0, 1)]
    return ranked.groupBy("day", "symbol").agg(
        F.sum("n").alias("ticks"), F.sum("known").alias("checked"), F.sum(F.when(F.col("deviation") > 0, F.col("n")).otherwise(0)).alias("outside"),
        ((middle[0] + middle[1]) / 2).alias("median_deviation"), F.max("deviation").alias("max_deviation"))


def missed_ticks(history: DataFrame, stored: DataFrame, symbols: list[str]) -> DataFrame:
    """A tick for every traded minute of a listed symbol in which none is stored: the bar's close and volume at its start.

    Any stored tick covers its minute, whatever its values and however its
    symbol is padded. A bar without a usable close, or with no volume, gives no tick.
    """
    listed = [symbol for symbol in symbols if len(symbol) <= MAX_SYMBOL_LENGTH]
    price, volume = round_double_2(F.col("close")).try_cast("decimal(10,2)"), truncate_to_long(F.col("volume"))
    found = history.where(F.col("symbol").isin(listed) & (F.col("volume") > 0)).select(
        "symbol", F.col("bar_timestamp").alias("event_timestamp"), price.alias("price"), volume.alias("volume"),
        utc_month(F.col("bar_timestamp")).alias("event_month")).where("price is not null and volume is not null")
    # A bar covers the minute after its own time, which need not be a full minute: its tick lies in one of two.
    # The last tick of the first and the first tick of the second tell, however many there are.
    at = F.col("event_timestamp")
    covered = stored.select(staged_symbol(F.col("symbol")).alias("covered_symbol"), minute_start(at).alias("minute"), at.alias("tick_at")).where(F.col("covered_symbol").isin(listed))
    ends = covered.groupBy("covered_symbol", "minute").agg(F.min("tick_at").alias("first"), F.max("tick_at").alias("last"))
    places = ((F.col("minute"), F.col("last")), (F.col("minute") - F.expr("INTERVAL 1 MINUTE"), F.col("first")))
    nearby = ends.select("covered_symbol", F.inline(F.array(*[F.struct(minute.alias("covered"), tick.alias("tick_at")) for minute, tick in places])))
    inside = (F.col("tick_at") >= at) & (F.col("tick_at") < at + F.expr("INTERVAL 1 MINUTE"))
    return found.join(nearby, (F.col("symbol") == F.col("covered_symbol")) & (minute_start(at) == F.col("covered")) & inside, "left_anti")


def watchlist_index(staged: DataFrame, symbols: list[str]) -> DataFrame:
    """How the prices of listed symbols moved on average, minute by minute, as one line that starts at 100.

    It starts in the first minute in which every listed symbol that ever traded
    has a price; each then counts with its latest price, however old. Ticks are
    reduced to one price per symbol and minute first. Prices are carried
    forward within a day, and each day opens with the last prices before it, so
    no task holds more than a symbol's days or the minutes of one day.
    """
    at = F.col("event_timestamp")
    closes = staged.where(F.col("symbol").isin(list(symbols)) & (F.col("price") > 0) & at.isNotNull()).groupBy("symbol", minute_start(at).alias("minute")).agg(
        F.max_by(price_cents(F.col("price")), F.struct(at, -F.col("id"))).alias("close"))
    minutes = closes.groupBy("minute").agg(F.map_from_entries(F.collect_list(F.struct("symbol", "close"))).alias("closes"))
    listed = F.explode(F.array(*map(F.lit, symbols)) if symbols else F.array().cast("array<string>"))
    grid = minutes.select("minute", utc_date(F.col("minute")).alias("day"), "closes", listed.alias("symbol")).select(
        "minute", "day", "symbol", F.try_element_at("closes", F.col("symbol")).alias("close"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = grid.groupBy("symbol", "day").agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("minute"))).alias("close")).select(
        "symbol", "day", F.last("close", ignorenulls=True).over(earlier).alias("opening"))
    so_far = Window.partitionBy("symbol", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = grid.withColumn("price", F.last("close", ignorenulls=True).over(so_far)).join(opening, ["symbol", "day"]).withColumn("price", F.coalesce("price", "opening"))
    lines = carried.groupBy("minute").agg(F.array_sort(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("symbol", "price")))).alias("prices"), F.count("close").alias("updated"))
    # symbols only ever join, so the base is the earliest minute with the most prices
    base = lines.agg(F.max_by(F.struct("minute", "prices"), F.struct(F.size("prices"), -F.unix_micros("minute"))).alias("base")).scalar()
    ratios = F.zip_with("prices", "base.prices", lambda now, then: now["price"] / then["price"])
    return lines.withColumn("base", base).where(F.col("minute") >= F.col("base.minute")).select(
        "minute", (F.aggregate(ratios, F.lit(0.0), lambda total, x: total + x) * 100 / F.size("prices")).alias("index_value"), "updated")

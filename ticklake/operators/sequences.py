"""Steps between neighbours in time, crossings of averages, gaps in the feed and prices some time after an event.

A window over all rows of a busy symbol, or of all symbols, runs in one task.
Here rows are compared within short stretches of time first; only the first
and last row of each stretch are then compared across stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import hundredths, price_cents, round_half_away
from ticklake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, micros

HORIZONS = {"5m": 5 * MICROS_PER_MINUTE, "15m": 15 * MICROS_PER_MINUTE, "1h": MICROS_PER_HOUR}


def _stretch(at: Column, width: int) -> Column:
    return at - F.pmod(at, F.lit(width))


def steps_where(rows: DataFrame, keys: list[str], time: str, value: str, test: Callable[[Column, Column], Column],
                width: int = MICROS_PER_HOUR) -> DataFrame:
    """Rows for which ``test(previous value, own value)`` holds, with ``previous``: the value of the row before in time.

    Rows are ordered per ``keys``, which have one row at a time at most; the
    first row of all has no previous one and is left out. ``width`` is the
    length of a stretch in microseconds; it changes the spread over tasks and
    not the result. At most two rows of a stretch take part in the second
    comparison of a key, so its size is bounded by the calendar.
    """
    inside = Window.partitionBy(*keys, "stretch_").orderBy(time)
    near = rows.withColumn("stretch_", _stretch(micros(F.col(time)), width)).withColumns({
        "before_": F.lag(F.struct(value)).over(inside), "last_": F.lead(F.lit(True)).over(inside).isNull()})
    edge = F.col("before_").isNull() | F.col("last_")
    near = near.where(edge | test(F.col(f"before_.{value}"), F.col(value)))
    across = Window.partitionBy(*keys, F.when(~edge, F.col("stretch_"))).orderBy(time)
    both = near.withColumn("before_", F.coalesce("before_", F.lag(F.struct(value)).over(across))).where("before_ is not null")
    return both.withColumn("previous", F.col(f"before_.{value}")).drop("stretch_", "before_", "last_").where(test(F.col("previous"), F.col(value)))


def average_crossovers(averages: DataFrame, width: int = MICROS_PER_HOUR) -> DataFrame:
    """Moments at which a symbol's 5-minute average crosses its 15-minute average, with the new direction.

    ``averages`` is the moving-average mart. Ticks at one instant are one
    point; points with equal averages are passed over, however many there are.
    """
    short, long = F.col("moving_average_5m"), F.col("moving_average_15m")
    points = averages.where(short != long).select("symbol", "event_timestamp", short, long).distinct().withColumn("above", short > long)
    crossed = steps_where(points, ["symbol"], "event_timestamp", "above", lambda before, now: before != now, width)
    return crossed.select("symbol", "event_timestamp", F.when(F.col("above"), "up").otherwise("down").alias("direction"),
                          "moving_average_5m", "moving_average_15m")


def feed_outages(ticks: DataFrame, bars: DataFrame, gap_seconds: float = 300, width: int = MICROS_PER_HOUR) -> DataFrame:
    """Stretches longer than ``gap_seconds`` without a tick of any symbol, and how many traded minutes each one missed.

    A minute was traded if any symbol has a bar with a volume above 0. Gaps
    don't overlap, so cutting them into hours to meet the minutes makes no more
    rows than the calendar has hours, and one for each gap.
    """
    instants = ticks.where("event_timestamp is not null").select("event_timestamp").distinct().withColumn("at", micros(F.col("event_timestamp")))
    longer = lambda before, now: now - before > F.lit(int(gap_seconds * MICROS_PER_SECOND))
    gaps = steps_where(instants, [], "event_timestamp", "at", longer, width).select(F.col("previous").alias("start"), F.col("at").alias("end"))
    volume, minute = F.col("volume"), micros(F.col("bar_timestamp"))
    traded = bars.where((volume > 0) & ~F.isnan(volume)).select(minute.alias("minute")).distinct().withColumn("hour", _stretch(F.col("minute"), MICROS_PER_HOUR))
    hours = F.sequence(_stretch(F.col("start"), MICROS_PER_HOUR), _stretch(F.col("end"), MICROS_PER_HOUR), F.lit(MICROS_PER_HOUR))
    inside = (F.col("minute") > F.col("start")) & (F.col("minute") < F.col("end"))
    missed = gaps.select("start", "end", F.explode(hours).alias("hour")).join(traded, "hour", "left").groupBy("start", "end").agg(F.count_if(inside).alias("missed_minutes"))
    return missed.select(F.timestamp_micros("start").alias("last_tick_at"), F.timestamp_micros("end").alias("next_tick_at"),
                         ((F.col("end") - F.col("start")) / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"), "missed_minutes")


def later_prices(events: DataFrame, ticks: DataFrame, horizons: Mapping[str, int], width: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Each event with ``later_{horizon}``: price of its symbol's latest tick after it and within each horizon, or null.

    ``events`` has ``id``, ``symbol`` and ``event_timestamp``; ticks at one
    instant count as the one with the lowest id. Every event asks for the last
    tick at the end of each horizon. Questions and ticks meet in short
    stretches of time, and each stretch opens with the last tick before it.
    """
    at = micros(F.col("event_timestamp"))
    tick = F.struct(at.alias("at"), (-F.col("id")).alias("order"), "price")
    asked = F.inline(F.array(*[F.struct((at + length).alias("at"), F.lit(name).alias("horizon")) for name, length in horizons.items()]))
    none = F.lit(None).cast("struct<id:bigint,at:bigint,horizon:string>")
    moves = ticks.where("event_timestamp is not null").select("symbol", at.alias("at"), tick.alias("tick"), none.alias("question")).unionAll(
        events.select("id", "symbol", at.alias("start"), asked).select("symbol", "at", F.lit(None), F.struct("id", "start", "horizon")))
    moves = moves.withColumn("stretch", _stretch(F.col("at"), width))
    earlier = Window.partitionBy("symbol").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    opening = moves.groupBy("symbol", "stretch").agg(F.max("tick").alias("tick")).select(
        "symbol", F.col("stretch").alias("at"), F.max("tick").over(earlier).alias("tick"), none.alias("question"), "stretch")
    so_far = Window.partitionBy("symbol", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = moves.unionAll(opening).select("question", F.max("tick").over(so_far).alias("tick")).where("question is not null")
    after = F.when(F.col("tick.at") > F.col("question.at"), F.col("tick.price"))
    answers = found.groupBy(F.col("question.id").alias("asked_by")).agg(
        *[F.max(F.when(F.col("question.horizon") == name, after)).alias(f"later_{name}") for name in horizons])
    return events.join(answers, F.col("id") == F.col("asked_by"), "left").drop("asked_by")


def price_reactions(events: DataFrame, ticks: DataFrame, width: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """How far the price moved within 5 minutes, 15 minutes and one hour after each event, in percent.

    Exact and rounded once, half away from zero; null without a later tick, or
    when the event's price is 0.
    """
    price = price_cents(F.col("price"))
    changes = [hundredths(round_half_away((price_cents(F.col(f"later_{name}")) - price).cast("decimal(20,0)") * 10000, price), 18).alias(f"change_{name}") for name in HORIZONS]
    return later_prices(events, ticks, HORIZONS, width).select("id", "symbol", "event_timestamp", "price", *changes)

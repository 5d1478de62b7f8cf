"""Trailing time frames per symbol: moving averages and volume spikes.

A frame is ``[t - length, t]``, closed at both ends and precise to the
microsecond; ticks at the same instant share a frame, and there is no
warm-up.

Scale: a plain ``partitionBy(symbol)`` window puts every tick of a symbol in
one task, and a single hot symbol can hold a large share of all ticks.  Frame
sums are therefore running sums over events: a tick adds its value at ``t``,
and one event per frame takes it away at ``t + length + 1us``.  Events are cut
into short time buckets; each bucket starts from the totals of all earlier
ones.  A symbol's busiest hour spreads over many tasks, and the cost per tick
does not grow with the number of ticks in a frame.

Over a whole tick table, symbols and days alone give enough tasks.  There a
bucket may be longer than the frames: it gets a copy of the ticks just before it,
and a frame's sum is the difference of two running sums.  That takes far fewer
rows than events do.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import hundredths, mean_price, price_cents, round_half_away, round_half_away_64
from ticklake.functions.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    lit_instant,
    micros,
    month_bounds,
    month_label,
)
from ticklake.operators.staging import stage

#: Length of a time bucket in microseconds.
BUCKET = 5 * MICROS_PER_MINUTE
#: Length of a bucket where symbols and days alone spread the work: long enough that few ticks are copied to the next one.
LONG_BUCKET = 8 * MICROS_PER_HOUR
#: The bucket stands first: numbers sort faster than texts.
_PLACE = ["_bucket", "_key"]


def with_frame_sums(ticks: DataFrame, frames: Mapping[str, int], values: Mapping[str, Column], *,
                    key: str = "symbol", time: str = "event_timestamp", width: int = BUCKET) -> DataFrame:
    """Add ``{frame}_n`` and ``{frame}_{value}`` (sum over the frame) for each frame and value.

    ``frames`` maps a label to a frame length in microseconds; ``values`` maps
    a name to the column summed (integral; in ANSI mode an overflow of 64 bits
    raises).  Every input row is returned once.  As in a plain window, null
    values are passed over, a frame without any value sums to null, and ticks
    without a time share one frame.  ``width``, the length of a time bucket,
    changes the spread over tasks and not the result; buckets shorter than the
    longest frame are cut further where needed, so that every frame spans whole ones.
    """
    lengths = [int(length) for length in frames.values()]
    if width >= max(lengths):
        return _sums_in_long_buckets(ticks, frames, values, key, time, width)
    width = math.gcd(width, *lengths)
    parts = {"n": F.lit(1).cast("bigint")}
    for name, value in values.items():
        parts |= {f"sum_{name}": F.coalesce(value.cast("bigint"), F.lit(0)), f"known_{name}": value.isNotNull().cast("bigint")}
    at = micros(F.col(time))
    prepared = ticks.select(F.call_function("div", at - F.pmod(at, F.lit(width)), F.lit(width)).alias("_bucket"), F.col(key).alias("_key"), at.alias("_at"),
                            F.struct(*[F.col(c) for c in ticks.columns]).alias("_tick"), *[part.alias(name) for name, part in parts.items()])

    def with_expiries(arrivals: DataFrame) -> DataFrame:
        """Each row with ``_frame`` -1, and once more for each frame, at the place where it leaves that frame."""
        return arrivals.select("*", F.posexplode(F.array(*[F.lit(length) for length in (0, *lengths)])).alias("_frame", "_later")).withColumns({
            "_frame": F.col("_frame") - 1, "_bucket": F.col("_bucket") + F.call_function("div", F.col("_later"), F.lit(width))})

    def total(frame: int, part: str) -> Column:
        return F.sum(F.when(F.col("_frame") == -1, F.col(part)).when(F.col("_frame") == frame, -F.col(part)))

    sums = [(i, label, part) for i, label in enumerate(frames) for part in parts]
    # A frame spans whole buckets, so all ticks of a bucket leave it in the same later one: totals need one row per bucket, not per tick.
    totals = with_expiries(prepared.where("_bucket is not null").groupBy(*_PLACE).agg(*[F.sum(part).alias(part) for part in parts]))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*_PLACE, "_frame", *[
        F.coalesce(total(i, part).over(earlier), F.lit(0)).alias(f"{label}_{part}") for i, label, part in sums]).where("_frame = -1")
    # A tick still counts at the very end of its frame.
    moves = with_expiries(prepared).where("_frame = -1 or _at is not null").select(
        *_PLACE, (F.col("_at") + F.col("_later") + F.when(F.col("_frame") == -1, 0).otherwise(1)).alias("_at"), "_frame",
        F.when(F.col("_frame") == -1, F.col("_tick")).alias("_row"), *parts)
    opening = carried.select(*_PLACE, F.inline(F.array(*[
        F.struct((F.col("_bucket") * width).alias("_at"), F.lit(i).alias("_frame"), F.lit(None).cast(moves.schema["_row"].dataType).alias("_row"),
                 *[(-F.col(f"{label}_{part}")).alias(part) for part in parts]) for i, label in enumerate(frames)])))
    so_far = Window.partitionBy(*_PLACE).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    framed = moves.unionByName(opening).select(
        "_row", *[total(i, part).over(so_far).alias(f"_{label}_{part}") for i, label, part in sums]).where("_row is not null")
    out = []
    for label in frames:
        out.append(F.col(f"_{label}_n").alias(f"{label}_n"))
        out += [F.when(F.col(f"_{label}_known_{name}") > 0, F.col(f"_{label}_sum_{name}")).alias(f"{label}_{name}") for name in values]
    return framed.select("_row.*", *out)


def _in_long_buckets(ticks: DataFrame, longest: int, key: str, time: str, width: int) -> DataFrame:
    """Ticks with their bucket, and once more (``_copy`` 1) in the next bucket if a frame there can reach them."""
    at = micros(F.col(time))
    bucket, left = F.call_function("div", at - F.pmod(at, F.lit(width)), F.lit(width)), F.lit(width) - F.pmod(at, F.lit(width))
    reached = F.when(left <= longest, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    return ticks.select("*", at.alias("_at"), F.col(key).alias("_key"), F.posexplode(reached).alias("_copy", "_bucket"))


def _sums_in_long_buckets(ticks: DataFrame, frames: Mapping[str, int], values: Mapping[str, Column], key: str, time: str, width: int) -> DataFrame:
    """``with_frame_sums`` where no frame is longer than a bucket: what came up to a tick less what came before its frame."""
    placed = _in_long_buckets(ticks, max(frames.values()), key, time, width)
    parts = {"n": F.count(F.lit(1))}
    for name, value in values.items():
        parts |= {f"sum_{name}": F.sum(value.cast("bigint")), f"known_{name}": F.count(value)}
    order = Window.partitionBy(*_PLACE).orderBy("_at")
    ends = {"": Window.currentRow} | {f"{label}_": -int(length) - 1 for label, length in frames.items()}
    summed = placed.select("*", *[part.over(order.rangeBetween(Window.unboundedPreceding, end)).alias(f"_{label}{name}")
                                  for label, end in ends.items() for name, part in parts.items()]).where("_copy = 0")

    def within(label: str, part: str) -> Column:
        # Ticks without a time share one frame, which nothing comes before.
        return F.col(f"_{part}") - F.when(F.col("_at").isNotNull(), F.coalesce(F.col(f"_{label}_{part}"), F.lit(0))).otherwise(0)

    out = []
    for label in frames:
        out.append(within(label, "n").alias(f"{label}_n"))
        out += [F.when(within(label, f"known_{name}") > 0, within(label, f"sum_{name}")).alias(f"{label}_{name}") for name in values]
    return summed.select(*ticks.columns, *out)


def moving_averages(staged: DataFrame, short: int = 5 * MICROS_PER_MINUTE, long: int = 15 * MICROS_PER_MINUTE,
                    *, width: int = BUCKET) -> DataFrame:
    """Each tick with its trailing short and long mean prices (default 5 and 15 minutes).

    Means are exact and rounded once to 2 places, half away from zero.
    """
    framed = with_frame_sums(staged, {"s": short, "l": long}, {"cents": price_cents(F.col("price"))}, width=width)
    return framed.select(
        "id", "symbol", "event_timestamp",
        F.col("price").alias("actual_price"),
        mean_price(F.col("s_cents"), F.col("s_n")).alias("moving_average_5m"),
        mean_price(F.col("l_cents"), F.col("l_n")).alias("moving_average_15m"),
        "volume",
    )


def volume_parts() -> dict[str, Column]:
    """A volume's upper and lower 32 bits: their 64-bit sums can't overflow, whatever the volumes."""
    volume = F.col("volume").cast("bigint")
    return {"high": F.shiftright(volume, 32), "low": volume.bitwiseAND(F.lit(0xFFFFFFFF))}


def joined_volume(high: Column, low: Column) -> Column:
    """Exact volume total of a frame from the sums of its ``volume_parts``."""
    return (high.cast("decimal(28,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(28,0)")).cast("decimal(38,0)")


def _volume_frames(staged: DataFrame, length: int, width: int) -> DataFrame:
    return with_frame_sums(staged, {"h": length}, volume_parts(), width=width)


def trailing_volume_window(staged: DataFrame, length: int = MICROS_PER_HOUR, *, width: int = BUCKET) -> DataFrame:
    """Each tick with the exact volume total and tick count of its trailing frame.

    The unrounded mean volume is ``frame_volume / frame_ticks``.
    """
    return _volume_frames(staged, length, width).select(
        "id", "symbol", "event_timestamp", F.col("h_n").cast("bigint").alias("frame_ticks"), joined_volume(F.col("h_high"), F.col("h_low")).alias("frame_volume"))


def spike_columns(frame: str, factor: int | float | str = 2) -> list[Column]:
    """Average volume, ratio and strict spike flag from the tick count and ``volume_parts`` of a frame.

    ratio = volume / mean = volume * n / total, null when the mean is 0.  The
    flag compares the unrounded mean: ``volume * n > factor * total``, so with
    a mean of 0 any volume above 0 is a spike.  Ordinary volumes are reckoned in
    64 bits, very large ones as decimals; both ways are exact.
    """
    names = ["average_volume_last_hour", "spike_ratio", "is_volume_spike"]
    n, high, low, volume = F.col(f"{frame}_n"), F.col(f"{frame}_high"), F.col(f"{frame}_low"), F.col("volume").cast("bigint")
    fac = Decimal(str(factor)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    over, under = fac.as_integer_ratio()
    # Then a hundred times the total or volume * n stays below 10^18, and a thousand times fits 64 bits.
    fits = (n < 1 << 20) & (F.abs(high) < 1 << 20) & (F.abs(volume) < 1 << 32) & F.lit(max(abs(over), under) <= 1000)
    total = high * (1 << 32) + low

    def quotient(num: Column, den: Column) -> Column:
        return round_half_away_64(num, den).cast("decimal(18,0)") * F.lit(0.01).cast("decimal(2,2)")

    def exact(row: Column) -> Column:
        count, vol, whole = row.n.cast("decimal(38,0)"), row.volume.cast("decimal(38,0)"), joined_volume(row.high, row.low)
        return F.struct(hundredths(round_half_away(whole * 100, count), 21), hundredths(round_half_away(vol * count * 100, whole), 21),
                        vol * count > F.lit(str(fac)).cast("decimal(20,6)") * whole)

    # The rare decimals stand in a lambda, which keeps their code out of the step that every row runs:
    # the JVM compiles only methods of moderate size.
    large = F.transform(F.array(F.struct(n.alias("n"), high.alias("high"), low.alias("low"), volume.alias("volume"))), exact)[0]
    small = [quotient(total * 100, n), quotient(volume * n * 100, total), volume * n * under > total * over]
    return [F.when(fits, value).otherwise(large[f"col{i}"]).alias(name) for i, (name, value) in enumerate(zip(names, small), 1)]


def score_spikes(framed: DataFrame, factor: int | float | str = 2) -> DataFrame:
    """Ticks with the columns of ``spike_columns``."""
    return framed.select("id", "symbol", "event_timestamp", "price", "volume", *spike_columns("h", factor))


def volume_spikes(staged: DataFrame, length: int = MICROS_PER_HOUR, factor: int | float | str = 2,
                  *, width: int = BUCKET) -> DataFrame:
    """Each tick with its trailing one-hour average volume, ratio to it and a spike flag."""
    return score_spikes(_volume_frames(staged, length, width), factor)


def spike_events(staged: DataFrame, length: int = MICROS_PER_HOUR, factor: int | float | str = 2,
                 *, width: int = BUCKET) -> DataFrame:
    """Only the ticks flagged as volume spikes, with the mart's values."""
    return volume_spikes(staged, length, factor, width=width).where("is_volume_spike").drop("is_volume_spike")


def month_slice(raw: DataFrame, month: str, reach: int) -> tuple[DataFrame, Column]:
    """Stored ticks a month backfill needs, and the predicate selecting the month's own rows.

    Reads the month's partition and the previous one (frames reach back up to
    ``reach`` microseconds), with the time range pushed to the scan.
    """
    start, nxt = month_bounds(month)
    reach_start = start - _dt.timedelta(microseconds=reach)
    months = sorted({month, month_label(reach_start)})
    needed = raw.where(F.col("event_month").isin(months)).where(
        (F.col("event_timestamp") >= lit_instant(reach_start)) & (F.col("event_timestamp") < lit_instant(nxt)))
    own = (F.col("event_timestamp") >= lit_instant(start)) & (F.col("event_timestamp") < lit_instant(nxt))
    return needed, own


def moving_averages_for_month(raw: DataFrame, month: str, short: int = 5 * MICROS_PER_MINUTE,
                              long: int = 15 * MICROS_PER_MINUTE, *, width: int = BUCKET) -> DataFrame:
    """The moving-average rows of one UTC month, frames reaching into the previous month."""
    needed, own = month_slice(raw, month, max(short, long))
    return moving_averages(stage(needed), short, long, width=width).where(own)


def volume_spikes_for_month(raw: DataFrame, month: str, length: int = MICROS_PER_HOUR,
                            factor: int | float | str = 2, *, width: int = BUCKET) -> DataFrame:
    """The volume-spike rows of one UTC month, frames reaching into the previous month."""
    needed, own = month_slice(raw, month, length)
    return volume_spikes(stage(needed), length, factor, width=width).where(own)

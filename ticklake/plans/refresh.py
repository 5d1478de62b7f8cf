"""Mart refresh, updates after a load, and the scheduled full run.

``refresh_marts`` rebuilds the staging view and all three marts from the
whole tick table, so late rows of old months are reflected.  The two rolling
marts come from one pass over the ticks and are stored as one table by UTC
month; the movers mart is one aggregate.  ``update_marts`` recomputes only the
months that new ticks touch.  Either way the marts change together, in one step.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numeric import mean_price, price_cents
from ticklake.functions.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    as_instant,
    lit_instant,
    micros,
    month_bounds,
    month_label,
    now_utc,
    utc_month,
)
from ticklake.operators import movers, quality, rolling
from ticklake.operators.staging import stage
from ticklake.sources.monthly import MonthlyStore

log = logging.getLogger(__name__)

STAGING_VIEW = "staged_ticks"
SPIKE_VALUES = ["average_volume_last_hour", "spike_ratio", "is_volume_spike"]
ROLLING_VALUES = ["moving_average_5m", "moving_average_15m", *SPIKE_VALUES]
TICK_VALUES = ["price", "volume"]
ROLLING_ORDER = ("symbol", "event_timestamp")


def rolling_marts(staged: DataFrame, *, width: int = rolling.LONG_BUCKET, factor: int = 2) -> DataFrame:
    """Both rolling marts' columns from one window pass over (symbol, time bucket)."""
    frames = {"s": 5 * MICROS_PER_MINUTE, "l": 15 * MICROS_PER_MINUTE, "h": MICROS_PER_HOUR}
    values = {"cents": price_cents(F.col("price")), **rolling.volume_parts()}
    framed = rolling.with_frame_sums(staged, frames, values, width=width)
    return framed.select(
        "id", "symbol", "event_timestamp", "price", "volume",
        mean_price(F.col("s_cents"), F.col("s_n")).alias("moving_average_5m"),
        mean_price(F.col("l_cents"), F.col("l_n")).alias("moving_average_15m"),
        *rolling.spike_columns("h", factor),
    )


#: Table of a mart's rows in the store, its columns there, and the time column that tells how fresh it is.
MARTS = {
    "moving_average": ("rolling", ["id", "symbol", "event_timestamp", "price as actual_price", "moving_average_5m", "moving_average_15m", "volume"], "event_timestamp"),
    "volume_spikes": ("rolling", ["id", "symbol", "event_timestamp", "price", "volume", *SPIKE_VALUES], "event_timestamp"),
    "top_gainers_losers": ("top_gainers_losers", movers.MOVER_COLUMNS, "latest_timestamp"),
}


def refresh_marts(spark: SparkSession, ticks: DataFrame, marts_root: str, as_of=None) -> DataFrame:
    """Expose staged ticks as a view, rebuild all three marts in full and publish them together.

    Returns one row per mart: ``(mart, rows)``.  If any write fails, nothing
    is published and readers keep the previous marts.
    """
    staged = stage(ticks)
    staged.createOrReplaceTempView(STAGING_VIEW)
    store = MonthlyStore(spark, marts_root)
    before = {table: store.folders(table) for table in {table for table, _, _ in MARTS.values()}}
    store.publish(
        store.write("rolling", rolling_marts(spark.table(STAGING_VIEW)).withColumn("event_month", utc_month(F.col("event_timestamp"))), *ROLLING_ORDER),
        store.write("top_gainers_losers", movers.top_movers(spark.table(STAGING_VIEW), as_of).withColumn("event_month", F.lit("all"))),
        replacing=before)
    return spark.createDataFrame([(name, read_mart(spark, marts_root, name).count()) for name in MARTS], "mart string, rows bigint")


def read_mart(spark: SparkSession, marts_root: str, name: str) -> DataFrame:
    """The currently published version of one mart."""
    table, columns, _ = MARTS[name]
    return MonthlyStore(spark, marts_root).read(table).selectExpr(*columns)


def replace_month(spark: SparkSession, ticks: DataFrame, marts_root: str, month: str) -> None:
    """Rebuild one UTC month of both rolling marts from the tick table and swap it in; other months stay."""
    store = MonthlyStore(spark, marts_root)
    needed, own = rolling.month_slice(ticks, month, MICROS_PER_HOUR)
    rows = rolling_marts(stage(needed)).where(own).withColumn("event_month", F.lit(month))
    store.publish(store.write("rolling", rows, *ROLLING_ORDER), replacing={"rolling": {month: store.folders("rolling").get(month, [])}})


def update_marts(spark: SparkSession, ticks: DataFrame, marts_root: str, months: list[str] | None = None) -> DataFrame:
    """Bring both rolling marts up to date with ticks they don't hold yet, or hold with another price or volume; returns the rows that are new or changed.

    ``months`` are the UTC months that may hold such ticks (default: all).  They
    are computed again from their own ticks and the hour before, and so is the
    first hour after them, whose frames reach back.  These months are swapped in
    together, so readers see the marts before or after.  A failed update leaves
    them as they were, and the next one catches up.  The returned rows are found
    by comparing both versions when they are read, so an update whose rows
    nobody reads doesn't pay for that.
    """
    store = MonthlyStore(spark, marts_root)
    held, slices = store.read("rolling"), store.folders("rolling")
    before, after, kept = F.lit(False), F.lit(False), None
    if months is not None:
        before, after = _edges(months)
        inside = F.col("event_month").isin(months)
        around = ticks.where(F.col("event_month").isin(sorted({label for month in months for label in _with_neighbours(month)})))
        ticks = around.where(inside | before | after)
        followed = [row.event_month for row in around.where(after).select("event_month").distinct().collect()]
        held = held.where(F.col("event_month").isin([*months, *followed]))
        kept = held.where(~inside & ~after)
        slices = {month: slices[month] for month in (*months, *followed) if month in slices}
    again = rolling_marts(stage(ticks)).where(~F.coalesce(before, F.lit(False))).withColumn("event_month", utc_month(F.col("event_timestamp")))
    made = store.write("rolling", again if kept is None else again.unionByName(kept), *ROLLING_ORDER)
    store.publish(made, replacing={"rolling": slices})
    old = held.select(F.col("id").alias("old_id"), F.struct(*TICK_VALUES, *ROLLING_VALUES).alias("old"))
    change = F.when(F.col("old_id").isNull(), "new").when(~F.col("old").eqNullSafe(F.struct(*TICK_VALUES, *ROLLING_VALUES)), "changed")
    compared = store.written(made).join(old, F.col("id") == F.col("old_id"), "left").withColumn("change", change).where("change is not null")
    return compared.select("id", "symbol", "event_timestamp", "change", F.col("price").alias("actual_price"), "volume", *ROLLING_VALUES)


def _edges(months: list[str]) -> tuple[Column, Column]:
    """Whether a tick lies in the hour before or in the hour after the months, where that is another month."""
    before, after, hour, at = F.lit(False), F.lit(False), _dt.timedelta(hours=1), F.col("event_timestamp")
    for month in months:
        (start, end), (previous, _, following) = month_bounds(month), _with_neighbours(month)
        if previous not in months:
            before = before | ((at >= lit_instant(start - hour)) & (at < lit_instant(start)))
        if following not in months:
            after = after | ((at >= lit_instant(end)) & (at < lit_instant(end + hour)))
    return before, after


def _with_neighbours(month: str) -> tuple[str, str, str]:
    """The month itself, the one before and the one after."""
    start, end = month_bounds(month)
    return month_label(start - _dt.timedelta(days=1)), month, month_label(end)


def mart_freshness(spark: SparkSession, marts_root: str) -> DataFrame:
    """Per published mart: version, rows, newest tick time, refresh time and the lag between them.

    The refresh time is the UTC stamp in the version name; each mart costs one
    small aggregate.
    """
    version = MonthlyStore(spark, marts_root).state()["version"]
    if not version:
        raise FileNotFoundError(f"no marts published under {marts_root}")
    refreshed = _dt.datetime.strptime(version.split("-")[0], "%Y%m%dT%H%M%S%f").replace(tzinfo=_dt.timezone.utc)
    parts = [read_mart(spark, marts_root, name).agg(F.lit(name).alias("mart"), F.lit(version).alias("version"), F.count(F.lit(1)).alias("rows"),
                                                    F.max(time).alias("newest_event_at")) for name, (_, _, time) in MARTS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    refreshed_at = lit_instant(refreshed)
    lag = (F.unix_micros(refreshed_at) - F.unix_micros(F.col("newest_event_at"))) / F.lit(1_000_000.0)
    return out.select("mart", "version", "rows", "newest_event_at", refreshed_at.alias("refreshed_at"),
                      lag.alias("lag_seconds"))


class QualityCheckFailed(RuntimeError):
    """The full run's checks found failures (the marts were already replaced)."""

    def __init__(self, report: list[tuple[str, str, int]]):
        failed = [r[0] for r in report if r[1] == "fail"]
        super().__init__(f"quality checks failed: {', '.join(failed)}")
        self.report = report


def status_warnings(status: DataFrame | None, stale_after: _dt.timedelta | None = None, now=None) -> list[str]:
    """Human-readable warnings from an ingest status table (never errors)."""
    if status is None:
        return ["no ingest status available"]
    rows = status.collect()
    warnings = []
    if not rows:
        warnings.append("ingest status is empty")
    for r in rows:
        if r.rejected:
            warnings.append(f"partition {r.partition}: {r.rejected} rejected messages")
        if r.last_event_at is None:
            warnings.append(f"partition {r.partition}: no valid message consumed")
        elif stale_after is not None and now is not None:
            last = r.last_event_at if r.last_event_at.tzinfo else r.last_event_at.replace(tzinfo=_dt.timezone.utc)
            if now - last > stale_after:
                warnings.append(f"partition {r.partition}: last event {r.last_event_at} is stale")
    return warnings


def full_refresh_run(spark: SparkSession, ticks: DataFrame, accepted: list[str], marts_root: str, as_of=None, *,
                     status: DataFrame | None = None, stale_after: _dt.timedelta = _dt.timedelta(days=1),
                     fail_on_check: bool = True) -> DataFrame:
    """Status, refresh, then the seven checks; returns ``(step, status, failures)`` rows.

    A poor ingest status, or one whose last event is older than ``stale_after``
    at ``as_of``, only logs warnings.  The marts are replaced before
    the checks run; any failing check then raises ``QualityCheckFailed``
    unless ``fail_on_check`` is false.
    """
    for warning in status_warnings(status, stale_after, as_instant(as_of or now_utc())):
        log.warning("ingest status: %s", warning)
    refresh_marts(spark, ticks, marts_root, as_of)
    checks = quality.quality_report(spark.table(STAGING_VIEW), accepted).collect()
    order = {name: i for i, (name, _) in enumerate(quality.CHECKS)}
    report = [("refresh", "pass", 0)] + [
        (r.check, r.status, int(r.failures)) for r in sorted(checks, key=lambda r: order[r.check])]
    result = spark.createDataFrame(report, "step string, status string, failures bigint")
    if fail_on_check and any(s == "fail" for _, s, _ in report):
        raise QualityCheckFailed(report)
    return result

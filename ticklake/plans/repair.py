"""Repairs of the tick table: holes filled from minute bars, and corrected prices and volumes put in.

Both load waiting messages first and bring the rolling marts up to date
afterwards. Doing a repair again changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timeutil import utc_month
from ticklake.operators import bars, ingest
from ticklake.plans.load import load_classified, load_messages
from ticklake.plans.refresh import update_marts
from ticklake.sources import sinks


def recover_missed_ticks(spark: SparkSession, messages: DataFrame, history: DataFrame, symbols: list[str], table: str, ingested_at: Column,
                         marts: str | None = None) -> DataFrame:
    """Append a tick for every minute that listed symbols traded and the table misses; returns these ticks.

    ``history`` are consolidated minute bars. The new ids are negative and lie
    below all that the table holds, so loads, whose ids are positive, never give
    them out. They follow from symbol and time, so a task that runs again gives
    the same ones.
    """
    months = load_messages(spark, messages, table, ingested_at).months
    start, minute_later = F.col("bar_timestamp"), F.col("bar_timestamp") + F.expr("INTERVAL 1 MINUTE")
    spans = history.where(F.col("symbol").isin(symbols)).groupBy(utc_month(start).alias("first"), utc_month(minute_later).alias("last")).agg(
        F.min(F.unix_seconds(start)).alias("since")).collect()  # one row for each calendar month, and its last minute
    near = sorted({month for span in spans for month in (span.first, span.last)})
    ticks = sinks.read_tick_table(spark, table)
    lowest = min(0, ticks.agg(F.min("id")).first()[0] or 0)
    place = (F.unix_seconds("event_timestamp") - min((span.since for span in spans), default=0)) * len(symbols) + F.array_position(F.lit(symbols), F.col("symbol"))
    missed = bars.missed_ticks(history, ticks.where(F.col("event_month").isin(near)), symbols)
    recovered = sinks.append_ticks(missed.withColumns({"id": F.lit(lowest) - place, "ingested_at": ingested_at}), table)
    if marts:
        update_marts(spark, sinks.read_tick_table(spark, table), marts, sorted({*months, *near}))
    return recovered


def apply_corrections(spark: SparkSession, messages: DataFrame, table: str, ingested_at: Column, marts: str | None = None) -> DataFrame:
    """Give every tick the price and volume of its last valid record, and keep what they replace; returns the tick table.

    An ordinary load keeps the first version of a tick. Readers see the table
    before or after all corrections, never between.
    """
    classified = ingest.classified_ticks(messages, distinct=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = load_classified(spark, classified, table, ingested_at).months
        stored = sinks.read_tick_table(spark, table).where(F.col("event_month").isin(months))
        sinks.correct_ticks(ingest.corrections(classified, stored, ingested_at), table)
    finally:
        classified.unpersist()
    if marts:
        update_marts(spark, sinks.read_tick_table(spark, table), marts, months)
    return sinks.read_tick_table(spark, table)

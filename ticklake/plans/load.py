"""Batch load of tick messages into the tick table.

The load classifies every distinct record once (persisted), reads only the
stored month partitions that the valid records fall in (the month list is
bounded by the calendar, so it is collected and pushed down as a partition
filter), resolves first-write-wins per key, writes the quarantine and the
ingest status, and appends the new rows last.  Both outputs have one folder
per load, named by the records it read.  Replaying the same records leaves
finished folders as they are and appends only what a crash kept back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timeutil import utc_date
from ticklake.operators import ingest
from ticklake.sources import files, sinks


@dataclass
class LoadResult:
    table: str
    months: list[str]


def touched_months(classified: DataFrame) -> list[str]:
    """UTC months of the valid records: at most one entry per calendar month."""
    # Days first: there are few of them, and a label for each record takes longer.
    days = classified.where(F.col("reason").isNull()).select(utc_date(F.col("event_timestamp")).alias("day")).distinct()
    return sorted(r.m for r in days.select(F.date_format("day", "yyyy_MM").alias("m")).distinct().collect())


def stored_keys(spark: SparkSession, table: str, months: list[str]) -> DataFrame:
    """Keys of the stored rows in the given month partitions (partition-pruned scan)."""
    return sinks.read_tick_table(spark, table).where(F.col("event_month").isin(months)).select(
        "symbol", "event_timestamp")


def load_id(classified: DataFrame) -> str:
    """Name of a load: the same records give the same name, in any order."""
    row = classified.agg(F.count(F.lit(1)), F.sum(F.xxhash64("partition", "offset").cast("decimal(38,0)"))).first()
    return f"{row[0]}_{row[1] or 0}"


def _write_once(rows: DataFrame, folder: str) -> None:
    """Write a folder unless an earlier run has finished it."""
    if not files.path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(folder)


def load_messages(spark: SparkSession, messages: DataFrame, table: str, ingested_at: Column, *,
                  quarantine: str | None = None, status: str | None = None,
                  on_error: str = "quarantine") -> LoadResult:
    """Load messages into the tick table at ``table``.

    Writes the quarantine rows and the per-partition ingest status (stored,
    duplicate and rejected counts, last consumed event time) when their
    locations are given, then appends the new rows.  ``on_error="fail"``
    raises before anything is written when a record is invalid.
    """
    # Only the quarantine and the status count records.
    classified = ingest.classified_ticks(messages, distinct=bool(quarantine or status)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_classified(spark, classified, table, ingested_at, quarantine=quarantine, status=status, on_error=on_error)
    finally:
        classified.unpersist()


def load_classified(spark: SparkSession, classified: DataFrame, table: str, ingested_at: Column, *,
                    quarantine: str | None = None, status: str | None = None,
                    on_error: str = "quarantine") -> LoadResult:
    """``load_messages`` for records that are classified already; they are read several times, so persist them.

    They must be distinct if a quarantine or a status is written.
    """
    rejects = ingest.rejected_messages(classified)
    if on_error == "fail":
        first = rejects.orderBy("partition", "offset").first()
        if first is not None:
            raise InvalidMessage(first.partition, first.offset, first.reason)
    months = touched_months(classified)
    winners = ingest.resolve(classified, stored_keys(spark, table, months))
    if status:
        winners.persist(StorageLevel.MEMORY_AND_DISK)  # read twice
    try:
        load = load_id(classified) if quarantine or status else None
        if quarantine:
            _write_once(rejects, f"{quarantine}/load={load}")
        if status:
            _write_once(ingest.ingest_status(classified, winners), f"{status}/load={load}")
        sinks.append_ticks(ingest.new_tick_rows(winners, ingested_at), table)
    finally:
        winners.unpersist()
    return LoadResult(table, months)


class InvalidMessage(RuntimeError):
    """Raised by a strict load at the first invalid record."""

    def __init__(self, partition: int, offset: int, reason: str):
        super().__init__(f"invalid record at partition {partition} offset {offset}: {reason}")
        self.partition, self.offset, self.reason = partition, offset, reason

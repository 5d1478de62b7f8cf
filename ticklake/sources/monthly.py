"""Parquet tables split by UTC month whose content changes in one step.

A store is a folder with one or more tables. Every write makes a new folder
per month; a small ``_CURRENT`` file lists the folders that count and is
replaced in one step when all writes are done. Readers therefore see a change
as a whole or not at all, whatever it touches: appended ticks together with
their candles, one month of a mart, or many small files merged into few. A
store has one writer at a time; any number of readers may read meanwhile.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.sources import files

MONTH = "event_month"


@dataclass
class Written:
    """Folders of one table that a write has made and no reader sees yet."""

    table: str
    version: str
    months: list[str]
    schema: dict


def by_month(rows: DataFrame, month: str, *order: str) -> DataFrame:
    """Rows dealt out for a write by month: a small month gives one file, a large one several of the advisory size."""
    return rows.hint("rebalance", month).sortWithinPartitions(month, *order)


class MonthlyStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[str] = set()
        self._superseded: list[tuple[float, str]] = []

    def state(self) -> dict:
        """What counts now: ``version``, and for each table its ``schema`` and the folders of each month."""
        text = files.read_text(self.spark, f"{self.root}/{files.POINTER}")
        return json.loads(text) if text else {"version": None, "tables": {}}

    def _folder(self, table: str, version: str, month: str) -> str:
        return f"{self.root}/{table}/version={version}/{MONTH}={month}"

    def _read(self, table: str, months: Mapping[str, Iterable[str]], schema: dict) -> DataFrame:
        columns = StructType.fromJson(schema)
        paths = [self._folder(table, version, month) for month, versions in months.items() for version in versions]
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).option("basePath", f"{self.root}/{table}").parquet(*paths).select(*columns.names)

    def read(self, table: str) -> DataFrame:
        """The table as it counts now; filters on ``event_month`` prune folders."""
        known = self.state()["tables"].get(table)
        if known is None:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        return self._read(table, known["months"], known["schema"])

    def has(self, table: str) -> bool:
        return table in self.state()["tables"]

    def write(self, table: str, rows: DataFrame, *order: str) -> Written:
        """Write rows, which have an ``event_month``, into new folders that don't count before they are published."""
        version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/{table}/version={version}"
        by_month(rows, MONTH, *order).write.partitionBy(MONTH).parquet(folder)
        months = [path.rpartition("=")[2] for path in files.matching_paths(self.spark, f"{folder}/{MONTH}=*")]
        self._made |= {self._folder(table, version, month) for month in months}
        return Written(table, version, months, rows.schema.jsonValue())

    def written(self, made: Written) -> DataFrame:
        """The rows of a write."""
        return self._read(made.table, {month: [made.version] for month in made.months}, made.schema)

    def publish(self, *made: Written, replacing: Mapping[str, Mapping[str, Iterable[str]]] | None = None) -> None:
        """Let writes count from now on, all in one step, in place of the folders ``replacing`` names by table and month."""
        state = self.state()
        for table, months in (replacing or {}).items():
            current = state["tables"].get(table, {"months": {}})["months"]
            for month, versions in months.items():
                gone = set(versions)
                current[month] = [version for version in current.get(month, []) if version not in gone]
                self._superseded += [(time.monotonic(), self._folder(table, version, month)) for version in gone]
        for write in made:
            known = state["tables"].setdefault(write.table, {"months": {}})
            known["schema"] = write.schema
            for month in write.months:
                known["months"].setdefault(month, []).append(write.version)
        for known in state["tables"].values():
            known["months"] = {month: versions for month, versions in sorted(known["months"].items()) if versions}
        state["version"] = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        files.write_text(self.spark, f"{self.root}/{files.POINTER}", json.dumps(state))

    def folders(self, table: str) -> dict[str, list[str]]:
        """Folders of each month that a reader of the table opens now."""
        return self.state()["tables"].get(table, {"months": {}})["months"]

    def merge(self, table: str, *order: str, combine=lambda rows: rows) -> list[str]:
        """Rewrite each month that many writes have left in several folders as one; returns these months.

        ``combine`` may reduce the rows of a month, if that changes nothing for
        readers. Rows appended meanwhile stay beside the merged ones.
        """
        crowded = {month: versions for month, versions in self.folders(table).items() if len(versions) > 1}
        if crowded:
            rows = self._read(table, crowded, self.state()["tables"][table]["schema"])
            self.publish(self.write(table, combine(rows), *order), replacing={table: crowded})
        return sorted(crowded)

    def remove_superseded(self, after_seconds: float = 3600) -> int:
        """Delete folders that no longer count for ``after_seconds``, so that readers who opened them can finish; returns their number.

        Only folders this object has written itself are deleted.
        """
        due = [(since, path) for since, path in self._superseded if time.monotonic() - since >= after_seconds]
        self._superseded = [entry for entry in self._superseded if entry not in due]
        mine = [path for _, path in due if path in self._made]
        for path in mine:
            files.remove(self.spark, path)
            self._made.discard(path)
        return len(mine)


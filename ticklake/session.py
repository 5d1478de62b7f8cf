"""Session helpers shared by every job.

All calendar fields (months, days, wire timestamps) are computed in UTC by
the expressions in ``ticklake.functions.timeutil``, independent of the
session zone; ``ensure_utc`` additionally pins the session zone so that
timestamps a caller collects are shown in UTC as well.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the cluster's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session uses its SQL warehouse folder; on a cluster
    that could be one machine's disk, so the job stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/ticklake/{name}/{stamp}-{uuid.uuid4().hex[:12]}"

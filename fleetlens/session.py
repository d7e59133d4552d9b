"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fleetlens") -> SparkSession:
    """A SparkSession with the settings the operators are tuned for.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time, aiming at 128 MB per shuffle partition; input splits
    are 128 MB so a scan task fits comfortably in executor memory even for the
    wide XML column.  ``shuffle_partitions`` is the upper bound adaptive
    execution starts from: set it to a few times the cluster's cores.  The
    session zone is UTC so that shown times read as stored, although no
    operator depends on it.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
         .config("spark.sql.files.maxPartitionBytes", "128m")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes for itself (history, exports, checkpoints).

    It is the cluster's ``spark.checkpoint.dir``.  On a single machine without
    that setting, a folder is chosen under the session's warehouse directory, and
    set as the checkpoint folder so later calls agree.  On a cluster, executors
    wouldn't see each other's files there, so an error asks for the setting.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    chosen = os.path.join(base, "fleetlens-work")
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`work_root` for one run of a job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def midnight_after_newest(*columns: tuple[DataFrame, str]) -> _dt.datetime:
    """The UTC midnight that closes the newest day seen in the given time columns.

    This is the default report time of the ready-made jobs: a report run right
    after an export covers the export's last day.  Timestamps and dates both
    work; all columns are reduced in one Spark job.
    """
    from functools import reduce

    parts = []
    for df, name in columns:
        c = F.col(name)
        micros = (F.unix_date(c).cast("bigint") * 86_400_000_000 if dict(df.dtypes)[name] == "date"
                  else F.unix_micros(c))
        parts.append(df.agg(F.max(micros).alias("m")))
    newest_micros = reduce(DataFrame.unionByName, parts).agg(F.max("m")).first()[0]
    if newest_micros is None:
        raise ValueError("no rows to take a report time from; pass as_of")
    newest = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=newest_micros)
    day = newest.replace(hour=0, minute=0, second=0, microsecond=0)
    return day + _dt.timedelta(days=1)

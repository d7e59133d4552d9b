"""The history of job runs, built from repeated observations of each job's last run.

Both tables only ever grow.  A run observed again is stored again if the newer
observation may correct it, and the newest stored observation counts, so loads may
be repeated, split or reordered without changing the result.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.common import utc_date
from fleetlens.plans.capture import computed_once
from fleetlens.sources.tables import exists

#: Status codes of finished runs.
RUN_STATUS = {"failed": 0, "succeeded": 1, "retry": 2, "canceled": 3, "cancelled": 3}
UNFINISHED = "in progress"

RUN = ["instance_name", "job_name", "run_at"]


@dataclass(frozen=True)
class Loaded:
    """What a load did: observations that were usable, passed over or put in quarantine, and rows written for them."""
    usable: int
    passed_over: int
    quarantined: int
    runs_written: int
    quarantine_written: int


def _paths(folder: str) -> tuple[str, str]:
    return os.path.join(folder, "runs"), os.path.join(folder, "quarantine")


def judged(observations: DataFrame) -> DataFrame:
    """Observations with ``run_status`` and the ``reason`` for which a row can't be used, if any."""
    status = F.lower(F.trim("last_run_status"))
    code = F.coalesce(*(F.when(status == word, F.lit(n)) for word, n in RUN_STATUS.items()))
    reason = (F.when(F.col("last_run_time").isNull(), "no run time").when(status.isNull(), "no status")
              .when(code.isNull() & (status != UNFINISHED), "unknown status"))
    return observations.withColumn("run_status", code).withColumn("reason", reason)


def load_job_runs(observations: DataFrame, folder: str) -> Loaded:
    """Adds the runs seen in ``observations`` to the history in ``folder``.

    An observation without a run time or with an unknown status goes to
    quarantine with the reason.  One of a run in progress is passed over, as a later
    one brings the outcome.  Only stored runs of the same days are read.
    """
    spark = observations.sparkSession
    runs_path, quarantine_path = _paths(folder)
    rows = computed_once(judged(observations))
    counts = rows.agg(F.count_if(F.col("reason").isNull() & F.col("run_status").isNotNull()),
                      F.count_if(F.col("reason").isNull() & F.col("run_status").isNull()), F.count_if(F.col("reason").isNotNull())).first()

    newest = F.struct("collected_at", "id")
    runs = (rows.filter(F.col("reason").isNull() & F.col("run_status").isNotNull())
            .groupBy("instance_name", "job_name", F.col("last_run_time").alias("run_at"))
            .agg(F.max_by(F.struct("run_status", F.col("last_run_message").alias("message"), "collected_at", "id"), newest).alias("o"))
            .select(*RUN, "o.*", utc_date("run_at").alias("run_date")))
    if exists(spark, runs_path):
        stored = spark.read.parquet(runs_path).groupBy(*RUN, "run_date").agg(F.max(newest).alias("stored"))
        runs = (runs.join(stored, [*RUN, "run_date"], "left")
                .filter(F.col("stored").isNull() | (newest > F.col("stored"))).drop("stored"))
    bad = rows.filter(F.col("reason").isNotNull()).select(*observations.columns, "reason")
    if exists(spark, quarantine_path):
        bad = bad.join(spark.read.parquet(quarantine_path).select("id"), "id", "left_anti").select(*bad.columns)

    runs, bad = computed_once(runs), computed_once(bad)
    written = runs.count(), bad.count()
    if written[0]:
        runs.write.mode("append").partitionBy("run_date").parquet(runs_path)
    if written[1]:
        bad.write.mode("append").parquet(quarantine_path)
    loaded = Loaded(*counts, *written)
    logging.getLogger("fleetlens").info("job runs: %s", loaded)
    return loaded


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored runs, each by its newest observation."""
    path = _paths(folder)[0]
    if not exists(spark, path):
        return spark.createDataFrame([], "instance_name string, job_name string, run_at timestamp, run_status int, message string, "
                                         "collected_at timestamp")
    return (spark.read.parquet(path).groupBy(*RUN)
            .agg(F.max_by(F.struct("run_status", "message", "collected_at"), F.struct("collected_at", "id")).alias("o")).select(*RUN, "o.*"))


def quarantine(spark: SparkSession, folder: str) -> DataFrame | None:
    """The observations that couldn't be used, with the reason; None when there are none."""
    path = _paths(folder)[1]
    return spark.read.parquet(path) if exists(spark, path) else None

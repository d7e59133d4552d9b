"""Fleet dashboard and monthly-report building blocks over the central history."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.common import last, status_is

BACKUP_COLUMNS = ["instance_name", "database_name", "last_full", "last_diff", "last_log",
                  "recovery_model", "is_stale", "collected_at"]

_H2 = _dt.timedelta(hours=2)
_D1 = _dt.timedelta(days=1)
_D30 = _dt.timedelta(days=30)


def is_failed(status="last_run_status"):
    """A job outcome is a failure when its status, trimmed and in any case, is ``failed``."""
    return status_is(status, "failed")


def backup_matrix(backup_status: DataFrame) -> DataFrame:
    """Backup state of every database at every capture: all history, repeats kept."""
    return backup_status.select(*BACKUP_COLUMNS)


def backup_age(backup_status: DataFrame) -> DataFrame:
    """How old each database's newest backups are at the database's latest capture.

    A capture may hold only some of an instance's databases, so each database
    has its own latest one: the hours from it back to the last full,
    differential and log backup (NULL when there is none), the recovery model
    trimmed and upper-cased, whether a log backup is missing under FULL
    recovery, and the collector's stale flag.  Repeated captures (same values,
    new id) count once.  Rows without a database name belong to no database and
    are left out.  The latest capture is a maximum combined on the map side.
    """
    key = ["instance_name", "database_name"]
    named = backup_status.filter(F.col("database_name").isNotNull())
    latest = named.groupBy(*key).agg(F.max("collected_at").alias("collected_at"))
    rows = (named.join(latest, [*key, "collected_at"], "left_semi")
            .select("instance_name", "collected_at", "database_name", "last_full", "last_diff", "last_log",
                    F.upper(F.trim("recovery_model")).alias("recovery_model"), "is_stale")
            .distinct())

    def hours(c: str):
        return ((F.unix_micros("collected_at") - F.unix_micros(c)) / F.lit(3_600_000_000.0)).alias(f"{c}_age_hours")
    missing_log = F.coalesce((F.col("recovery_model") == "FULL") & F.col("last_log").isNull(), F.lit(False))
    return (rows.select("instance_name", "collected_at", "database_name", "recovery_model", "last_full",
                        hours("last_full"), "last_diff", hours("last_diff"), "last_log", hours("last_log"),
                        missing_log.alias("log_backup_missing"), "is_stale")
            .orderBy("instance_name", F.desc_nulls_first("last_full_age_hours"), "database_name"))


def _counters(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row of named counts; each part is a filtered input counted on its own.

    The parts are single-row partial results unioned and folded into one row,
    so the plan needs no join; a count of an empty input is 0, not a missing row.
    """
    rows = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")
            for name, df in parts]
    unioned = reduce(DataFrame.unionByName, rows)
    return unioned.groupBy().agg(
        *[F.coalesce(F.sum(F.when(F.col("k") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
          for name, _ in parts]
    )


def health_summary(backup_status: DataFrame, job_runs: DataFrame, cluster_events: DataFrame,
                   audit_events: DataFrame, as_of) -> DataFrame:
    """Always one row: stale backups and failed jobs collected in the last 2 hours,
    cluster and audit events in the last 24 hours.  Counts observations, repeats included."""
    return _counters([
        ("stale_backups", backup_status.filter(F.col("is_stale") & last("collected_at", as_of, _H2))),
        ("failed_jobs_2h", job_runs.filter(is_failed() & last("collected_at", as_of, _H2))),
        ("cluster_events_24h", cluster_events.filter(last("event_time", as_of, _D1))),
        ("audit_events_24h", audit_events.filter(last("event_time", as_of, _D1))),
    ])


def monthly_summary(backup_status: DataFrame, job_runs: DataFrame, cluster_events: DataFrame,
                    audit_events: DataFrame, as_of) -> DataFrame:
    """The same fleet counters over a rolling 30 days (not a calendar month)."""
    return _counters([
        ("stale_backups_30d", backup_status.filter(F.col("is_stale") & last("collected_at", as_of, _D30))),
        ("failed_jobs_30d", job_runs.filter(is_failed() & last("collected_at", as_of, _D30))),
        ("audit_events_30d", audit_events.filter(last("event_time", as_of, _D30))),
        ("cluster_events_30d", cluster_events.filter(last("event_time", as_of, _D30))),
    ])


def last_failed_jobs(job_runs: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Latest failure of each job that failed in the last 30 days, newest first.

    The look-back applies to ``collected_at``; the maximum is of ``last_run_time``.
    Jobs are grouped exactly as stored (case and blanks matter).
    """
    return (
        job_runs.filter(is_failed() & last("collected_at", as_of, _D30))
        .groupBy("instance_name", "job_name")
        .agg(F.max("last_run_time").alias("last_failed_at"))
        .orderBy(F.desc_nulls_last("last_failed_at"), "instance_name", "job_name")
        .limit(n)
    )


def job_reliability(job_runs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """How often each job failed over the days before the report time, least reliable first.

    Each capture records a job's last outcome, so one run is seen many times: a
    run is ``(instance_name, job_name, last_run_time)`` among rows collected in
    the look-back, and its outcome is the latest status recorded for it (by
    ``collected_at``, then ``id``; NULL statuses are skipped, and a run seen only
    with NULL has a NULL outcome).  Rows without a run time name no run and are
    left out.  Per job, as stored: runs, failed and succeeded runs (status
    trimmed, any case), the failed share in percent (two decimals), the latest
    run with its outcome, and the latest failed run.  Both groupings
    combine on the map side, so a busy instance or job is never gathered whole.
    """
    job = ["instance_name", "job_name"]
    runs = (job_runs.filter(last("collected_at", as_of, _dt.timedelta(days=days))
                            & F.col("last_run_time").isNotNull())
            .groupBy(*job, "last_run_time")
            .agg(F.max_by("last_run_status", F.when(F.col("last_run_status").isNotNull(),
                                                    F.struct("collected_at", "id"))).alias("status")))
    failed, succeeded = is_failed("status"), status_is("status", "succeeded")
    per_job = runs.groupBy(*job).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(failed).alias("n_failed"),
        F.count_if(succeeded).alias("n_succeeded"),
        F.max("last_run_time").alias("last_run_time"),
        F.max_by("status", "last_run_time").alias("last_status"),
        F.max(F.when(failed, F.col("last_run_time"))).alias("last_failed_at"))
    pct = F.round(F.col("n_failed") * F.lit(100).cast("decimal(20,0)") / F.col("n_runs"), 2).cast("decimal(5,2)")
    return (per_job.select(*job, "n_runs", "n_failed", "n_succeeded", pct.alias("failed_pct"), "last_run_time",
                           "last_status", "last_failed_at")
            .orderBy(F.desc("failed_pct"), F.desc("n_failed"), *job))


def stale_backup_summary(backup_status: DataFrame) -> DataFrame:
    """Every database ever seen stale, over all history, with four independent maxima.

    ``recovery_model`` is the greatest in binary order, not the latest one, so a
    database once stale as ``SIMPLE`` keeps showing ``SIMPLE``.
    """
    return (
        backup_status.filter(F.col("is_stale"))
        .groupBy("instance_name", "database_name")
        .agg(F.max("collected_at").alias("last_checked"), F.max("last_full").alias("last_full"),
             F.max("last_log").alias("last_log"), F.max("recovery_model").alias("recovery_model"))
    )


def top_audit_actions(audit_events: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Most frequent audit actions of the last 30 days.

    Actions group as stored; the NULL group is shown as ``N/A`` only after
    grouping, so it stays apart from a literal ``N/A`` and sorts after it.
    """
    grouped = (audit_events.filter(last("event_time", as_of, _D30))
               .groupBy("action_id").agg(F.count(F.lit(1)).alias("cnt")))
    return (
        grouped.orderBy(F.desc("cnt"), F.coalesce("action_id", F.lit("N/A")),
                        F.col("action_id").isNull())
        .limit(n)
        .select(F.coalesce("action_id", F.lit("N/A")).alias("action_id"), "cnt")
    )


def latest_backups(backup_status: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently collected backup-state rows of the fleet."""
    return backup_status.orderBy(F.desc("collected_at"), "instance_name",
                                 F.asc_nulls_first("database_name"), "id").limit(n)


def latest_job_runs(job_runs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently collected job rows, of any status."""
    return job_runs.orderBy(F.desc("collected_at"), "instance_name", "job_name", "id").limit(n)

"""Alert content: stale backups, failed jobs and privilege changes.

An alert is one row ``(subject, n, body)`` when anything matches and no row
otherwise.  ``n`` is exact; the body holds at most ``max_lines`` lines, the
first in binary order.  The lines are chosen with a top-k before anything is
gathered, so no task ever holds more than ``max_lines`` lines of one alert.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.common import empty_if_null, fmt_utc, last
from fleetlens.operators.dashboard import is_failed

STALE_BACKUPS_SUBJECT = "[ALERT] Stale backups detected"
FAILED_JOBS_SUBJECT = "[ALERT] Job failures detected"
PRIVILEGE_CHANGES_SUBJECT = "[ALERT] Privilege changes detected"

STALE_BACKUPS_LOOKBACK = _dt.timedelta(hours=2)
FAILED_JOBS_LOOKBACK = _dt.timedelta(minutes=30)
PRIVILEGE_CHANGES_LOOKBACK = _dt.timedelta(minutes=60)


def stale_backup_line() -> Column:
    """``<instance>.<db>: FULL=<time> LOG=<time>``, times to the minute in UTC, NULL as ''."""
    return F.concat(empty_if_null("instance_name"), F.lit("."), empty_if_null("database_name"),
                    F.lit(": FULL="), empty_if_null(fmt_utc("last_full")),
                    F.lit(" LOG="), empty_if_null(fmt_utc("last_log")))


def failed_job_line() -> Column:
    """``<instance>: <job> @ <time> - <message>``, the time to the minute in UTC."""
    return F.concat(empty_if_null("instance_name"), F.lit(": "), empty_if_null("job_name"),
                    F.lit(" @ "), empty_if_null(fmt_utc("last_run_time")),
                    F.lit(" - "), empty_if_null("last_run_message"))


def line_alert(lines: DataFrame, subject: str, max_lines: int = 1000) -> DataFrame:
    """Fold a one-column frame of alert lines into 0 or 1 alert row."""
    first = lines.orderBy("line").limit(max_lines).select(F.lit(None).cast("bigint").alias("c"), "line")
    total = lines.agg(F.count(F.lit(1)).alias("c")).select("c", F.lit(None).cast("string").alias("line"))
    return (
        first.unionByName(total).groupBy()
        .agg(F.sum("c").alias("n"), F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("body"))
        .filter(F.col("n") > 0)
        .select(F.lit(subject).alias("subject"), F.col("n").cast("bigint").alias("n"), "body")
    )


def line_alert_per_instance(lines: DataFrame, subject: str, max_lines: int = 1000) -> DataFrame:
    """One alert per instance with matching rows: ``(instance_name, subject, n, body)``.

    Each instance's body holds its first ``max_lines`` lines in binary order (a
    window limit per instance, applied before the shuffle) and ``n`` counts all
    its rows exactly; instances without matching rows get no alert.
    """
    from fleetlens.common import top_per
    counts = lines.groupBy("instance_name").agg(F.count(F.lit(1)).alias("n"))
    first = top_per(lines, ["instance_name"], [F.asc("line")], max_lines)
    bodies = first.groupBy("instance_name").agg(F.array_join(F.array_sort(F.collect_list("line")), "\n")
                                                .alias("body"))
    return counts.join(bodies, "instance_name").select(
        "instance_name", F.concat(F.lit(subject + " on "), F.col("instance_name")).alias("subject"),
        F.col("n").cast("bigint").alias("n"), "body")


def _fold(rows: DataFrame, line, subject: str, max_lines: int, per_instance: bool) -> DataFrame:
    if per_instance:
        return line_alert_per_instance(rows.select("instance_name", line.alias("line")), subject, max_lines)
    return line_alert(rows.select(line.alias("line")), subject, max_lines)


def alert_stale_backups(backup_status: DataFrame, as_of, max_lines: int = 1000,
                        per_instance: bool = False) -> DataFrame:
    """Fires on any stale backup row collected in the 2 hours before ``as_of``; repeats count.

    With ``per_instance`` there is one alert per instance instead of one for the fleet.
    """
    rows = backup_status.filter(F.col("is_stale") & last("collected_at", as_of, STALE_BACKUPS_LOOKBACK))
    return _fold(rows, stale_backup_line(), STALE_BACKUPS_SUBJECT, max_lines, per_instance)


def alert_failed_jobs(job_runs: DataFrame, as_of, max_lines: int = 1000, per_instance: bool = False) -> DataFrame:
    """Fires on any failed job row collected in the 30 minutes before ``as_of``.

    With ``per_instance`` there is one alert per instance instead of one for the fleet.
    """
    rows = job_runs.filter(is_failed() & last("collected_at", as_of, FAILED_JOBS_LOOKBACK))
    return _fold(rows, failed_job_line(), FAILED_JOBS_SUBJECT, max_lines, per_instance)


def alert_privilege_changes(audit_events: DataFrame, as_of) -> DataFrame:
    """Fires on any audit event, of any action, in the 60 minutes before ``as_of``."""
    return (
        audit_events.filter(last("event_time", as_of, PRIVILEGE_CHANGES_LOOKBACK))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select(F.lit(PRIVILEGE_CHANGES_SUBJECT).alias("subject"), F.col("n").cast("bigint").alias("n"),
                F.concat(F.lit("Detected events: "), F.col("n").cast("string")).alias("body"))
    )

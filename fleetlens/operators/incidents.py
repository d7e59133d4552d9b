"""What happened around incidents: one timeline of all sources, and the consequences of failovers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import local_wall, status_is, ts_lit, utc_date
from fleetlens.operators import events
from fleetlens.sources.errorlog import errorlog_entries


def _signs(raw_events: DataFrame, job_runs: DataFrame, cluster_events: DataFrame, since=None, until=None) -> dict[str, tuple]:
    """Errors, failed jobs and cluster events: the source's rows, time and kind columns, and detail."""
    errors = events.events(raw_events, names=events.ERROR_EVENTS, since=since, until=until)
    return {
        "event": (errors, "event_time", "event_name", events.data(F.col("e"), "message")),
        "job": (job_runs.filter(status_is("last_run_status", "failed")), "last_run_time", "job_name", F.col("last_run_message")),
        "cluster": (cluster_events, "event_time", "event_type", F.col("message")),
    }


def _together(sources: dict[str, tuple]) -> DataFrame:
    """The rows of all sources that have a time, each once."""
    parts = [df.select("instance_name", F.col(time).alias("happened_at"), F.lit(source).alias("source"),
                       F.col(kind).alias("kind"), detail.alias("detail"))
             for source, (df, time, kind, detail) in sources.items()]
    return reduce(DataFrame.unionByName, parts).filter(F.col("happened_at").isNotNull()).distinct()


def incident_timeline(raw_events: DataFrame, log_lines: DataFrame, job_runs: DataFrame, cluster_events: DataFrame,
                      audit_events: DataFrame, start_local: str | None = None, end_local: str | None = None,
                      tz: str = "UTC") -> DataFrame:
    """Errors, error-log entries, failed jobs, cluster and audit events in one table, oldest first.

    Either end of the window may be left open; both ends are included.  Rows
    without a time are left out, and rows equal in every column appear once, so
    repeated captures of a job run show one failure.
    """
    since = events.local_instant(start_local, tz) if start_local else None
    until = events.local_instant(end_local, tz) if end_local else None
    rows = _together({
        **_signs(raw_events, job_runs, cluster_events, since, until),
        "errorlog": (errorlog_entries(log_lines), "log_date", "log_source", F.col("message")),
        "audit": (audit_events, "event_time", "action_id", F.lit(None).cast("string")),
    })
    if since is not None:
        rows = rows.filter(F.col("happened_at") >= ts_lit(since))
    if until is not None:
        rows = rows.filter(F.col("happened_at") <= ts_lit(until))
    return (rows.orderBy("happened_at")
            .select("instance_name", "happened_at", local_wall("happened_at", tz).alias("happened_local"), "source", "kind", "detail"))


def incident_detection(raw_events: DataFrame, job_runs: DataFrame, cluster_events: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """The incidents of each instance: errors, failed jobs and cluster events that follow each other closely.

    A sign at most ``gap_minutes`` after the one before it belongs to the same
    incident, however long that gets.  Signs are first joined within each UTC day
    and counted by kind; only these counts are ordered over all of an instance's
    time, so a busy instance never lands whole on one task.  ``main_kind`` is the
    most frequent kind, ties by the smallest.  Largest incidents first.
    """
    gap = gap_minutes * 60_000_000
    signs = (_together(_signs(raw_events, job_runs, cluster_events))
             .select("instance_name", "source", "kind", F.unix_micros("happened_at").alias("t"), utc_date("happened_at").alias("day")))
    in_day = Window.partitionBy("instance_name", "day").orderBy("t")
    silent = F.col("t") - F.lag("t").over(in_day)
    runs = (signs.withColumn("opens", F.when(silent.isNull() | (silent > gap), F.col("t")))
            .withColumn("run", F.max("opens").over(in_day))
            .groupBy("instance_name", "run", "source", "kind").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("last")))
    in_time = Window.partitionBy("instance_name").orderBy("run")
    silent = F.col("run") - F.max("last").over(in_time.rangeBetween(Window.unboundedPreceding, -1))
    kinds = (runs.withColumn("opens", F.when(silent.isNull() | (silent > gap), F.col("run")))
             .withColumn("start", F.max("opens").over(in_time.rangeBetween(Window.unboundedPreceding, 0)))
             .groupBy("instance_name", "start", "kind")
             .agg(F.max("last").alias("last"), F.sum("n").alias("n"),
                  *(F.sum(F.when(F.col("source") == s, F.col("n")).otherwise(0)).alias(s) for s in ("event", "job", "cluster"))))
    return (kinds.groupBy("instance_name", "start")
            .agg(F.max("last").alias("last"), F.sum("event").alias("errors"), F.sum("job").alias("failed_jobs"),
                 F.sum("cluster").alias("cluster_events"), F.min(F.struct(-F.col("n"), "kind"))["kind"].alias("main_kind"))
             .orderBy(F.desc(F.col("errors") + F.col("failed_jobs") + F.col("cluster_events")), "start")
             .select("instance_name", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                     "errors", "failed_jobs", "cluster_events", "main_kind"))


def failover_impact(cluster_events: DataFrame, raw_events: DataFrame, job_runs: DataFrame, minutes: int = 60) -> DataFrame:
    """Errors and failed job runs of the instance in the ``minutes`` before and after each failover.

    A failover meets what happened through the three stretches of ``minutes``
    that its surroundings touch, so a busy instance is spread over time and no
    range join is needed.  Failovers without consequences have counts of 0, and
    what lies near two failovers counts for both.
    """
    width = minutes * 60_000_000
    errors = events.distinct_rows(events.events(raw_events, names=events.ERROR_EVENTS), "instance_name", "event_time")
    runs = (job_runs.filter(status_is("last_run_status", "failed"))
            .select("instance_name", "job_name", "last_run_time").distinct())
    happened = (errors.select("instance_name", F.unix_micros("event_time").alias("t"), F.lit(True).alias("is_error"))
                .unionByName(runs.select("instance_name", F.unix_micros("last_run_time").alias("t"), F.lit(False).alias("is_error")))
                .withColumn("stretch", F.floor(F.col("t") / width)))
    key = ["id", "instance_name", "event_time", "node_name"]
    at = F.unix_micros("event_time")
    failovers = (cluster_events.filter((F.col("event_type") == "failover") & F.col("event_time").isNotNull())
                 .select(*key, at.alias("at"), F.explode(F.sequence(F.floor(at / width) - 1, F.floor(at / width) + 1)).alias("stretch")))
    before = (F.col("t") >= F.col("at") - width) & (F.col("t") < F.col("at"))
    after = (F.col("t") >= F.col("at")) & (F.col("t") < F.col("at") + width)
    count = lambda c: F.count_if(F.coalesce(c, F.lit(False)))
    return (failovers.join(happened, ["instance_name", "stretch"], "left").groupBy(*key)
            .agg(count(before & F.col("is_error")).alias("errors_before"), count(after & F.col("is_error")).alias("errors_after"),
                 count(before & ~F.col("is_error")).alias("failed_jobs_before"),
                 count(after & ~F.col("is_error")).alias("failed_jobs_after")))

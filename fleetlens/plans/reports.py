"""Multi-part reports: the fleet dashboard, the monthly HTML report and the incident report.

Each report is a ``dict`` of lazy DataFrames, one per section, sharing one
report time.  :func:`as_sections` folds any such report into one table of
``(section, position, row)`` with each row as JSON, for storage or display.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.common import K, fmt_utc
from fleetlens.operators import activity, capacity, dashboard, events, storage
from fleetlens.session import work_root


def as_sections(report: dict[str, DataFrame]) -> DataFrame:
    """One table ``(section, position, row)``; ``position`` follows each section's own order.

    Sections are small (counters or top-k results) or ordered results of
    snapshot operators; each keeps its order through a position taken from a
    monotonically increasing id, which needs no shuffle.
    """
    parts = []
    for name, df in report.items():
        parts.append(df.select(F.lit(name).alias("section"),
                               F.monotonically_increasing_id().alias("position"),
                               F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def dashboard_snapshot(backups: DataFrame, job_runs: DataFrame, cluster_events: DataFrame,
                       audit_events: DataFrame, db_size_daily: DataFrame, as_of) -> dict[str, DataFrame]:
    """The fleet dashboard: health counters, latest 50 backups, top 20 growth, latest 50 job runs."""
    return {
        "health_summary": dashboard.health_summary(backups, job_runs, cluster_events, audit_events, as_of),
        "latest_backups": dashboard.latest_backups(backups, 50),
        "top_db_growth": capacity.top_db_growth(db_size_daily, as_of, 20),
        "latest_job_runs": dashboard.latest_job_runs(job_runs, 50),
    }


# -- monthly HTML report -------------------------------------------------------------

def html_escape(c: Column) -> Column:
    """Text made safe inside an HTML cell: ``& < > "`` become entities."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def _cell_text(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "timestamp":
        c = fmt_utc(c, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(c.cast("string"), F.lit(""))


def html_table(df: DataFrame, order: list[Column]) -> DataFrame:
    """One row ``html``: ``df`` rendered as an HTML table, rows in ``order``; '' when empty.

    Every cell is escaped.  ``df`` is sorted by ``order`` (a range-partitioned
    sort, or a single partition after a top-k), so a monotonically increasing id
    numbers the rows in order without an unpartitioned window.  The rows are few
    by construction (counters and top-k sections, or one row per stale
    database), and are gathered only once they are rendered.
    """
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in df.columns) + "</tr>"
    tr = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), html_escape(_cell_text(df, c)), F.lit("</td>"))
                                   for c in df.columns], F.lit("</tr>"))
    ranked = df.orderBy(*order).select(F.monotonically_increasing_id().alias("pos"), tr.alias("tr"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tr"))), lambda x: x["tr"]), "")
    return ranked.agg(F.when(F.count(F.lit(1)) > 0,
                             F.concat(F.lit("<table>" + header), body, F.lit("</table>")))
                      .otherwise(F.lit("")).alias("html"))


def monthly_report(backups: DataFrame, job_runs: DataFrame, cluster_events: DataFrame,
                   audit_events: DataFrame, db_size_daily: DataFrame, as_of, n: int = 10) -> DataFrame:
    """The monthly report as ``(section_no, title, html)``: five sections, each an HTML table."""
    sections = [
        ("Summary (last 30 days)", dashboard.monthly_summary(backups, job_runs, cluster_events, audit_events, as_of),
         [F.lit(1)]),
        (f"Top {n} database growth (MB, 30 days)", capacity.top_db_growth(db_size_daily, as_of, n),
         [F.desc("growth_mb_30d"), F.asc("instance_name"), F.asc("database_name")]),
        ("Last failed jobs (30 days)", dashboard.last_failed_jobs(job_runs, as_of, n),
         [F.desc_nulls_last("last_failed_at"), F.asc("instance_name"), F.asc("job_name")]),
        ("Databases with stale backups", dashboard.stale_backup_summary(backups),
         [F.asc("instance_name"), F.asc_nulls_first("database_name")]),
        (f"Top {n} audit actions (30 days)", dashboard.top_audit_actions(audit_events, as_of, n),
         [F.desc("cnt"), F.asc("action_id")]),
    ]
    rendered = [html_table(df, order).select(F.lit(i).alias("section_no"), F.lit(title).alias("title"), "html")
                for i, (title, df, order) in enumerate(sections, start=1)]
    return reduce(DataFrame.unionByName, rendered)


# -- incident report -----------------------------------------------------------------

def latest_captures(snapshot: DataFrame) -> DataFrame:
    """Rows of each instance's latest capture: the snapshot's "now"."""
    newest = snapshot.groupBy("instance_name").agg(F.max("collected_at").alias("collected_at"))
    return snapshot.join(newest, K, "left_semi")


def incident_report(raw_events: DataFrame | None, activity_snap: DataFrame, databases: DataFrame,
                    files: DataFrame, as_of=None, start_local: str | None = None,
                    end_local: str | None = None, tz: str = "UTC",
                    event_store: DataFrame | None = None) -> dict[str, DataFrame]:
    """What happened in a window: ten sections.

    The three event sections (errors, CPU, CPU by database) use the window and
    share one parse of the events in it, checkpointed once; the seven snapshot
    sections show each instance's latest capture.  With ``event_store`` (see
    ``plans.capture.store_events``) the event sections read the stored parse of
    the window's days instead of the raw export.
    """
    start, end = events.incident_bounds(as_of, start_local, end_local, tz)
    if event_store is not None:
        ev = events.stored_events(event_store, since=start, until=end)
    else:
        work_root(raw_events.sparkSession)
        ev = events.events(raw_events, since=start, until=end).checkpoint(eager=True)
    act, dbs, fls = latest_captures(activity_snap), latest_captures(databases), latest_captures(files)
    return {
        "errors": events.errors_of(ev, tz),
        "cpu": events.cpu_of(ev, tz),
        "cpu_by_database": events.cpu_per_database_of(ev),
        "io_by_file": storage.io_by_file(fls, dbs),
        "io_by_drive": storage.io_by_drive(fls),
        "sessions": activity.session_counts(act),
        "requests": activity.active_requests(act, dbs),
        "waits": activity.top_request_waits(act),
        "blocked": activity.blocked_requests(act, dbs),
        "blocking_tree": activity.blocking_tree(act, dbs),
    }

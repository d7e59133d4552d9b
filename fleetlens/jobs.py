"""Ready-made jobs: read the exported tables from a folder and run one query.

Each function takes ``(spark, root)``, where ``root`` is the folder holding the
``<table>.parquet`` exports, plus the query's parameters as keywords.  When no
``as_of`` is given, the report time is the UTC midnight after the newest
observation in the query's inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import (activity, alerts, capacity, changes, cluster, collection, compliance, dashboard, events, incidents,
                                 inventory, maintenance, storage, workload)
from fleetlens.plans import capture, job_runs, logins, reports
from fleetlens.session import midnight_after_newest, new_run_folder
from fleetlens.sources import errorlog, repository
from fleetlens.sources.catalog import server_view
from fleetlens.sources.tables import read_table, stream_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    return server_view(_t(spark, root, "catalog_snap"), name)


def _central(spark, root):
    return (_t(spark, root, "backup_obs"), _t(spark, root, "job_obs"),
            _t(spark, root, "cluster_obs"), _t(spark, root, "audit_obs"))


def _central_as_of(b, j, c, a):
    return midnight_after_newest((b, "collected_at"), (j, "collected_at"),
                                 (c, "event_time"), (a, "event_time"))


# -- capacity ---------------------------------------------------------------

def db_growth(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Data-size growth of every database over the days before the report time."""
    df = _t(spark, root, "db_size_obs")
    return capacity.db_growth(df, as_of or midnight_after_newest((df, "collected_on")), days)


def top_db_growth(spark: SparkSession, root: str, as_of=None, n: int = 20, days: int = 30) -> DataFrame:
    """The fastest-growing databases of the fleet (20 by default, as on the dashboard)."""
    df = _t(spark, root, "db_size_obs")
    return capacity.top_db_growth(df, as_of or midnight_after_newest((df, "collected_on")), n, days)


# -- dashboard and monthly report ---------------------------------------------

def backup_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Backup state of every database at every capture: the dashboard's backup view."""
    return dashboard.backup_matrix(_t(spark, root, "backup_obs"))


def backup_age(spark: SparkSession, root: str) -> DataFrame:
    """Hours since each database's last full, differential and log backup at the database's latest capture."""
    return dashboard.backup_age(_t(spark, root, "backup_obs"))


def health_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row of fleet health counters: stale backups and failed jobs in 2 hours, cluster and audit events in a day."""
    b, j, c, a = _central(spark, root)
    return dashboard.health_summary(b, j, c, a, as_of or _central_as_of(b, j, c, a))


def monthly_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The fleet health counters over the rolling 30 days before the report time."""
    b, j, c, a = _central(spark, root)
    return dashboard.monthly_summary(b, j, c, a, as_of or _central_as_of(b, j, c, a))


def last_failed_jobs(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """Latest failure of each job that failed in the last 30 days, newest first."""
    j = _t(spark, root, "job_obs")
    return dashboard.last_failed_jobs(j, as_of or midnight_after_newest((j, "collected_at")), n)


def job_reliability(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Runs, failures and failed share of every job over the 30 days before the report time."""
    j = _t(spark, root, "job_obs")
    return dashboard.job_reliability(j, as_of or midnight_after_newest((j, "collected_at")), days)


def stale_backup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every database ever seen with a stale backup, with its latest check and backup times."""
    return dashboard.stale_backup_summary(_t(spark, root, "backup_obs"))


def top_audit_actions(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """The most frequent audit actions of the last 30 days."""
    a = _t(spark, root, "audit_obs")
    return dashboard.top_audit_actions(a, as_of or midnight_after_newest((a, "event_time")), n)


def latest_backups(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The most recently collected backup-state rows of the fleet."""
    return dashboard.latest_backups(_t(spark, root, "backup_obs"), n)


def latest_job_runs(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The most recently collected job-outcome rows of the fleet, of any status."""
    return dashboard.latest_job_runs(_t(spark, root, "job_obs"), n)


# -- alerts -----------------------------------------------------------------

def alert_stale_backups(spark: SparkSession, root: str, as_of=None, max_lines: int = 1000) -> DataFrame:
    """Alert content (0 or 1 row) for stale backups collected in the 2 hours before the report time."""
    b = _t(spark, root, "backup_obs")
    return alerts.alert_stale_backups(b, as_of or midnight_after_newest((b, "collected_at")), max_lines)


def alert_failed_jobs(spark: SparkSession, root: str, as_of=None, max_lines: int = 1000) -> DataFrame:
    """Alert content (0 or 1 row) for job failures collected in the 30 minutes before the report time."""
    j = _t(spark, root, "job_obs")
    return alerts.alert_failed_jobs(j, as_of or midnight_after_newest((j, "collected_at")), max_lines)


def alert_privilege_changes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Alert content (0 or 1 row) when any audit event arrived in the hour before the report time."""
    a = _t(spark, root, "audit_obs")
    return alerts.alert_privilege_changes(a, as_of or midnight_after_newest((a, "event_time")))


# -- snapshots: storage and activity -----------------------------------------

def io_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative I/O of every database file at each capture, busiest first."""
    return storage.io_by_file(_t(spark, root, "file_snap"), _t(spark, root, "database_snap"))


def file_io_deltas(spark: SparkSession, root: str) -> DataFrame:
    """I/O and latency of every database file since its previous capture."""
    return storage.file_io_deltas(_t(spark, root, "file_snap"), _t(spark, root, "database_snap"))


def io_by_drive(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative I/O per drive letter at each capture, busiest first."""
    return storage.io_by_drive(_t(spark, root, "file_snap"))


def database_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Settings and data, log and used-log sizes of each database at each capture."""
    return storage.database_baseline(_t(spark, root, "database_snap"), _t(spark, root, "file_snap"))


def active_requests(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The requests using most CPU at each capture, with the statement each one runs."""
    return activity.active_requests(_t(spark, root, "activity_snap"), _t(spark, root, "database_snap"), n)


def blocked_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests blocked by another session at each capture, longest wait first."""
    return activity.blocked_requests(_t(spark, root, "activity_snap"), _t(spark, root, "database_snap"))


def blocking_tree(spark: SparkSession, root: str, max_depth: int = 1000) -> DataFrame:
    """Blocking chains at each capture as a forest grown from the head blockers."""
    return activity.blocking_tree(_t(spark, root, "activity_snap"), _t(spark, root, "database_snap"),
                                  max_depth)


def blocking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Blocking per instance and day: captures, blocked requests, longest wait and top blocking login."""
    return activity.blocking_summary(_t(spark, root, "activity_snap"))


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, running sessions and user sessions at each capture."""
    return activity.session_counts(_t(spark, root, "activity_snap"))


def top_request_waits(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The wait types with most total wait time among current requests, per capture."""
    return activity.top_request_waits(_t(spark, root, "activity_snap"), n)


# -- captured events ----------------------------------------------------------

def _xe(spark, root):
    return _t(spark, root, "xe_raw")


def event_as_of(raw: DataFrame):
    """Default report time for event queries: the UTC midnight after the newest event stamp."""
    from pyspark.sql import functions as F

    from fleetlens.functions.xml import event_timestamp, raw_attribute
    opening_tag = F.substring_index("event_xml", ">", 1)
    stamps = raw.select(event_timestamp(raw_attribute(opening_tag, "timestamp")).alias("t"))
    return midnight_after_newest((stamps, "t"))


def event_shred(spark: SparkSession, root: str) -> DataFrame:
    """Eleven typed fields of every captured event, with its origin."""
    return events.event_shred(_xe(spark, root))


def _window_source(spark: SparkSession, root: str, event_store: str | None, as_of, start_local, end_local):
    """The event store, or the export where there is none, and the report time a window needs.

    With both ends of the window given, none is needed.  That of a store comes from its dates alone.
    """
    source = spark.read.parquet(event_store) if event_store else _xe(spark, root)
    if as_of is None and not (start_local and end_local):
        as_of = midnight_after_newest((source, "event_date")) if event_store else event_as_of(source)
    return source, as_of


def _window_events(spark: SparkSession, root: str, event_store: str | None, as_of, start_local, end_local,
                   tz: str, names=None) -> DataFrame:
    """The parsed events of an incident window, all or those of some names."""
    source, as_of = _window_source(spark, root, event_store, as_of, start_local, end_local)
    start, end = events.incident_bounds(as_of, start_local, end_local, tz)
    read = events.stored_events if event_store else events.events
    return read(source, names=names, since=start, until=end)


def incident_window(spark: SparkSession, root: str, as_of=None, start_local=None, end_local=None,
                    tz: str = "UTC", event_store: str | None = None) -> DataFrame:
    """The events of an incident window (default: the hour before the report time) with their local time.

    With ``event_store`` (a folder written by ``plans.capture.store_events``), this and the other
    window queries read only the window's days from the store, and parse nothing.
    """
    return events.incident_window_of(_window_events(spark, root, event_store, as_of, start_local, end_local, tz), tz)


def incident_errors(spark: SparkSession, root: str, as_of=None, start_local=None, end_local=None,
                    tz: str = "UTC", n: int = 1000, event_store: str | None = None) -> DataFrame:
    """The earliest errors, attentions and deadlocks of each instance in the incident window."""
    found = _window_events(spark, root, event_store, as_of, start_local, end_local, tz, events.ERROR_EVENTS)
    return events.errors_of(found, tz, n)


def cpu_timeline(spark: SparkSession, root: str, as_of=None, start_local=None, end_local=None,
                 tz: str = "UTC", event_store: str | None = None) -> DataFrame:
    """Process and idle CPU over time from scheduler-monitor records in the incident window."""
    found = _window_events(spark, root, event_store, as_of, start_local, end_local, tz, [events.CPU_EVENT])
    return events.cpu_of(found, tz)


def capture_slow_calls(spark: SparkSession, root: str, min_us: int = 500_000) -> DataFrame:
    """The health capture: every error and every completed call slower than half a second."""
    return events.capture_slow_calls(_xe(spark, root), min_us)


def capture_user_activity(spark: SparkSession, root: str, above_severity: int = 10) -> DataFrame:
    """The activity capture: every statement start and every error above severity 10."""
    return events.capture_user_activity(_xe(spark, root), above_severity)


def event_normalize(spark: SparkSession, root: str, as_of=None, history_path: str | None = None) -> DataFrame:
    """Event-history rows of the export, also appended to the event history.

    The history is a new folder under the work root unless ``history_path`` is
    given; events already stored there are skipped, and malformed rows are
    counted and logged.  The export is parsed once for both the load and the
    returned rows.
    """
    raw = _xe(spark, root)
    as_of = as_of or event_as_of(raw)
    parsed_all = capture.parsed_once(raw)
    rows = capture.event_history_rows(parsed_all, as_of).checkpoint(eager=True)
    capture.load_event_history(raw, history_path or os.path.join(new_run_folder(spark, "history"), "xe_events"),
                               as_of, parsed_all=parsed_all, rows=rows)
    return rows.select(*events.NORMALIZED_COLUMNS)


def xe_files(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The registry of captured event files per instance and session, with their event counts."""
    raw = _xe(spark, root)
    return events.xe_files(raw, as_of or event_as_of(raw))


# -- maintenance and workload ---------------------------------------------------

def user_databases(spark: SparkSession, root: str) -> DataFrame:
    """Online user databases at each capture: the targets of per-database maintenance."""
    return maintenance.user_databases(_t(spark, root, "database_snap"))


def index_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    """Fragmentation of every user-table index, heaps included, worst first."""
    return maintenance.index_fragmentation(_t(spark, root, "index_snap"))


def index_fragmentation_trend(spark: SparkSession, root: str) -> DataFrame:
    """How each user-table index's fragmentation moved across the index history, fastest first."""
    return maintenance.index_fragmentation_trend(_t(spark, root, "index_snap"))


def index_maintenance_plan(spark: SparkSession, root: str, low: float = 5, high: float = 30,
                           user_only: bool = True) -> DataFrame:
    """Reorganize and rebuild commands for fragmented indexes; nothing is executed."""
    return maintenance.index_maintenance_plan(_t(spark, root, "index_snap"), _t(spark, root, "database_snap"),
                                              low, high, user_only)


def stats_update_plan(spark: SparkSession, root: str) -> DataFrame:
    """The statistics-update script of each maintained database; nothing is executed."""
    return maintenance.stats_update_plan(_t(spark, root, "index_snap"), _t(spark, root, "database_snap"))


def query_regressions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Plans whose average duration rose most from one query-history interval to the next."""
    return workload.query_regressions(_t(spark, root, "querystore_snap"), n)


# -- error logs, repository and capture jobs --------------------------------------

def errorlog_scan(spark: SparkSession, root: str, n: int | None = None,
                  history_path: str | None = None) -> DataFrame:
    """Error-log entries newest first; they are also appended to the error-log history
    (a new folder under the work root unless ``history_path`` is given)."""
    lines = _t(spark, root, "errorlog_raw")
    capture.errorlog_history_append(
        lines, history_path or os.path.join(new_run_folder(spark, "history"), "audit_errorlog"))
    return errorlog.errorlog_scan(lines, n)


def errorlog_top_messages(spark: SparkSession, root: str, as_of=None, days: int = 7, n: int = 20) -> DataFrame:
    """Each instance's most frequent error-log messages of the week before the report time."""
    lines = _t(spark, root, "errorlog_raw")
    if as_of is None:
        stamps = lines.select(errorlog.entry_start_time("line").alias("t"))
        as_of = midnight_after_newest((stamps, "t"))
    return errorlog.errorlog_top_messages(lines, as_of, days, n)


def backup_history_scan(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Backup history from ``since`` to before ``until``; without bounds, all of it."""
    return repository.repository_scan(spark, root, "backup_obs", since, until)


def retention_purge(spark: SparkSession, root: str, as_of=None, days: int = 60,
                    out_folder: str | None = None) -> DataFrame:
    """Purge backup and job history older than ``days`` into new folders; return kept backups."""
    b, j = _t(spark, root, "backup_obs"), _t(spark, root, "job_obs")
    as_of = as_of or midnight_after_newest((b, "collected_at"), (j, "collected_at"))
    out = out_folder or new_run_folder(spark, "retention")
    kept_b = repository.write_new(repository.retention_purge(b, "collected_at", as_of, days),
                                  os.path.join(out, "backup_obs"))
    repository.write_new(repository.retention_purge(j, "collected_at", as_of, days), os.path.join(out, "job_obs"))
    return spark.read.schema(b.schema).parquet(kept_b)


def snapshot_append(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Append the database snapshot to its history twice; the second append writes nothing."""
    snap = _t(spark, root, "database_snap")
    path = history_path or os.path.join(new_run_folder(spark, "history"), "database_snap")
    repository.snapshot_append(snap, path, "database_snap")
    repository.snapshot_append(snap, path, "database_snap")
    return repository.read_history(spark, path, "database_snap").drop(repository.PARTITION)


def csv_export(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Export database baselines as CSV and read the export back with its schema."""
    db = _t(spark, root, "database_snap")
    rows = storage.database_baseline(db, _t(spark, root, "file_snap"))
    as_of = as_of or midnight_after_newest((db, "collected_at"))
    path = repository.csv_export(rows, folder or new_run_folder(spark, "exports"), "database_baseline", as_of)
    return repository.read_csv_export(spark, path, rows.schema)


def database_baseline_capture(spark: SparkSession, root: str, history_path: str | None = None,
                              export_folder: str | None = None, store: bool = True, csv: bool = True,
                              as_of=None) -> DataFrame:
    """The baseline capture: database baselines computed once, stored in history and exported as CSV."""
    db, files = _t(spark, root, "database_snap"), _t(spark, root, "file_snap")
    run = new_run_folder(spark, "baseline")
    return capture.database_baseline_capture(
        db, files, history_path or os.path.join(run, "database_baseline"),
        export_folder or os.path.join(run, "exports"),
        as_of or midnight_after_newest((db, "collected_at")), store, csv)


def index_stats_capture(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Append index statistics to the index history twice; each capture is stored once."""
    idx = _t(spark, root, "index_snap")
    path = history_path or os.path.join(new_run_folder(spark, "history"), "index_stats_snapshot")
    capture.index_stats_capture(idx, path)
    capture.index_stats_capture(idx, path)
    return repository.read_history(spark, path, "index_stats_snapshot").drop(repository.PARTITION)


# -- streams ------------------------------------------------------------------------

def _run_alert_stream(spark, root, table, spec_name, label, run_folder=None):
    from fleetlens.streaming import alerts as stream_alerts
    run, spec = run_folder or new_run_folder(spark, label), getattr(stream_alerts, spec_name)
    sink, history = os.path.join(run, "sink"), lambda: _t(spark, root, table)
    stream_alerts.start_alert_stream(stream_table(spark, root, table), history, spec, sink,
                                     os.path.join(run, "checkpoint"), available_now=True).awaitTermination()
    return stream_alerts.current_alerts(history(), spec, sink)


def stream_alert_stale_backups(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The stale-backup alert at every half-hour tick, over the backup history read as a stream."""
    return _run_alert_stream(spark, root, "backup_obs", "STALE_BACKUPS", "stale-backups", run_folder)


def stream_alert_failed_jobs(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The failed-job alert at every half-hour tick, over the job history read as a stream."""
    return _run_alert_stream(spark, root, "job_obs", "FAILED_JOBS", "failed-jobs", run_folder)


def stream_alert_privilege_changes(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The privilege-change alert at every half-hour tick, over audit events read as a stream."""
    return _run_alert_stream(spark, root, "audit_obs", "PRIVILEGE_CHANGES", "privilege-changes", run_folder)


def stream_event_capture(spark: SparkSession, root: str, profile: str = "health",
                         run_folder: str | None = None) -> DataFrame:
    """Continuous capture of arriving events into event-history rows under one capture profile."""
    from fleetlens.streaming import capture as stream_capture
    run = run_folder or new_run_folder(spark, f"capture-{profile}")
    sink = os.path.join(run, "xe_events")
    q = stream_capture.start_event_capture(stream_table(spark, root, "xe_raw"), sink,
                                           os.path.join(run, "checkpoint"), profile, available_now=True)
    q.awaitTermination()
    return stream_capture.captured_events(spark, sink)


# -- cluster health -------------------------------------------------------------------

def fci_health(spark: SparkSession, root: str) -> DataFrame:
    """The node hosting each clustered instance at each capture, from its failover events."""
    return cluster.fci_health(_t(spark, root, "database_snap"), _t(spark, root, "cluster_obs"))


def cluster_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The failover-cluster nodes seen for each instance."""
    return cluster.cluster_nodes(_t(spark, root, "cluster_obs"))


def health_capture(spark: SparkSession, root: str, history_root: str | None = None,
                   export_folder: str | None = None, store: bool = True, csv: bool = True,
                   as_of=None) -> DataFrame:
    """The health capture: cluster and replica health computed once, stored in history and exported as CSV.

    Returns the cluster health; the replicas' is in the history table ``health_hadr``.
    """
    db, run = _t(spark, root, "database_snap"), new_run_folder(spark, "health")
    return capture.health_capture(fci_health(spark, root), hadr_health(spark, root), history_root or run,
                                  export_folder or os.path.join(run, "exports"),
                                  as_of or midnight_after_newest((db, "collected_at")), store, csv)["health_fci"]


def cpu_by_database(spark: SparkSession, root: str, start=None, end=None, minutes: int = 60, n: int = 50) -> DataFrame:
    """Approximate CPU per database of cached statements last run in the hour before each capture, or in a given window."""
    return inventory.cpu_by_database(_view(spark, root, "plan_cache"), _t(spark, root, "database_snap"), start, end, minutes, n)


# -- reports ------------------------------------------------------------------------------

def dashboard_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The fleet dashboard as one table of sections: counters, latest backups, top growth, latest job runs."""
    b, j, c, a = _central(spark, root)
    s = _t(spark, root, "db_size_obs")
    as_of = as_of or _central_as_of(b, j, c, a)
    return reports.as_sections(reports.dashboard_snapshot(b, j, c, a, s, as_of))


def monthly_report(spark: SparkSession, root: str, as_of=None, n: int = 10) -> DataFrame:
    """The monthly report: five sections, each rendered as an HTML table."""
    b, j, c, a = _central(spark, root)
    s = _t(spark, root, "db_size_obs")
    return reports.monthly_report(b, j, c, a, s, as_of or _central_as_of(b, j, c, a), n)


def incident_report(spark: SparkSession, root: str, as_of=None, start_local=None, end_local=None,
                    tz: str = "UTC", event_store: str | None = None) -> DataFrame:
    """What happened in a window, as one table of ten sections.

    With ``event_store`` (a folder written by ``plans.capture.store_events``) the
    event sections read the stored parse of the window's days, not the export.
    """
    source, as_of = _window_source(spark, root, event_store, as_of, start_local, end_local)
    rep = reports.incident_report(None if event_store else source, _t(spark, root, "activity_snap"), _t(spark, root, "database_snap"),
                                  _t(spark, root, "file_snap"), as_of, start_local, end_local, tz,
                                  event_store=source if event_store else None)
    return reports.as_sections(rep)


def latest_snapshots(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest rows of the database snapshot history per instance, as a smoke check."""
    return repository.latest_snapshots(_t(spark, root, "database_snap"), n)


def baseline_drift(spark: SparkSession, root: str) -> DataFrame:
    """Database baselines compared with the previous capture of their instance."""
    return storage.baseline_drift(storage.database_baseline(_t(spark, root, "database_snap"),
                                                            _t(spark, root, "file_snap")))


def failover_history(spark: SparkSession, root: str) -> DataFrame:
    """Every failover of each instance, with the node it moved from and to."""
    return cluster.failover_history(_t(spark, root, "cluster_obs"))


def file_space(spark: SparkSession, root: str) -> DataFrame:
    """Size, used and free space of every database file at each capture, fullest first."""
    return storage.file_space(_t(spark, root, "file_snap"), _t(spark, root, "database_snap"))


# -- inventory ------------------------------------------------------------------

def instance_baseline(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of server properties for every capture."""
    return inventory.instance_baseline(_t(spark, root, "server_properties"))


def query_store_status(spark: SparkSession, root: str) -> DataFrame:
    """Query-history state of every user database at every capture."""
    return inventory.query_store_status(_t(spark, root, "database_snap"), _t(spark, root, "querystore_options"))


def user_table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics objects of user tables with their flags; tables are known from their indexes."""
    objects = _t(spark, root, "index_snap").withColumnRenamed("object_type", "type")
    return inventory.user_table_stats(_t(spark, root, "statistics"), objects)


def config_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every server setting with its running and configured value."""
    return inventory.config_baseline(_view(spark, root, "configurations"))


def security_config_audit(spark: SparkSession, root: str) -> DataFrame:
    """The seven settings that matter for security, with their running values."""
    return inventory.security_config_audit(_view(spark, root, "configurations"))


def security_principals(spark: SparkSession, root: str) -> DataFrame:
    """The principals that people and programs log in with."""
    return inventory.security_principals(_view(spark, root, "principals"))


def edition_features(spark: SparkSession, root: str) -> DataFrame:
    """Edition-specific features that each database uses."""
    return inventory.edition_features(_view(spark, root, "sku_features"), _t(spark, root, "database_snap"))


def top_memory_clerks(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The largest memory consumers of each instance at each capture."""
    return inventory.top_memory_clerks(_view(spark, root, "memory_clerks"), n)


def hadr_health(spark: SparkSession, root: str) -> DataFrame:
    """Role and synchronization health of each availability-group replica where the feature is on."""
    return inventory.hadr_health(_view(spark, root, "ag_replicas"), _t(spark, root, "server_properties"))


def server_policy_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each server compresses backups and keeps small queries serial."""
    return compliance.server_policy_check(_view(spark, root, "policy_facts"))


def database_policy_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each database creates and updates its statistics by itself."""
    return compliance.database_policy_check(_view(spark, root, "policy_facts"), _t(spark, root, "database_snap"))


def dropped_databases(spark: SparkSession, root: str) -> DataFrame:
    """User databases that disappeared from their instance, with last known size and full backup."""
    return storage.dropped_databases(_t(spark, root, "database_snap"), _t(spark, root, "file_snap"), _t(spark, root, "backup_obs"))


# -- fleet history ----------------------------------------------------------------

def event_store(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Every distinct event, parsed once into a store kept by UTC date that all window queries can read.

    The store is a new folder unless ``store_path`` is given.  The export is loaded
    twice, as after a retry; the second load finds everything stored.
    """
    raw = _xe(spark, root)
    path = store_path or os.path.join(new_run_folder(spark, "events"), "store")
    parsed = capture.parsed_once(raw)
    capture.store_events(raw, path, parsed)
    capture.store_events(raw, path, parsed)
    return events.stored_fields(events.stored_events(spark.read.parquet(path)))


def incident_timeline(spark: SparkSession, root: str, start_local=None, end_local=None, tz: str = "UTC") -> DataFrame:
    """Errors, error-log entries, failed jobs, cluster and audit events of the fleet in one timeline."""
    return incidents.incident_timeline(_xe(spark, root), _t(spark, root, "errorlog_raw"), _t(spark, root, "job_obs"),
                                       _t(spark, root, "cluster_obs"), _t(spark, root, "audit_obs"), start_local, end_local, tz)


def failover_impact(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Errors and failed jobs of the instance just before and just after each failover."""
    return incidents.failover_impact(_t(spark, root, "cluster_obs"), _xe(spark, root), _t(spark, root, "job_obs"), minutes)


def workload_digest(spark: SparkSession, root: str) -> DataFrame:
    """The statement shapes that cost the fleet most."""
    return workload.workload_digest(_xe(spark, root))


def collection_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Last arrival and longest silence of every feed of each instance."""
    return collection.collection_gaps(_t(spark, root, "backup_obs"), _t(spark, root, "job_obs"), _t(spark, root, "db_size_obs"),
                                      _t(spark, root, "database_snap"), as_of)


def db_size_forecast(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """The size each database will reach in ninety days if it keeps its trend."""
    return capacity.db_size_forecast(_t(spark, root, "db_size_obs"), as_of, days)


def setting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a server setting or property had, with the period it held."""
    return changes.setting_history(_view(spark, root, "configurations"), _t(spark, root, "server_properties"))


def replica_outages(spark: SparkSession, root: str) -> DataFrame:
    """When replicas were unhealthy, and how many cluster events fell into that time."""
    return changes.replica_outages(hadr_health(spark, root), _t(spark, root, "cluster_obs"))


def incident_detection(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """The incidents of each instance, as windows of errors, failed jobs and cluster events."""
    return incidents.incident_detection(_xe(spark, root), _t(spark, root, "job_obs"), _t(spark, root, "cluster_obs"), gap_minutes)


def job_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per finished job run, from the history in ``folder`` (a new one unless given).

    The observations are loaded twice, as after a retry; the second load writes nothing.
    """
    observations, folder = _t(spark, root, "job_obs"), folder or new_run_folder(spark, "job-runs")
    job_runs.load_job_runs(observations, folder)
    job_runs.load_job_runs(observations, folder)
    return job_runs.job_runs(spark, folder)


def login_review(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Which logins are used, since when and from how many hosts, from summaries kept at ``path`` (new unless given)."""
    path = path or new_run_folder(spark, "logins")
    logins.load_logins(_view(spark, root, "principals"), _t(spark, root, "activity_snap"), _xe(spark, root), path)
    return logins.login_review(spark, path)

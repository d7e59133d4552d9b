"""Hand-computed edge cases for the operators, on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import (activity, alerts, capacity, cluster, compliance, dashboard, inventory,
                                 maintenance, storage, workload)
from fleetlens.plans import reports
from fleetlens.schemas import schema
from fleetlens.sources import errorlog, fleet, repository

T0 = dt.datetime(2024, 1, 31, 0, 0)
AS_OF = "2024-01-31T00:00:00Z"
K = ("SRV\\A", T0)


def df(spark, name, rows):
    return spark.createDataFrame(rows, schema(name))


def test_db_growth_pairs_and_bounds(spark):
    d = dt.date
    rows = [("S", "a", d(2024, 1, 28), 100), ("S", "a", d(2024, 1, 29), 120), ("S", "a", d(2024, 1, 30), 110),
            ("S", "b", d(2024, 1, 30), 50),
            ("S", "c", d(2024, 1, 27), 100), ("S", "c", d(2024, 1, 28), None), ("S", "c", d(2024, 1, 29), 130),
            ("S", "c", d(2024, 1, 30), 135),
            ("S", "e", d(2023, 12, 31), 1), ("S", "e", d(2024, 1, 1), 5), ("S", "e", d(2024, 1, 2), 9),
            ("S", "a", d(2024, 1, 29), 120)]
    from decimal import Decimal
    rows = [(i, n, day, None if v is None else Decimal(v)) for i, n, day, v in rows]
    out = {r["database_name"]: float(r["growth_mb_30d"])
           for r in capacity.db_growth(df(spark, "db_size_obs", rows), AS_OF).collect()}
    # 2023-12-31 is 31 days before the as-of date and drops; 2024-01-01 (30 days) stays.
    assert out == {"a": 10.0, "b": 0.0, "c": 5.0, "e": 4.0}


def _backup(i, t, db, stale, last_log=None, model="FULL"):
    return (i, "SRV\\A", t, db, dt.datetime(2024, 1, 30, 1, 2, 3), None, last_log, model, stale)


def test_stale_alert_and_counters(spark):
    rows = [_backup(1, T0 - dt.timedelta(minutes=10), "db1", True),
            _backup(2, T0 - dt.timedelta(minutes=20), "db1", True),
            _backup(3, T0 - dt.timedelta(hours=2), "db1", True),
            _backup(4, T0, "db1", True),
            _backup(5, T0 - dt.timedelta(minutes=5), "db2", False)]
    b = df(spark, "backup_obs", rows)
    a = alerts.alert_stale_backups(b, AS_OF).collect()
    assert a[0]["n"] == 3
    assert a[0]["body"].split("\n")[0] == "SRV\\A.db1: FULL=2024-01-30 01:02 LOG="
    assert alerts.alert_stale_backups(b, "2024-03-01T00:00:00Z").count() == 0
    assert alerts.alert_stale_backups(b, AS_OF, max_lines=2).collect()[0]["body"].count("\n") == 1
    empty = [df(spark, n, []) for n in ("backup_obs", "job_obs", "cluster_obs", "audit_obs")]
    assert dashboard.health_summary(*empty, AS_OF).collect()[0].asDict() == {
        "stale_backups": 0, "failed_jobs_2h": 0, "cluster_events_24h": 0, "audit_events_24h": 0}
    assert dashboard.health_summary(b, *empty[1:], AS_OF).collect()[0]["stale_backups"] == 3


def test_backup_age_at_the_latest_capture(spark):
    t_old, t_new = T0 - dt.timedelta(days=1), T0
    log = dt.datetime(2024, 1, 30, 23, 0)
    rows = [_backup(1, t_old, "a", True),                                # an older capture
            _backup(2, t_new, "a", False, model=" full "),               # FULL without a log backup
            _backup(3, t_new, "a", False, model=" full "),               # a repeated capture
            _backup(4, t_new, "b", False, last_log=log, model="FULL"),
            _backup(5, t_new, "c", None, model=None),
            (6, "SRV\\B", t_old, "d", None, None, None, "SIMPLE", False)]
    out = {(r["instance_name"], r["database_name"]): r.asDict()
           for r in dashboard.backup_age(df(spark, "backup_obs", rows)).collect()}
    assert sorted(out) == [("SRV\\A", "a"), ("SRV\\A", "b"), ("SRV\\A", "c"), ("SRV\\B", "d")]
    a, b, c, d = (out[k] for k in sorted(out))
    full_age = (T0 - dt.datetime(2024, 1, 30, 1, 2, 3)).total_seconds() / 3600
    assert (a["recovery_model"], a["log_backup_missing"], a["last_full_age_hours"]) == ("FULL", True, full_age)
    assert (a["last_diff_age_hours"], a["last_log_age_hours"], a["is_stale"]) == (None, None, False)
    assert (b["log_backup_missing"], b["last_log_age_hours"]) == (False, 1.0)
    assert (c["recovery_model"], c["log_backup_missing"], c["is_stale"]) == (None, False, None)
    assert (d["collected_at"], d["last_full_age_hours"], d["log_backup_missing"]) == (t_old, None, False)


def test_stale_summary_keeps_greatest_model(spark):
    rows = [_backup(1, T0 - dt.timedelta(days=300), "db1", True, model="SIMPLE"),
            _backup(2, T0 - dt.timedelta(days=10), "db1", True, model="FULL"),
            _backup(3, T0, "db1", False, model="FULL")]
    r = dashboard.stale_backup_summary(df(spark, "backup_obs", rows)).collect()
    assert [(x["recovery_model"], x["last_checked"]) for x in r] == [("SIMPLE", T0 - dt.timedelta(days=10))]


def test_failed_job_status_forms(spark):
    t = T0 - dt.timedelta(minutes=5)
    rows = [(i, "SRV\\A", t, "<b>job</b>", s, t, "m") for i, s in
            enumerate(["Failed", "failed", "FAILED ", " Failed", None, "Succeeded"])]
    j = df(spark, "job_obs", rows)
    a = alerts.alert_failed_jobs(j, AS_OF).collect()[0]
    assert a["n"] == 4 and a["body"].split("\n")[0] == "SRV\\A: <b>job</b> @ 2024-01-30 23:55 - m"
    html = reports.monthly_report(df(spark, "backup_obs", []), j, df(spark, "cluster_obs", []),
                                  df(spark, "audit_obs", []), df(spark, "db_size_obs", []), AS_OF).collect()
    assert "&lt;b&gt;job&lt;/b&gt;" in html[2]["html"] and html[1]["html"] == ""


def test_job_reliability_counts_each_run_once(spark):
    from decimal import Decimal
    h = dt.timedelta(hours=1)
    r1, r2, r3 = T0 - 30 * h, T0 - 20 * h, T0 - 10 * h
    rows = [(1, "SRV\\A", T0 - 29 * h, "nightly", "In Progress", r1, None),
            (2, "SRV\\A", T0 - 28 * h, "nightly", " FAILED", r1, "m"),      # the same run, now failed
            (3, "SRV\\A", T0 - 27 * h, "nightly", None, r1, None),          # a later NULL is skipped
            (4, "SRV\\A", T0 - 19 * h, "nightly", "Succeeded", r2, None),
            (5, "SRV\\A", T0 - 9 * h, "nightly", "succeeded ", r3, None),
            (6, "SRV\\A", T0 - 8 * h, "nightly", None, None, None),         # names no run
            (7, "SRV\\A", T0 - dt.timedelta(days=31), "nightly", "Failed", T0 - dt.timedelta(days=31), None),
            (8, "SRV\\A", T0 - 5 * h, "Nightly", "Failed", r3, None),       # another job: case matters
            (9, "SRV\\A", T0 - 4 * h, "weekly", None, r2, None)]
    out = [r.asDict() for r in dashboard.job_reliability(df(spark, "job_obs", rows), AS_OF).collect()]
    assert [(r["job_name"], r["n_runs"], r["n_failed"], r["n_succeeded"], r["failed_pct"]) for r in out] == [
        ("Nightly", 1, 1, 0, Decimal("100.00")), ("nightly", 3, 1, 2, Decimal("33.33")),
        ("weekly", 1, 0, 0, Decimal("0.00"))]
    assert (out[1]["last_run_time"], out[1]["last_status"], out[1]["last_failed_at"]) == (r3, "succeeded ", r1)
    assert (out[2]["last_status"], out[2]["last_failed_at"]) == (None, None)


def test_top_audit_actions_null_group(spark):
    t = T0 - dt.timedelta(days=1)
    rows = [(1, "S", t, None), (2, "S", t, None), (3, "S", t, "N/A"), (4, "S", t, "lgif"), (5, "S", t, "LGIF")]
    out = [tuple(r) for r in dashboard.top_audit_actions(df(spark, "audit_obs", rows), AS_OF).collect()]
    assert out == [("N/A", 2), ("LGIF", 1), ("N/A", 1), ("lgif", 1)]


def test_index_plan_thresholds_and_quoting(spark):
    dbs = df(spark, "database_snap", [(*K, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER"),
                                      (*K, 6, "off", 150, 6, "OFFLINE", "FULL", "MULTI_USER")])
    frags = [4.99, 5.0, 30.0, 30.01, None]
    rows = [(*K, 5, "app", 10, "dbo", "a]b", "U", i + 1, f"ix{i}", "NONCLUSTERED", f, 100)
            for i, f in enumerate(frags)]
    rows += [(*K, 6, "off", 10, "dbo", "t", "U", 1, "ix", "CLUSTERED", 50.0, 1),
             (*K, 5, "app", 11, "dbo", "v", "V", 1, "ix", "CLUSTERED", 50.0, 1),
             (*K, 5, "app", 12, "dbo", "h", "U", 0, None, "HEAP", 50.0, 1)]
    idx = df(spark, "index_snap", rows)
    out = sorted((r["fragmentation"], r["action"], r["command"])
                 for r in maintenance.index_maintenance_plan(idx, dbs).collect())
    assert out == [(5.0, "REORGANIZE", "ALTER INDEX [ix1] ON [a]]b] REORGANIZE;"),
                   (30.0, "REORGANIZE", "ALTER INDEX [ix2] ON [a]]b] REORGANIZE;"),
                   (30.01, "REBUILD WITH (ONLINE=ON)", "ALTER INDEX [ix3] ON [a]]b] REBUILD WITH (ONLINE=ON);")]
    assert maintenance.index_maintenance_plan(idx, dbs, user_only=False).count() == 4
    plan = maintenance.stats_update_plan(idx, dbs).collect()
    assert [(r["database_name"], r["n_tables"], r["script"]) for r in plan] == [
        ("app", 2, "UPDATE STATISTICS [dbo].[a]]b] WITH RESAMPLE;\nUPDATE STATISTICS [dbo].[h] WITH RESAMPLE;\n")]
    frag = maintenance.index_fragmentation(idx).collect()
    assert len(frag) == 7 and frag[-1]["avg_fragmentation_in_percent"] is None


def test_index_fragmentation_trend_first_and_last_known(spark):
    def row(day, ix, frag, pages=100, name="", kind="U"):
        t = T0 + dt.timedelta(days=day)
        index_name = None if ix == 0 else (name or f"ix{ix}")
        return ("SRV\\A", t, 5, "app", 10, "dbo", "t", kind, ix, index_name, "NONCLUSTERED", frag, pages)
    rows = [row(0, 1, 10.0), row(2, 1, 20.0), row(2, 1, 20.0), row(4, 1, None, pages=300, name="renamed"),
            row(1, 2, 40.0),
            row(0, 3, None), row(1, 3, None),
            row(0, 0, 1.0), row(1, 0, 3.0),
            row(0, 7, 99.0, kind="V")]
    out = {r["index_id"]: r for r in maintenance.index_fragmentation_trend(df(spark, "index_snap", rows)).collect()}
    assert set(out) == {0, 1, 2, 3}
    one = out[1]
    assert (one["n_captures"], one["first_fragmentation"], one["last_fragmentation"]) == (3, 10.0, 20.0)
    assert (one["fragmentation_change"], one["change_per_day"], one["max_fragmentation"]) == (10.0, 5.0, 20.0)
    assert (one["index_name"], one["page_count"]) == ("renamed", 300)
    assert (out[2]["fragmentation_change"], out[2]["change_per_day"]) == (0.0, None)
    assert (out[3]["n_captures"], out[3]["first_fragmentation"], out[3]["fragmentation_change"]) == (2, None, None)
    assert (out[0]["index_name"], out[0]["change_per_day"]) == (None, 2.0)


def _request(sid, blocker, rid=0, cpu=0, text=None, s=0, e=-1, db=5):
    return (*K, sid, "login", "host", "app", db, "running", True, rid, db, blocker, "suspended", "SELECT",
            "LCK_M_X", None, 10, cpu, 0, 0, 0, 0, s, e, None, text)


def test_blocking_summary_per_day(spark):
    def a(t, sid, login, rid=None, blocker=None, wait=None):
        return ("SRV\\A", t, sid, login, "host", "app", 5, "running", True, rid, 5 if rid is not None else None,
                blocker, None, None, None, None, wait, 0, 0, 0, 0, 0, None, None, None, None)
    d1, d2 = T0, T0 + dt.timedelta(days=1)
    rows = [a(d1, 60, "idle_owner"),                                   # an idle session that blocks
            a(d1, 61, "u1", rid=0, blocker=60, wait=500),
            a(d1, 61, "u1", rid=0, blocker=60, wait=500),              # a copy counts once
            a(d1, 62, "u2", rid=0, blocker=450, wait=900),             # the blocker is absent: no login
            a(d1 + dt.timedelta(hours=1), 70, "zeta"), a(d1 + dt.timedelta(hours=1), 71, "alpha"),
            a(d1 + dt.timedelta(hours=1), 72, "u3", rid=0, blocker=70, wait=10),
            a(d1 + dt.timedelta(hours=1), 73, "u4", rid=0, blocker=71, wait=20),
            a(d1 + dt.timedelta(hours=2), 80, "u5", rid=0, blocker=0, wait=0),
            a(d2, 90, "u6", rid=0, blocker=0, wait=0)]
    out = [r.asDict() for r in activity.blocking_summary(df(spark, "activity_snap", rows)).collect()]
    assert [(r["day"], r["n_captures"], r["captures_with_blocking"], r["blocked_requests"],
             r["max_blocked_wait_ms"], r["top_blocker_login"], r["top_blocker_blocked"]) for r in out] == [
        (d1.date(), 3, 2, 4, 900, "alpha", 1), (d2.date(), 1, 0, 0, None, None, None)]


def test_statement_slices_and_session_database(spark):
    rows = [_request(51, 0, cpu=10, text="SELECT 1;SELECT 2", s=0, e=14),
            _request(52, 0, cpu=9, text="SELECT 1;SELECT 2", s=18, e=-1),
            _request(53, 0, cpu=8, text=None),
            _request(54, 0, cpu=7, text="a\U0001F600bc", s=0, e=2),
            _request(56, 0, cpu=5, text="a\U0001F600bc", s=0, e=4),
            _request(55, 0, cpu=6, text="a\U0001F600bc", s=4, e=-1)]
    dbs = df(spark, "database_snap", [(*K, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    out = {r["session_id"]: (r["stmt_text"], r["database_name"])
           for r in activity.active_requests(df(spark, "activity_snap", rows), dbs).collect()}
    assert out[51] == ("SELECT 1", "app") and out[52] == ("SELECT 2", "app") and out[53] == (None, "app")
    assert out[54][0] == "a\ufffd" and out[55][0] == "\ufffdbc" and out[56][0] == "a\U0001F600"


def test_blocking_forest(spark):
    pairs = [(51, 0), (60, 51), (61, 60), (70, 71), (71, 70), (80, 99)]
    rows = [_request(s, b) for s, b in pairs]
    other = [(("SRV\\B", T0) + r[2:]) for r in rows[:2]]
    a = df(spark, "activity_snap", rows + other)
    dbs = df(spark, "database_snap", [])
    tree = activity.blocking_tree(a, dbs).collect()
    got = sorted((r["instance_name"], r["session_id"], r["lvl"], r["path"]) for r in tree)
    assert got == [("SRV\\A", 51, 0, "SPID 51"), ("SRV\\A", 60, 1, "SPID 51 -> SPID 60"),
                   ("SRV\\A", 61, 2, "SPID 51 -> SPID 60 -> SPID 61"),
                   ("SRV\\B", 51, 0, "SPID 51"), ("SRV\\B", 60, 1, "SPID 51 -> SPID 60")]
    assert activity.blocked_requests(a, dbs).filter(F.col("instance_name") == "SRV\\A").count() == 5


def test_blocking_cycle_through_a_second_request_stops(spark):
    rows = [_request(66, 0, rid=0), _request(66, 89, rid=1), _request(89, 66)]
    tree = activity.blocking_tree(df(spark, "activity_snap", rows), df(spark, "database_snap", [])).collect()
    assert sorted((r["session_id"], r["request_id"], r["lvl"]) for r in tree) == [(66, 0, 0), (66, 1, 2), (89, 0, 1)]


def test_session_counts_count_sessions_once(spark):
    rows = [_request(51, 0, rid=0), _request(51, 0, rid=1), _request(52, 0)]
    rows[2] = rows[2][:7] + ("sleeping", False) + rows[2][9:]
    out = activity.session_counts(df(spark, "activity_snap", rows)).collect()[0]
    assert (out["sessions_total"], out["sessions_running"], out["user_sessions"]) == (2, 1, 1)


def test_file_io_deltas_between_captures(spark):
    h = dt.timedelta(hours=1)

    def f(t, file_id, reads, writes, stall_r, stall_w):
        return ("SRV\\A", t, 5, file_id, "ROWS", "d:\\a", 128, None, reads, writes, reads * 8192, writes * 8192,
                stall_r, stall_w, stall_r + stall_w)
    rows = [f(T0, 1, 100, 10, 500, 50),
            f(T0 + h, 1, 150, 10, 800, 50), f(T0 + h, 1, 150, 10, 800, 50),     # a copy of the capture
            f(T0 + 3 * h, 1, 40, 20, 100, 90),                                  # restarted in between
            f(T0 + h, 2, 7, 7, 7, 7)]                                           # only one capture
    dbs = df(spark, "database_snap", [("SRV\\A", T0 + h, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    out = [r.asDict() for r in storage.file_io_deltas(df(spark, "file_snap", rows), dbs)
           .orderBy("collected_at").collect()]
    assert [(r["collected_at"], r["prev_collected_at"], r["interval_sec"]) for r in out] == [
        (T0 + h, T0, 3600.0), (T0 + 3 * h, T0 + h, 7200.0)]
    first, second = out
    assert (first["reads"], first["writes"], first["bytes_read"], first["counters_reset"]) == (50, 0, 50 * 8192, False)
    assert (first["avg_read_ms"], first["avg_write_ms"], first["database_name"]) == (6.0, None, "app")
    assert (second["reads"], second["writes"], second["io_stall_read_ms"], second["counters_reset"]) == (
        40, 20, 100, True)
    assert (second["avg_read_ms"], second["avg_write_ms"], second["database_name"]) == (2.5, 4.5, None)


def test_database_baseline_sizes(spark):
    dbs = df(spark, "database_snap", [(*K, 1, "master", 150, 0, "ONLINE", "SIMPLE", "MULTI_USER"),
                                      (*K, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    files = df(spark, "file_snap", [(*K, 5, 1, "ROWS", "d:\\a", 16, None, 1, 1, 1, 1, 1, 1, 1),
                                    (*K, 9, 1, "ROWS", "D:\\b", 8, None, 2, 2, 2, 2, 2, 2, 2),
                                    (*K, 1, 1, "ROWS", "\\\\nas\\c", 8, None, 4, 4, 4, 4, 4, 4, 4)])
    r = storage.database_baseline(dbs, files).collect()
    assert [(x["database_id"], float(x["db_size_mb"]), x["log_size_mb"]) for x in r] == [(5, 0.13, None)]
    drives = {x["drive_letter"]: x["reads"] for x in storage.io_by_drive(files).collect()}
    assert drives == {"D": 3, "\\": 4}


def test_query_regressions_pair_only_adjacent_intervals(spark):
    rows = [(*K, 5, 1, 1, "q", 7, i, v) for i, v in [(1, 10.0), (2, 30.0), (4, 100.0), (5, 90.0)]]
    rows.append((*K, 3, 1, 1, "q", 7, 6, 500.0))
    out = [(r["interval_id"], r["delta_duration"])
           for r in workload.query_regressions(df(spark, "querystore_snap", rows)).collect()]
    assert out == [(2, 20.0), (5, -10.0)]


def test_errorlog_entries(spark):
    # Made-up log lines for the test.
    lines = ["junk before the first entry", "2024-01-02 17:47:32.57 Logon         Timeout expired.  \r",
             "\tError: 18456, Severity: 14, State: 8.", "", "2024-01-02 18:00:00.00 spid51 second\r\r",
             "2024-01-02 18:00:00.00 Server third"]
    rows = [("SRV\\A", "SRV%5CA/ERRORLOG", i + 1, s) for i, s in enumerate(lines)]
    rows.append(("SRV\\A", "SRV%5CA/ERRORLOG.1", 1, "   stack frame only"))
    out = errorlog.errorlog_entries(spark.createDataFrame(rows, schema("errorlog_raw")), block_lines=2)
    got = sorted((r["line_no"], r["log_source"], r["message"], r["log_date"]) for r in out.collect())
    assert got == [(2, "Logon", "Timeout expired.  \n\tError: 18456, Severity: 14, State: 8.\n",
                    dt.datetime(2024, 1, 2, 17, 47, 32, 570000)),
                   (5, "spid51", "second\r", dt.datetime(2024, 1, 2, 18)),
                   (6, "Server", "third", dt.datetime(2024, 1, 2, 18))]
    ordered = [r["line_no"] for r in errorlog.errorlog_scan(spark.createDataFrame(rows, schema("errorlog_raw")),
                                                            n=2).collect()]
    assert ordered == [5, 6]


def test_errorlog_top_messages_window_grouping_and_ties(spark):
    # Made-up log lines for the test; the report time is 2024-01-31 00:00 UTC, the window the 7 days before it.
    lines = ["2024-01-24 00:00:00.00 spid51      Login failed.",          # first instant of the window
             "2024-01-30 10:00:00.00 Logon       Login failed.",
             "\tdetail line, not part of the grouping",
             "2024-01-30 10:00:00.00 Backup      Login failed.",          # same time, later line: latest
             "2024-01-23 23:59:59.99 Server      Login failed.",          # before the window
             "2024-01-31 00:00:00.00 Server      Login failed.",          # at the report time: outside
             "2024-01-29 00:00:00.00 Server      Timeout expired.  ",
             "2024-01-28 00:00:00.00 Server      Timeout expired.",
             "2024-01-30 00:00:00.00 Server      Deadlock."]
    rows = [("SRV\\A", "SRV%5CA/ERRORLOG", i + 1, s) for i, s in enumerate(lines)]
    rows.append(("SRV\\B", "SRV%5CB/ERRORLOG", 1, "2024-01-25 00:00:00.00 Server      Login failed."))
    df = spark.createDataFrame(rows, schema("errorlog_raw"))
    out = errorlog.errorlog_top_messages(df, "2024-01-31T00:00:00Z", n=3).collect()
    got = [(r["instance_name"], r["message"], r["n_entries"], r["last_source"]) for r in out]
    assert got == [("SRV\\A", "Login failed.", 3, "Backup"),
                   ("SRV\\A", "Deadlock.", 1, "Server"),
                   ("SRV\\A", "Timeout expired.  ", 1, "Server"),
                   ("SRV\\B", "Login failed.", 1, "Server")]
    assert out[0]["first_seen"] == dt.datetime(2024, 1, 24) and out[0]["last_seen"] == dt.datetime(2024, 1, 30, 10)


def test_snapshot_append_is_idempotent(spark, tmp_root):
    snap = df(spark, "database_snap", [(*K, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER"),
                                       ("SRV\\B", T0, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    path = os.path.join(tmp_root, "h")
    assert repository.snapshot_append(snap, path, "database_snap") == 2
    assert repository.snapshot_append(snap, path, "database_snap") == 0
    more = df(spark, "database_snap", [(*K, 6, "new", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    assert repository.snapshot_append(more, path, "database_snap") == 0
    assert repository.read_history(spark, path, "database_snap").count() == 2


def test_retention_cutoff(spark):
    cutoff = T0 - dt.timedelta(days=60)
    b = df(spark, "backup_obs", [_backup(1, cutoff, "a", False), _backup(2, cutoff - dt.timedelta(seconds=1), "a", False)])
    assert [r["id"] for r in repository.retention_purge(b, "collected_at", AS_OF).collect()] == [1]


def test_fleet_consolidate_case_and_ties(spark, tmp_root):
    # A made-up topology document for the test.
    path = os.path.join(tmp_root, "instances.json")
    with open(path, "w") as f:
        f.write('{"central_repository": {"datasource": "central"},\n "clusters": [\n'
                '  {"name": "ZCL", "instances": ["srv\\\\a"]},\n  {"name": "ACL", "instances": ["SRV\\\\A"]}]}')
    b = df(spark, "backup_obs", [_backup(1, T0, "a", False), (2, "SRV\\B", T0, "b", None, None, None, None, None)])
    out = {r["id"]: r["cluster_name"] for r in fleet.fleet_consolidate(b, fleet.read_topology(spark, path)).collect()}
    assert out == {1: "ACL", 2: None}


def test_fci_health_as_of(spark):
    caps = df(spark, "database_snap", [("SRV\\A", T0 + dt.timedelta(days=d), 1, "m", 150, 0, "ONLINE", "FULL",
                                        "MULTI_USER") for d in range(4)])
    ev = df(spark, "cluster_obs", [(1, "SRV\\A", T0 + dt.timedelta(days=1), "failover", "NODE2", None),
                                   (2, "SRV\\A", T0 + dt.timedelta(days=2, hours=1), "failover", "NODE1", None),
                                   (3, "SRV\\A", T0 + dt.timedelta(days=3), "node_down", "NODE2", None)])
    out = [(r["collected_at"], r["active_node"]) for r in cluster.fci_health(caps, ev).orderBy("collected_at").collect()]
    assert [n for _, n in out] == [None, "NODE2", "NODE2", "NODE1"]


def test_failover_history_previous_node_within_and_across_days(spark):
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    ev = df(spark, "cluster_obs", [
        (1, "SRV\\A", T0 + h, "failover", "N1", None),
        (2, "SRV\\A", T0 + 2 * h, "failover", "N2", None),
        (4, "SRV\\A", T0 + 3 * d, "failover", "N3", "same instant, higher id"),
        (3, "SRV\\A", T0 + 3 * d, "failover", "N1", "same instant, lower id"),
        (5, "SRV\\A", T0 + 3 * d + h, "node_down", "N2", None),
        (6, "SRV\\A", None, "failover", "N9", None),
        (7, "SRV\\A", T0 + 4 * d, "failover", None, None),
        (8, "SRV\\B", T0 + 3 * d + 2 * h, "failover", "M1", None),
    ])
    out = {r["id"]: (r["from_node"], r["to_node"]) for r in cluster.failover_history(ev).collect()}
    assert out == {1: (None, "N1"), 2: ("N1", "N2"), 3: ("N2", "N1"), 4: ("N1", "N3"), 8: (None, "M1")}


def test_policies_fail_on_null_and_missing_facts(spark):
    facts = spark.createDataFrame(
        [("A", K[1], "BackupCompressionDefault", None, "1"), ("A", K[1], "CostThresholdForParallelism", None, "29"),
         ("B", K[1], "BackupCompressionDefault", None, None), ("B", K[1], "CostThresholdForParallelism", None, "100"),
         ("C", K[1], "CostThresholdForParallelism", None, "unknown"),
         ("A", K[1], "AutoCreateStatisticsEnabled", 5, "1"), ("A", K[1], "AutoUpdateStatisticsEnabled", 5, "1"), ("A", K[1], "AutoShrink", 5, "1"),
         ("A", K[1], "AutoCreateStatisticsEnabled", 6, "1"), ("A", K[1], "AutoShrink", 7, "0")],
        "instance_name string, collected_at timestamp, name string, database_id bigint, value string")
    got = {(r["instance_name"], r["policy"][:4]): r["passed"] for r in compliance.server_policy_check(facts).collect()}
    assert got == {("A", "Back"): True, ("A", "Cost"): False, ("B", "Back"): False, ("B", "Cost"): True, ("C", "Back"): False, ("C", "Cost"): False}
    dbs = df(spark, "database_snap", [("A", K[1], 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    verdict = lambda rules: {(r["database_id"], r["database_name"], r["policy"]): r["passed"]
                             for r in compliance.database_policy_check(facts, dbs, rules).collect()}
    assert verdict(None) == {(5, "app", "AutoStatistics"): True, (6, None, "AutoStatistics"): False, (7, None, "AutoStatistics"): False}
    added = compliance.rules(spark, [*compliance.DATABASE_RULES, ("NoShrink", "AutoShrink", "<>", "1")])
    assert {k[0]: v for k, v in verdict(added).items() if k[2] == "NoShrink"} == {5: False, 6: False, 7: True}
    with pytest.raises(ValueError, match="rules"):
        verdict(added.limit(0))


def test_inventory_from_properties(spark):
    props = spark.createDataFrame(
        [(*K, p, v) for p, v in [("ServerName", "SRV\\A"), ("EngineEdition", "3"), ("IsClustered", "1"),
                                 ("ComputerNamePhysicalNetBIOS", "NODE1"), ("MachineName", "SRV"),
                                 ("IsHadrEnabled", "1")]],
        "instance_name string, collected_at timestamp, property string, value string")
    base = inventory.instance_baseline(props).collect()[0]
    assert (base["engine_edition"], base["is_clustered"], base["node_name"]) == (3, True, "NODE1")
    fci = inventory.fci_health(props).collect()[0]
    assert (fci["active_node"], fci["machine_name"]) == ("NODE1", "SRV")
    replicas = spark.createDataFrame([(*K, "SRV2", "AG1", "PRIMARY", None), (*K, "SRV3", "AG1", None, None), ("other", K[1], "SRV2", "AG1", "PRIMARY", "HEALTHY")],
                                     "instance_name string, collected_at timestamp, name string, ag_name string, role_desc string, "
                                     "synchronization_health_desc string")
    h = inventory.hadr_health(replicas, props).collect()
    assert [(r["ag_name"], r["role_desc"], r["sync_health_desc"], r["replica_server_name"]) for r in h] == [("AG1", "PRIMARY", None, "SRV2")]
    assert inventory.cluster_nodes(None).count() == 0


def test_cpu_by_database_from_plan_cache(spark):
    at = lambda minute: dt.datetime(2024, 1, 30, 23, minute)
    plans = spark.createDataFrame([(K[0], at(50), "p1", 5, 1500, at(30)), (K[0], at(50), "p1", 5, 1500, at(30)), (K[0], at(50), "p2", None, 9000, at(40)),
                                   (K[0], at(50), "p3", 32767, 100, at(50)), (K[0], at(50), "p4", 5, 7, dt.datetime(2024, 1, 30, 22, 49))],
                                  "instance_name string, collected_at timestamp, name string, database_id bigint, total_worker_time bigint, "
                                  "last_execution_time timestamp")
    dbs = df(spark, "database_snap", [(K[0], at(50), 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    shown = lambda **window: [(r["database_name"], r["worker_time_ms_approx"]) for r in inventory.cpu_by_database(plans, dbs, **window)
                              .orderBy(F.desc("worker_time_ms_approx")).collect()]
    assert shown() == [("app", 1.5), (None, 0.1)]
    assert shown(start="2024-01-30T22:00:00Z", end="2024-01-30T23:30:00Z") == [("app", 1.507)]


def test_event_history_load_is_idempotent(spark, tmp_root):
    from fleetlens.plans import capture
    # Made-up events for the test; the last one is deliberately truncated.
    docs = ['<event name="rpc_completed" timestamp="2024-01-01T00:00:00Z"><data name="duration"><value>5000'
            '</value></data></event>', '<event name="attention" timestamp="2024-01-02T00:00:00Z"></event>',
            '<event name="attention" timestamp="2024-01-02T00:00:00Z"></ev']
    raw = spark.createDataFrame([("SRV\\A", "health_clone", "f.xml", i, d) for i, d in enumerate(docs)],
                                schema("xe_raw"))
    raw = raw.unionByName(raw)
    path = os.path.join(tmp_root, "xe_events")
    assert capture.load_event_history(raw, path, AS_OF) == (2, 2)
    assert capture.load_event_history(raw, path, AS_OF) == (0, 2)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 and stored.filter(F.col("duration_ms") == 5).count() == 1


def test_event_normalize_job_loads_history_once(spark, tmp_root):
    from conftest import data_dir
    from fleetlens import jobs
    from fleetlens.operators import events
    root, path = data_dir("sf0.001"), os.path.join(tmp_root, "xe_events")
    first = jobs.event_normalize(spark, root, history_path=path)
    as_of = first.first()["collected_at"]
    want = events.event_normalize(spark.read.parquet(os.path.join(root, "xe_raw.parquet")), as_of)
    assert first.columns == want.columns == events.NORMALIZED_COLUMNS
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    stored = spark.read.parquet(path).count()
    assert stored == first.count()
    jobs.event_normalize(spark, root, history_path=path).count()
    assert spark.read.parquet(path).count() == stored


def test_top_waits_from_waiting_tasks(spark):
    rows = [(*K, w, d) for w, d in [("LCK_M_X", 10), ("LCK_M_X", 30), ("CXPACKET", 35), ("SLEEP_TASK", 1)]]
    w = spark.createDataFrame(rows, "instance_name string, collected_at timestamp, wait_type string, "
                                    "wait_duration_ms bigint")
    out = [(r["wait_type"], r["waiting_tasks"], r["wait_duration_ms_sum"]) for r in
           activity.top_waits(w, n=2).orderBy(F.desc("wait_duration_ms_sum")).collect()]
    assert out == [("LCK_M_X", 2, 40), ("CXPACKET", 1, 35)]


def test_baseline_drift_against_previous_capture(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=7)
    dbs = df(spark, "database_snap", [("SRV\\A", t1, 5, "app", 150, 0, "ONLINE", "FULL", "MULTI_USER"),
                                      ("SRV\\A", t2, 5, "app", 150, 0, "ONLINE", "SIMPLE", "MULTI_USER"),
                                      ("SRV\\A", t2, 6, "new", 150, 0, "ONLINE", "FULL", "MULTI_USER")])
    files = df(spark, "file_snap", [("SRV\\A", t1, 5, 1, "ROWS", "d:\\a", 128, None, 0, 0, 0, 0, 0, 0, 0),
                                    ("SRV\\A", t2, 5, 1, "ROWS", "d:\\a", 256, None, 0, 0, 0, 0, 0, 0, 0)])
    out = {(r["collected_at"], r["database_id"]): r for r in
           storage.baseline_drift(storage.database_baseline(dbs, files)).collect()}
    assert out[(t1, 5)]["status"] == "new" and out[(t1, 5)]["prev_collected_at"] is None
    assert out[(t2, 5)]["status"] == "changed" and out[(t2, 5)]["changed_settings"] == ["recovery_model_desc"]
    assert float(out[(t2, 5)]["db_size_mb_change"]) == 1.0
    assert out[(t2, 6)]["status"] == "new" and out[(t2, 6)]["changed_settings"] == []


def test_alerts_per_instance(spark):
    t = T0 - dt.timedelta(minutes=10)
    rows = [_backup(1, t, "db1", True), _backup(2, t, "db2", True),
            (3, "SRV\\B", t, "db9", None, None, None, "FULL", True), _backup(4, t, "db3", False)]
    out = {r["instance_name"]: r for r in
           alerts.alert_stale_backups(df(spark, "backup_obs", rows), AS_OF, max_lines=1, per_instance=True).collect()}
    assert set(out) == {"SRV\\A", "SRV\\B"}
    assert out["SRV\\A"]["n"] == 2 and out["SRV\\A"]["body"].startswith("SRV\\A.db1:") and "\n" not in out["SRV\\A"]["body"]
    assert out["SRV\\B"]["subject"] == "[ALERT] Stale backups detected on SRV\\B"

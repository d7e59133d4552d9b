"""Periods, incidents, job runs and logins against plain Python, and loads in parts against loads at once."""

from collections import Counter, defaultdict
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import changes, events
from fleetlens.plans import job_runs, logins
from fleetlens.sources.catalog import server_view
from fleetlens.sources.repository import read_history
from fleetlens.sources.tables import read_table

from conftest import data_dir

def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_settings_keep_their_period_over_missing_captures(spark):
    # value by capture; None is a capture without a usable value
    captures = [(_at(1), "0"), (_at(1, 12), "0"), (_at(2), None), (_at(3), "0"), (_at(4), "5"), (_at(4, 6), "unknown"), (_at(5), "0")]
    rows = [("A", t, "XP_CmdShell" if i % 2 else "xp_cmdshell", v) for i, (t, v) in enumerate(captures)] + [("A", _at(4), "XP_CMDSHELL", "1")]
    settings = spark.createDataFrame(rows, "instance_name string, collected_at timestamp, name string, value_in_use string")
    properties = spark.createDataFrame([("A", _at(1), "Edition", "E")], "instance_name string, collected_at timestamp, property string, value string")
    got = [tuple(r)[1:] for r in changes.setting_history(settings, properties).orderBy("source", "first_seen").collect()]
    assert got == [("property", "edition", "E", None, _at(1), _at(1), 1, True),
                   ("setting", "xp_cmdshell", "0", None, _at(1), _at(3), 3, False),
                   ("setting", "xp_cmdshell", "5", "0", _at(4), _at(4), 1, False),
                   ("setting", "xp_cmdshell", "0", "5", _at(5), _at(5), 1, True)]


def test_outages_reach_from_the_healthy_capture_before_to_the_one_after(spark):
    states = [(1, "HEALTHY", "PRIMARY"), (2, "NOT_HEALTHY", "SECONDARY"), (3, None, "PRIMARY"), (4, "PARTIALLY_HEALTHY", "PRIMARY"), (6, "HEALTHY", None),
              (7, "HEALTHY", None), (8, "NOT_HEALTHY", None)]
    health = spark.createDataFrame([("A", _at(d), "g", role, s, "r") for d, s, role in states],
                                   "instance_name string, collected_at timestamp, ag_name string, role_desc string, sync_health_desc string, replica_server_name string")
    happened = [_at(1), _at(1), _at(5), _at(6), _at(6, 1), _at(7), _at(8), _at(9), None]
    cluster = spark.createDataFrame([("A", t) for t in happened] + [("B", _at(5))], "instance_name string, event_time timestamp")
    got = sorted(tuple(r)[3:] for r in changes.replica_outages(health, cluster).collect())
    assert got == [(_at(2), _at(6), 2, True, 4), (_at(8), None, 1, False, 2)]
    assert [r["cluster_events"] for r in changes.replica_outages(health, cluster.limit(0)).collect()] == [0, 0]


@pytest.mark.parametrize("folder,gap", [("sf0.001", 10), ("odd", 10), ("sf0.001", 300)])
def test_incidents_equal_signs_joined_one_by_one(spark, folder, gap):
    root, per = data_dir(folder), defaultdict(list)
    for r in jobs.incident_timeline(spark, root).filter(F.col("source").isin("event", "job", "cluster")).collect():
        per[r["instance_name"]].append((r["happened_at"], r["source"], r["kind"]))
    want = []
    for name, signs in per.items():
        signs.sort(key=lambda s: s[0])
        found = []
        for sign in signs:
            if not found or sign[0] - found[-1][-1][0] > dt.timedelta(minutes=gap):
                found.append([])
            found[-1].append(sign)
        for one in found:
            sources, kinds = Counter(s[1] for s in one), Counter(s[2] for s in one)
            want.append((name, one[0][0], one[-1][0], sources["event"], sources["job"], sources["cluster"],
                         min(kinds, key=lambda k: (-kinds[k], k.encode()))))
    got = [tuple(r) for r in jobs.incident_detection(spark, root, gap).collect()]
    assert sorted(got) == sorted(want)
    sizes = [sum(r[3:6]) for r in got]
    assert sizes == sorted(sizes, reverse=True)


def test_job_runs_loaded_in_parts_equal_those_loaded_at_once(spark, tmp_root):
    root = data_dir("odd")
    whole = jobs.job_history(spark, root, os.path.join(tmp_root, "whole"))
    seen = read_table(spark, root, "job_obs")
    parts = os.path.join(tmp_root, "parts")
    for part in (2, 0, 1, 0):
        loaded = job_runs.load_job_runs(seen.filter(F.col("id") % 3 == part), parts)
    assert (loaded.runs_written, loaded.quarantine_written) == (0, 0) and loaded.usable
    assert sorted(map(tuple, job_runs.job_runs(spark, parts).collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    bad = job_runs.quarantine(spark, parts)
    usable = ("failed", "succeeded", "retry", "canceled", "cancelled", "in progress")
    want = {r["id"] for r in seen.collect() if r["last_run_time"] is None or (r["last_run_status"] or "").strip(" ").lower() not in usable}
    assert sorted(r["id"] for r in bad.collect()) == sorted(want) and bad.filter("reason is null").isEmpty()


def test_later_observations_correct_a_stored_run(spark, tmp_root):
    schema = read_table(spark, data_dir("odd"), "job_obs").schema
    seen = lambda i, day, status, message: spark.createDataFrame([(i, "A", _at(day), "job", status, _at(1), message)], schema)
    for rows, want in [(seen(1, 1, "In Progress", "still running"), None), (seen(2, 2, " FAILED", "no"), (0, "no")),
                       (seen(4, 3, "succeeded", None), (1, None)), (seen(3, 3, "Retry", "tie"), (1, None))]:
        job_runs.load_job_runs(rows, tmp_root)
        got = job_runs.job_runs(spark, tmp_root).collect()
        assert [(r["run_status"], r["message"]) for r in got] == ([want] if want else [])
    assert job_runs.quarantine(spark, tmp_root) is None


def test_logins_equal_plain_python_and_load_day_by_day(spark, tmp_root):
    root = data_dir("sf0.001")
    principals, sessions, raw = (server_view(read_table(spark, root, "catalog_snap"), "principals"), read_table(spark, root, "activity_snap"),
                                 read_table(spark, root, "xe_raw"))
    uses, listed, can = defaultdict(list), defaultdict(set), set()
    for r in sessions.filter("is_user_process").collect():
        uses[r["instance_name"], r["login_name"].lower()].append((r["collected_at"], r["host_name"]))
    for r in events.event_shred(raw).filter("login_name is not null and event_time is not null").collect():
        uses[r["instance_name"], r["login_name"].lower()].append((r["event_time"], r["host_name"]))
    for r in principals.collect():
        listed[r["instance_name"], r["collected_at"]].add(r["name"].lower())
        if r["type"] in ("S", "U", "G"):
            can.add((r["instance_name"], r["name"].lower()))
    latest = {i: names for (i, t), names in sorted(listed.items())}
    want = {}
    for key in {*uses, *can}:
        times = [t for t, _ in uses.get(key, [])]
        want[key] = (key[1] in latest[key[0]] if key[0] in latest else None, min(times, default=None), max(times, default=None),
                     len({h.lower() for _, h in uses.get(key, []) if h is not None}))
    once = jobs.login_review(spark, root, os.path.join(tmp_root, "once"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in once.collect()} == want
    daily = os.path.join(tmp_root, "daily")
    for since, until in [(_at(10), _at(20)), (None, _at(2)), (_at(2), _at(10)), (_at(20), None), (_at(2), _at(10))]:
        logins.load_logins(principals, sessions, raw, daily, since, until)
    assert sorted(map(tuple, logins.login_review(spark, daily).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_health_capture_stores_both_kinds_of_health(spark, tmp_root):
    root = data_dir("sf0.001")
    jobs.health_capture(spark, root, history_root=tmp_root)
    stored = read_history(spark, os.path.join(tmp_root, "health_hadr"), "health_hadr")
    assert stored.count() == jobs.hadr_health(spark, root).count() > 0
    assert read_history(spark, os.path.join(tmp_root, "health_fci"), "health_fci").count() == jobs.fci_health(spark, root).count()

"""Timeline, failover impact, statement shapes and the event store against plain Python over whole tables."""

from collections import Counter, defaultdict
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.workload import statement_shape

from conftest import data_dir

ERRORS = ("error_reported", "attention", "deadlock")


def _failed(rows):
    return [r for r in rows if (r["last_run_status"] or "").strip(" ").lower() == "failed"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failover_impact_counts_what_lies_near(spark, folder):
    root = data_dir(folder)
    errors, runs = defaultdict(list), defaultdict(set)
    for r in jobs.event_shred(spark, root).filter(F.col("event_name").isin(*ERRORS) & F.col("event_time").isNotNull()).collect():
        errors[r["instance_name"]].append(r["event_time"])
    for r in _failed(spark.read.parquet(f"{root}/job_obs.parquet").collect()):
        if r["last_run_time"]:
            runs[r["instance_name"]].add((r["job_name"], r["last_run_time"]))
    hour = dt.timedelta(hours=1)
    want = {}
    for r in spark.read.parquet(f"{root}/cluster_obs.parquet").filter("event_type = 'failover' and event_time is not null").collect():
        t, ran = r["event_time"], [x for _, x in runs[r["instance_name"]]]
        near = lambda times: (sum(t - hour <= x < t for x in times), sum(t <= x < t + hour for x in times))
        want[r["id"]] = near(errors[r["instance_name"]]) + near(ran)
    got = {r["id"]: tuple(r)[4:] for r in jobs.failover_impact(spark, root).collect()}
    assert got == want


def test_timeline_has_every_source_once_and_keeps_to_its_window(spark):
    root = data_dir("sf0.001")
    rows = jobs.incident_timeline(spark, root).collect()
    assert len(rows) == len(set(rows)) and [r["happened_at"] for r in rows] == sorted(r["happened_at"] for r in rows)
    per = Counter(r["source"] for r in rows)
    failed = {(r["instance_name"], r["last_run_time"], r["job_name"], r["last_run_message"])
              for r in _failed(spark.read.parquet(f"{root}/job_obs.parquet").collect()) if r["last_run_time"]}
    audits = spark.read.parquet(f"{root}/audit_obs.parquet").select("instance_name", "event_time", "action_id").distinct().count()
    assert per["job"] == len(failed) and per["audit"] == audits and set(per) == {"event", "errorlog", "job", "cluster", "audit"}
    start, end = dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 12, 9)
    some = jobs.incident_timeline(spark, root, start_local=start.isoformat(), end_local=end.isoformat(), tz="Europe/Warsaw").collect()
    assert some and Counter(r["happened_at"] for r in some) == Counter(
        r["happened_at"] for r in rows if start - dt.timedelta(hours=1) <= r["happened_at"] <= end - dt.timedelta(hours=1))


def test_statement_shape_drops_literals(spark):
    texts = {"SELECT * FROM T1 WHERE a = 'it''s 5'\r\n AND b=42": "select * from t1 where a = ? and b=?",
             " exec p @p1=7, 'open": "exec p @p1=?, ?", "x 12ab 3.5 #9": "x ?ab ?.? #9", "": "", None: None,
             "'" + "a''" * 50_000 + "' b": "? b"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["s"] for r in df.select("t", statement_shape(F.col("t")).alias("s")).collect()} == texts


def test_digest_covers_every_call(spark):
    root = data_dir("sf0.001")
    calls = jobs.event_normalize(spark, root).filter(F.col("event_name").isin("rpc_completed", "sql_batch_completed"))
    rows = jobs.workload_digest(spark, root).collect()
    assert sum(r["calls"] for r in rows) == calls.count()
    stored = jobs.event_store(spark, root).filter(F.col("event_name").isin("rpc_completed", "sql_batch_completed"))
    per = defaultdict(list)
    for r in stored.select(statement_shape(F.col("sql_text")).alias("s"), "duration_us").collect():
        if r["duration_us"] is not None:
            per[r["s"]].append(r["duration_us"])
    for r in rows:
        times = sorted(per[r["statement_shape"]])
        assert r["total_duration_us"] == (sum(times) if times else None)
        assert r["p95_duration_us"] == (times[(95 * len(times) + 99) // 100 - 1] if times else None)


def test_event_store_loads_once(spark, tmp_root):
    root = data_dir("sf0.001")
    shredded = jobs.event_shred(spark, root)
    stored = jobs.event_store(spark, root, store_path=os.path.join(tmp_root, "store"))
    assert stored.count() == shredded.count()
    assert stored.select(shredded.columns).exceptAll(shredded).isEmpty()

"""Streams: every closed tick equals the batch alert, restarts lose and repeat nothing."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import alerts
from fleetlens.schemas import schema
from fleetlens.sources.tables import stream_table
from fleetlens.streaming import alerts as stream_alerts
from fleetlens.streaming import capture as stream_capture

from conftest import data_dir


def test_every_tick_equals_the_batch_alert(spark, tmp_root):
    root = data_dir("sf0.001")
    stream = jobs.stream_alert_stale_backups(spark, root, run_folder=os.path.join(tmp_root, "s")).collect()
    assert stream
    backups = spark.read.parquet(f"{root}/backup_obs.parquet")
    for row in stream[:5] + stream[-5:]:
        as_of = row["as_of"].replace(tzinfo=dt.timezone.utc)
        batch = alerts.alert_stale_backups(backups, as_of).collect()
        assert batch and (batch[0]["n"], batch[0]["body"]) == (row["n"], row["body"])


def _backup_rows(spark, times):
    rows = [(i, "SRV\\A", t, "db1", None, None, None, "FULL", True) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, schema("backup_obs"))


def _run(spark, folder, table, spec, sink, checkpoint):
    read = lambda: spark.read.schema(schema(table)).parquet(os.path.join(folder, f"{table}.parquet"))
    stream_alerts.start_alert_stream(stream_table(spark, folder, table), read, spec, sink, checkpoint, available_now=True).awaitTermination()
    return read()


def test_each_tick_is_written_once_when_it_closes(spark, tmp_root):
    inp, sink, ck = (os.path.join(tmp_root, n) for n in ("in", "sink", "ck"))
    shown = lambda df: sorted((r["as_of"].strftime("%H:%M"), r["n"]) for r in df.collect())
    # the clock moves on by rows that alert nobody, too
    for minutes, stale, closed in [((10,), True, []), ((20,), True, []), ((65,), False, [("10:30", 2)]),
                                   ((135,), False, [("10:30", 2), ("11:00", 2), ("11:30", 2), ("12:00", 2)])]:
        rows = _backup_rows(spark, [dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=m) for m in minutes])
        rows.withColumn("is_stale", F.lit(stale)).withColumn("id", F.lit(minutes[0]).cast("bigint")).write.mode("append").parquet(
            os.path.join(inp, "backup_obs.parquet"))
        for _ in range(2):  # a restart without new rows changes nothing
            history = _run(spark, inp, "backup_obs", stream_alerts.STALE_BACKUPS, sink, ck)
        assert shown(stream_alerts.emitted_alerts(spark, sink)) == closed
        n = 1 if minutes == (10,) else 2
        assert shown(stream_alerts.current_alerts(history, stream_alerts.STALE_BACKUPS, sink)) == [(t, n) for t in ("10:30", "11:00", "11:30", "12:00")]


def test_a_batch_repeated_after_a_crash_writes_only_what_is_missing(spark, tmp_root):
    inp, sink = os.path.join(tmp_root, "in"), os.path.join(tmp_root, "sink")
    _backup_rows(spark, [dt.datetime(2024, 1, 1, 10, 10), dt.datetime(2024, 1, 2)]).write.parquet(os.path.join(inp, "backup_obs.parquet"))
    for checkpoint in ("one", "two"):  # a lost checkpoint repeats every batch
        _run(spark, inp, "backup_obs", stream_alerts.STALE_BACKUPS, sink, os.path.join(tmp_root, checkpoint))
    assert stream_alerts.emitted_alerts(spark, sink).count() == 4


@pytest.mark.parametrize("table,spec,batch_alert", [
    ("job_obs", stream_alerts.FAILED_JOBS, alerts.alert_failed_jobs), ("audit_obs", stream_alerts.PRIVILEGE_CHANGES, alerts.alert_privilege_changes)])
def test_restart_loses_and_repeats_no_alert(spark, tmp_root, table, spec, batch_alert):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    inp, sink = os.path.join(tmp_root, "in"), os.path.join(tmp_root, "sink")
    for part in (F.col(spec.time_col) < F.lit(dt.datetime(2024, 1, 16)), F.col(spec.time_col) >= F.lit(dt.datetime(2024, 1, 16))):
        src.filter(part).write.mode("append").parquet(os.path.join(inp, f"{table}.parquet"))
        history = _run(spark, inp, table, spec, sink, os.path.join(tmp_root, "ck"))
    got = stream_alerts.current_alerts(history, spec, sink).collect()
    written = [r["as_of"] for r in stream_alerts.emitted_alerts(spark, sink).collect()]
    assert len(written) == len(set(written)) and len(written) >= len(got) - 4
    seen = {r["t"] for r in stream_alerts.matching_rows(src, spec).collect()}
    half_hour = dt.timedelta(minutes=30)
    first = lambda t: t.replace(minute=t.minute // 30 * 30, second=0, microsecond=0) + half_hour
    assert {r["as_of"] for r in got} == {first(t) + i * half_hour for t in seen for i in range(spec.lookback // half_hour)}
    for row in got[:3] + got[-3:]:
        batch = batch_alert(src, row["as_of"].replace(tzinfo=dt.timezone.utc)).first()
        assert (batch["n"], batch["body"]) == (row["n"], row["body"])


def test_capture_restart_writes_each_event_once(spark, tmp_root):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/xe_raw.parquet")
    inp = os.path.join(tmp_root, "in")
    raw.write.parquet(os.path.join(inp, "xe_raw.parquet"))
    sink, ck = os.path.join(tmp_root, "events"), os.path.join(tmp_root, "c")
    stream_capture.start_event_capture(stream_table(spark, inp, "xe_raw"), sink, ck, "activity",
                                       available_now=True).awaitTermination()
    # The same file read a second time arrives later: its events must not repeat.
    raw.limit(50).write.mode("append").parquet(os.path.join(inp, "xe_raw.parquet"))
    stream_capture.start_event_capture(stream_table(spark, inp, "xe_raw"), sink, ck, "activity",
                                       available_now=True).awaitTermination()
    got = stream_capture.captured_events(spark, sink)
    from fleetlens.operators import events
    want = events.capture_user_activity(raw)
    assert got.count() == want.count()
    assert got.select("event_time", "event_name", "sql_text").exceptAll(
        want.select("event_time", "event_name", "sql_text")).count() == 0


@pytest.mark.parametrize("profile,limit", [("health", 30), ("activity", 5)])
def test_events_are_stored_in_time_batch_after_batch(spark, tmp_root, profile, limit):
    inp, sink = os.path.join(tmp_root, "xe_raw.parquet"), os.path.join(tmp_root, "events")
    event = '<event name="error_reported" timestamp="2024-01-{:02d}T10:00:00Z"><data name="severity"><value>16</value></data></event>'
    arrive = lambda i: spark.createDataFrame([("A", "s", "f", i, event.format(i % 28 + 1))], schema("xe_raw")).coalesce(1).write.mode("append").parquet(inp)
    arrive(0)
    query = stream_capture.start_event_capture(stream_table(spark, tmp_root, "xe_raw"), sink, os.path.join(tmp_root, "ck"), profile)
    try:
        delays = []
        for i in range(1, 5 if profile == "health" else 25):
            arrive(i)
            start = time.monotonic()
            while stream_capture.captured_events(spark, sink).count() < i + 1:
                assert query.isActive and time.monotonic() - start < 60
                time.sleep(0.1)
            delays.append(time.monotonic() - start)
    finally:
        query.stop()
    # the first batches start the workers and compile the plan
    assert max(delays[2:]) < limit, delays

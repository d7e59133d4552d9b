"""Results leave nothing out and repeat nothing: whole histories, restarted log files, exact read-backs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.functions.xml import is_well_formed, parse_event
from fleetlens.operators import activity, storage
from fleetlens.plans import capture
from fleetlens.schemas import schema
from fleetlens.sources import repository

from conftest import data_dir

T = dt.datetime(2024, 1, 10)


def test_backup_history_is_whole_without_bounds(spark):
    raw = spark.read.parquet(os.path.join(data_dir(), "backup_obs.parquet"))
    assert jobs.backup_history_scan(spark, data_dir()).count() == raw.count()


def test_backup_age_covers_every_named_database(spark):
    raw = spark.read.parquet(os.path.join(data_dir(), "backup_obs.parquet"))
    key = ["instance_name", "database_name"]
    want = raw.filter("database_name is not null").select(*key).distinct()
    got = jobs.backup_age(spark, data_dir()).select(*key).distinct()
    assert got.count() == want.count() and want.exceptAll(got).isEmpty()


def _log(spark, lines):
    return spark.createDataFrame([("SRV\\A", "ERRORLOG", i, line) for i, line in enumerate(lines, 1)], schema("errorlog_raw"))


def test_errorlog_history_keeps_restarted_files_and_growing_entries(spark, tmp_root):
    path = os.path.join(tmp_root, "history")
    first = _log(spark, ["2024-01-10 01:00:00.00 Server started"])
    grown = _log(spark, ["2024-01-10 01:00:00.00 Server started", "\tmore detail"])
    restarted = _log(spark, ["2024-01-11 02:00:00.00 Server started again", "2024-01-11 02:00:01.00 Server ready"])
    assert [capture.errorlog_history_append(x, path) for x in (first, first, grown, grown, restarted, restarted)] == [1, 0, 1, 0, 2, 0]
    got = {r["message"] for r in capture.errorlog_history(spark, path).collect()}
    assert got == {"started\n\tmore detail", "started again", "ready"}


def test_errorlog_times_do_not_shift_in_a_zone_that_skips_them(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from fleetlens.sources.errorlog import errorlog_entries
        row = errorlog_entries(_log(spark, ["2024-03-10 02:30:00.00 Server x"])).select(F.unix_seconds("log_date")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()


def test_csv_export_reads_back_exactly(spark, tmp_root):
    rows = [('a "quoted" name',), ("two\nlines",), ("",), (None,), ("a,b",), (" blanks ",)]
    df = spark.createDataFrame(rows, "name string").withColumn("n", F.lit(1))
    back = repository.read_csv_export(spark, repository.csv_export(df, tmp_root, "names", T), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize("xml,ok", [
    ('<event name="x"></event>', True), ('<event name="x"></event> <!-- end -->\n', True), ('<event name="x"/>', True),
    ('<event name="x"></event>junk', False), ('<event name="x"></event><event', False), ('<event name="x">', False),
    ('<event name="x"></event><event name="y"></event>', False), ('<event></event>junk</event>', False), ('<event/><other/>', False),
    ('<event name="x"></event><!-- </event> -->', True), ('<?xml version="1.0" encoding="utf-8"?>\n<event name="x"/>', True),
    (' <?xml version="1.0"?><event/>', False), ('<other/>', False), ("", False), (None, False), ('<event name="x" name="y"/>', False)])
def test_only_one_whole_event_counts(spark, xml, ok):
    df = spark.createDataFrame([(xml,)], "event_xml string")
    assert df.select(F.inline(F.array(F.struct(parse_event("event_xml").alias("e"))))).filter(is_well_formed(F.col("e"))).count() == ok


def _request(session, blocker):
    row = dict.fromkeys(schema("activity_snap").names)
    row.update(instance_name="SRV\\A", collected_at=T, session_id=session, login_name="u", session_database_id=5, session_status="running",
               is_user_process=True, request_id=0, request_database_id=5, blocking_session_id=blocker)
    return tuple(row.values())


def test_a_blocking_chain_may_be_exactly_as_deep_as_allowed(spark):
    chain = spark.createDataFrame([_request(51, 0), _request(52, 51), _request(53, 52)], schema("activity_snap"))
    databases = spark.createDataFrame([], schema("database_snap"))
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    assert activity.blocking_tree(chain, databases, max_depth=2).count() == 3
    with pytest.raises(Exception, match="(?i)recursion"):
        activity.blocking_tree(chain, databases, max_depth=1).collect()
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == limit


def test_a_database_missing_from_one_capture_is_not_new(spark):
    days = [T + dt.timedelta(days=i) for i in range(3)]
    snap = lambda t, i, name: ("SRV\\A", t, i, name, 150, 0, "ONLINE", "FULL", "MULTI_USER")
    databases = spark.createDataFrame([snap(days[0], 5, "a"), snap(days[0], 6, "b"), snap(days[1], 6, "b"), snap(days[2], 5, "a")],
                                      schema("database_snap"))
    files = spark.createDataFrame([("SRV\\A", days[1], 6, 1, "ROWS", "d:\\b", 256, None, 0, 0, 0, 0, 0, 0, 0)], schema("file_snap"))
    drift = {(r["collected_at"], r["database_id"]): r["status"]
             for r in storage.baseline_drift(storage.database_baseline(databases, files)).collect()}
    assert drift == {(days[0], 5): "new", (days[0], 6): "new", (days[1], 6): "same", (days[2], 5): "same"}
    gone = storage.dropped_databases(databases, files, spark.createDataFrame([], schema("backup_obs"))).collect()
    assert [(r["database_name"], r["last_seen"], r["captures_missed"], float(r["last_size_mb"]), r["last_full"]) for r in gone] == [
        ("b", days[1], 1, 2.0, None)]

"""Reports are exactly the union of their sections' queries."""

import json

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import reports

from conftest import data_dir


def _section_rows(report, name):
    return [json.loads(r["row"]) for r in report.filter(F.col("section") == name).orderBy("position").collect()]


def test_dashboard_sections_equal_their_queries(spark):
    root = data_dir("sf0.01")
    dash = jobs.dashboard_snapshot(spark, root)
    assert _section_rows(dash, "health_summary") == [json.loads(r) for r in
                                                     jobs.health_summary(spark, root).toJSON().collect()]
    for section, fn in [("latest_backups", jobs.latest_backups), ("latest_job_runs", jobs.latest_job_runs),
                        ("top_db_growth", jobs.top_db_growth)]:
        want = [json.loads(r) for r in fn(spark, root).toJSON().collect()]
        assert _section_rows(dash, section) == want, section
    assert {r["section"] for r in dash.select("section").distinct().collect()} == {
        "health_summary", "latest_backups", "top_db_growth", "latest_job_runs"}


def test_monthly_report_has_five_sections(spark):
    out = jobs.monthly_report(spark, data_dir("sf0.01")).orderBy("section_no").collect()
    assert [r["section_no"] for r in out] == [1, 2, 3, 4, 5]
    assert out[0]["html"].startswith("<table><tr><th>stale_backups_30d</th>")
    assert out[1]["html"].count("<tr>") == 11
    assert "<script" not in "".join(r["html"] for r in out)


def test_incident_report_sections(spark):
    root = data_dir("sf0.01")
    rep = jobs.incident_report(spark, root)
    sections = {r["section"]: r["count"] for r in rep.groupBy("section").count().collect()}
    assert {"errors", "io_by_file", "io_by_drive", "sessions", "requests", "waits", "blocked",
            "blocking_tree"} <= set(sections)
    act = spark.read.parquet(f"{root}/activity_snap.parquet")
    latest = act.groupBy("instance_name").agg(F.max("collected_at").alias("collected_at"))
    assert sections["sessions"] == latest.count()
    assert _section_rows(rep, "errors") == [json.loads(r) for r in
                                            jobs.incident_errors(spark, root).toJSON().collect()]


def test_latest_captures_keep_only_the_newest(spark):
    act = spark.read.parquet(f"{data_dir('sf0.01')}/activity_snap.parquet")
    kept = reports.latest_captures(act).select("instance_name", "collected_at").distinct()
    assert kept.count() == act.select("instance_name").distinct().count()

"""Plan checks: no Python evaluation, no pair-producing joins, no unpartitioned windows,
and time filters that reach the Parquet scan."""

import re

import pytest

from fleetlens import jobs

from conftest import data_dir

BATCH_JOBS = [
    "top_db_growth", "db_growth", "backup_matrix", "health_summary", "monthly_summary", "last_failed_jobs",
    "stale_backup_summary", "top_audit_actions", "latest_backups", "latest_job_runs", "alert_stale_backups",
    "alert_failed_jobs", "alert_privilege_changes", "io_by_file", "io_by_drive", "database_baseline",
    "active_requests", "blocked_requests", "blocking_tree", "session_counts", "top_request_waits",
    "event_shred", "incident_window", "incident_errors", "cpu_timeline", "capture_slow_calls",
    "capture_user_activity", "event_normalize", "xe_files", "user_databases", "index_fragmentation",
    "index_maintenance_plan", "stats_update_plan", "query_regressions", "backup_history_scan",
    "latest_snapshots", "fci_health", "cluster_nodes", "cpu_by_database", "dashboard_snapshot",
    "monthly_report", "index_fragmentation_trend", "errorlog_top_messages", "job_reliability", "file_io_deltas",
    "failover_history", "blocking_summary", "backup_age", "config_baseline", "security_config_audit", "security_principals",
    "edition_features", "top_memory_clerks", "hadr_health", "server_policy_check", "database_policy_check", "setting_history",
    "replica_outages", "incident_detection", "job_history", "login_review", "incident_timeline", "failover_impact", "workload_digest",
    "collection_gaps", "db_size_forecast", "dropped_databases", "event_store", "instance_baseline", "query_store_status", "user_table_stats",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    # A window must be partitioned: Spark marks an unpartitioned one with an empty partition spec.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "unpartitioned window"


@pytest.mark.parametrize("name,column,bounds", [
    ("backup_history_scan", "collected_at", {"since": "2024-01-10", "until": "2024-01-20"}), ("health_summary", "collected_at", {}),
    ("alert_failed_jobs", "collected_at", {}), ("top_audit_actions", "event_time", {})])
def test_time_filters_reach_the_scan(spark, name, column, bounds):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001"), **bounds))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert f"GreaterThanOrEqual({column}" in pushed and f"LessThan({column}" in pushed


def test_projection_is_pruned_at_the_scan(spark):
    plan = _plan(jobs.session_counts(spark, data_dir("sf0.001")))
    schema = re.findall(r"ReadSchema: struct<(.*?)>", plan)[0]
    assert "batch_text" not in schema and "session_status" in schema

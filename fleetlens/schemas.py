"""Explicit schemas of the telemetry tables: raw exports, central history,
snapshots of server state, and the history tables this library writes.

Schemas are Spark DDL strings so they read like the table definitions they
stand for; ``schema(name)`` turns one into a ``StructType``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_K = "instance_name string, collected_at timestamp"

#: Tables as exported from the fleet.
INPUTS: dict[str, str] = {
    # One captured extended event per row, as an XML document.
    "xe_raw": "instance_name string, session_name string, file_path string, file_offset bigint, "
              "event_xml string",
    # Collected server error-log files, one line per row, numbered from 1 per file.
    "errorlog_raw": "instance_name string, file_path string, line_no bigint, line string",
    # Central, append-only history.
    "backup_obs": "id bigint, instance_name string, collected_at timestamp, database_name string, "
                  "last_full timestamp, last_diff timestamp, last_log timestamp, "
                  "recovery_model string, is_stale boolean",
    "job_obs": "id bigint, instance_name string, collected_at timestamp, job_name string, "
               "last_run_status string, last_run_time timestamp, last_run_message string",
    "db_size_obs": "instance_name string, database_name string, collected_on date, "
                   "data_size_mb decimal(18,2)",
    "audit_obs": "id bigint, instance_name string, event_time timestamp, action_id string",
    "cluster_obs": "id bigint, instance_name string, event_time timestamp, event_type string, "
                   "node_name string, message string",
    # Snapshots of server state, one row per capture and natural key.
    "database_snap": f"{_K}, database_id int, name string, compatibility_level smallint, state int, "
                     "state_desc string, recovery_model_desc string, user_access_desc string",
    "file_snap": f"{_K}, database_id int, file_id int, type_desc string, physical_name string, "
                 "size bigint, space_used bigint, num_of_reads bigint, num_of_writes bigint, "
                 "num_of_bytes_read bigint, num_of_bytes_written bigint, io_stall_read_ms bigint, "
                 "io_stall_write_ms bigint, io_stall bigint",
    "activity_snap": f"{_K}, session_id int, login_name string, host_name string, "
                     "program_name string, session_database_id int, session_status string, "
                     "is_user_process boolean, request_id int, request_database_id int, "
                     "blocking_session_id int, request_status string, command string, "
                     "wait_type string, wait_resource string, wait_time bigint, cpu_time bigint, "
                     "total_elapsed_time bigint, reads bigint, writes bigint, logical_reads bigint, "
                     "statement_start_offset int, statement_end_offset int, sql_handle string, "
                     "batch_text string",
    "index_snap": f"{_K}, database_id int, database_name string, object_id int, schema_name string, "
                  "object_name string, object_type string, index_id int, index_name string, "
                  "index_type string, avg_fragmentation_in_percent double, page_count bigint",
    "querystore_snap": f"{_K}, database_id int, query_id bigint, query_text_id bigint, "
                       "query_sql_text string, plan_id bigint, interval_id bigint, "
                       "avg_duration double",
    "server_properties": f"{_K}, property string, value string",
    "querystore_options": f"{_K}, database_id bigint, actual_state_desc string, desired_state_desc string, "
                          "readonly_reason bigint",
    "statistics": f"{_K}, database_id bigint, object_id bigint, name string, auto_created boolean, "
                  "user_created boolean, no_recompute boolean, has_filter boolean",
    # Rows of several server views, told apart by kind (see sources.catalog).
    "catalog_snap": f"{_K}, kind string, name string, database_id bigint, value string, value_in_use string, "
                    "description string, type string, type_desc string, is_disabled boolean, create_date timestamp, "
                    "modify_date timestamp, default_database_name string, ag_name string, role_desc string, "
                    "synchronization_health_desc string, memory_node_id bigint, pages_kb bigint, feature_id bigint, "
                    "query_hash string, total_worker_time bigint, last_execution_time timestamp",
}

#: History tables written by the capture jobs.
HISTORY: dict[str, str] = {
    "instance_baseline": f"{_K}, server_name string, product_version string, product_level string, "
                         "edition string, engine_edition int, node_name string, is_clustered boolean, "
                         "machine_name string, default_data_path string, default_log_path string",
    "database_baseline": f"{_K}, database_name string, database_id int, compatibility_level smallint, "
                         "state_desc string, recovery_model_desc string, user_access_desc string, "
                         "db_size_mb decimal(18,2), log_size_mb decimal(18,2), log_used_mb decimal(18,2)",
    "database_snap": INPUTS["database_snap"],
    "health_fci": f"{_K}, is_clustered boolean, active_node string, machine_name string, server_name string",
    "health_hadr": f"{_K}, ag_name string, role_desc string, sync_health_desc string, "
                   "replica_server_name string",
    "audit_errorlog": "instance_name string, file_path string, line_no bigint, log_date timestamp, "
                      "log_source string, message string",
    "xe_files": f"{_K}, session_name string, file_path string, n_events bigint",
    "xe_events": f"{_K}, session_name string, event_name string, event_time timestamp, severity int, "
                 "error_number int, duration_ms bigint, cpu_time_ms bigint, logical_reads bigint, "
                 "username string, client_host string, app_name string, database_name string, "
                 "sql_text string",
    "index_stats_snapshot": f"{_K}, database_name string, object_name string, index_name string, "
                            "avg_fragmentation_percent double, page_count bigint",
}


def schema(name: str) -> StructType:
    """The ``StructType`` of an input or history table."""
    ddl = INPUTS.get(name) or HISTORY[name]
    return StructType.fromDDL(ddl)


def history_schema(name: str) -> StructType:
    return StructType.fromDDL(HISTORY[name])

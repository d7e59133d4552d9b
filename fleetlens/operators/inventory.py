"""Server inventory from snapshots of server state: properties, settings, features,
principals, availability groups, memory, query history and statistics.

Each input is a snapshot table keyed by the capture ``(instance_name,
collected_at)`` plus its natural key; every operator keeps the capture key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.common import K, top_per, ts_lit

#: Server properties read into an instance baseline, with their output column.
INSTANCE_PROPERTIES = [
    ("ServerName", "server_name"), ("ProductVersion", "product_version"),
    ("ProductLevel", "product_level"), ("Edition", "edition"), ("EngineEdition", "engine_edition"),
    ("ComputerNamePhysicalNetBIOS", "node_name"), ("IsClustered", "is_clustered"),
    ("MachineName", "machine_name"), ("InstanceDefaultDataPath", "default_data_path"),
    ("InstanceDefaultLogPath", "default_log_path"),
]

#: The seven security-relevant server settings audited by name.
SECURITY_SETTINGS = [
    "remote admin connections", "xp_cmdshell", "clr enabled", "Ad Hoc Distributed Queries",
    "optimize for ad hoc workloads", "cost threshold for parallelism", "max degree of parallelism",
]

#: Principal types listed by the security audit: SQL login, Windows login, Windows group.
LOGIN_PRINCIPAL_TYPES = ["S", "U", "G"]


def _flag(c):
    return F.lower(F.trim(c)).isin("1", "true")


def _properties_wide(server_properties: DataFrame, names: list[str]) -> DataFrame:
    """One row per capture with one column per property (a pivot on a fixed list)."""
    return (server_properties.filter(F.col("property").isin(*names))
            .groupBy(*K).pivot("property", names).agg(F.max("value")))


def instance_baseline(server_properties: DataFrame) -> DataFrame:
    """Ten server properties of each capture as one typed instance-baseline row."""
    wide = _properties_wide(server_properties, [p for p, _ in INSTANCE_PROPERTIES])
    cols = []
    for prop, name in INSTANCE_PROPERTIES:
        c = F.col(f"`{prop}`")
        if name == "engine_edition":
            c = c.try_cast("int")
        elif name == "is_clustered":
            c = _flag(c)
        cols.append(c.alias(name))
    return wide.select(*K, *cols)


def fci_health(server_properties: DataFrame) -> DataFrame:
    """Which physical node hosts the instance at each capture, from its server properties."""
    props = ["IsClustered", "ComputerNamePhysicalNetBIOS", "MachineName", "ServerName"]
    wide = _properties_wide(server_properties, props)
    return wide.select(*K, _flag(F.col("IsClustered")).alias("is_clustered"),
                       F.col("ComputerNamePhysicalNetBIOS").alias("active_node"),
                       F.col("MachineName").alias("machine_name"), F.col("ServerName").alias("server_name"))


def hadr_health(replicas: DataFrame, server_properties: DataFrame) -> DataFrame:
    """Role and synchronization health of each availability-group replica.

    Only captures whose ``IsHadrEnabled`` property is on are reported (a
    semi-join).  A replica whose role and health are both unknown has no state
    and is left out.
    """
    enabled = server_properties.filter((F.col("property") == "IsHadrEnabled") & _flag(F.col("value"))).select(*K)
    known = F.coalesce("role_desc", "synchronization_health_desc").isNotNull()
    return (replicas.filter(known).join(enabled, K, "left_semi")
            .select(*K, "ag_name", "role_desc", F.col("synchronization_health_desc").alias("sync_health_desc"),
                    F.col("name").alias("replica_server_name")))


def config_baseline(configurations: DataFrame) -> DataFrame:
    """Every server setting with its running and configured value; names in lower case, as some captures shout."""
    return configurations.select(*K, F.lower("name").alias("name"), "value_in_use", "value", "description")


def security_config_audit(configurations: DataFrame) -> DataFrame:
    """The seven security-relevant settings with their running values; no verdict is given."""
    wanted = [s.lower() for s in SECURITY_SETTINGS]
    return config_baseline(configurations).filter(F.col("name").isin(*wanted)).drop("value")


def security_principals(principals: DataFrame) -> DataFrame:
    """Server principals that are SQL logins, Windows logins or Windows groups."""
    return principals.filter(F.col("type").isin(*LOGIN_PRINCIPAL_TYPES))


def edition_features(sku_features: DataFrame, databases: DataFrame) -> DataFrame:
    """Edition-specific features persisted in each database, which keep it from moving to a lesser edition.

    The name is null where the capture doesn't list the database.
    """
    names = databases.select(*K, F.col("database_id").cast("bigint").alias("database_id"), F.col("name").alias("database_name"))
    return (sku_features.join(names, [*K, "database_id"], "left")
            .select(*K, "database_id", "database_name", F.col("name").alias("feature_name"), "feature_id"))


def cluster_nodes(nodes: DataFrame | None, schema: str = "instance_name string, collected_at timestamp, "
                                                       "node_name string, status string") -> DataFrame:
    """Failover-cluster nodes of each instance; an empty typed result when there is no source."""
    if nodes is None:
        from pyspark.sql import SparkSession
        return SparkSession.active().createDataFrame([], schema)
    return nodes


def top_memory_clerks(memory_clerks: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` largest memory consumers of each capture, not grouped, so a type can repeat; ties by type, name and node."""
    return top_per(memory_clerks.select(*K, F.col("type").alias("clerk_name"), "name", "memory_node_id", "pages_kb"), K,
                   [F.desc_nulls_last("pages_kb"), F.asc("clerk_name"), F.asc("name"), F.asc("memory_node_id")], n)


def query_store_status(databases: DataFrame, options: DataFrame) -> DataFrame:
    """Query-history state of each database with id over 4, online or not; NULLs where none."""
    return (databases.filter(F.col("database_id") > 4)
            .join(options, [*K, "database_id"], "left")
            .select(*K, F.col("name").alias("db_name"), "actual_state_desc", "desired_state_desc",
                    "readonly_reason"))


def user_table_stats(stats: DataFrame, objects: DataFrame) -> DataFrame:
    """Statistics objects that belong to user tables, with their flags (a semi-join)."""
    user = objects.filter(F.col("type") == "U").select(*K, "database_id", "object_id")
    return (stats.join(user, [*K, "database_id", "object_id"], "left_semi")
            .select(*K, "database_id", F.col("name").alias("stat_name"), "auto_created", "user_created",
                    "no_recompute", "has_filter"))


def cpu_by_database(plan_cache: DataFrame, databases: DataFrame, start=None, end=None, minutes: int = 60, n: int = 50) -> DataFrame:
    """Approximate CPU (ms) per database of cached statements last run in a window, at each capture.

    The window is ``start`` to ``end``, both included; without them it is the
    ``minutes`` before each capture.  A statement's CPU is its total since it was
    cached.  Statements equal in plan, CPU and last run count once.  Those of no
    database are left out, and a database that the capture doesn't list has no name.
    """
    run = F.col("last_execution_time")
    low = ts_lit(start) if start is not None else F.timestamp_add("MINUTE", F.lit(-minutes), F.col("collected_at"))
    high = ts_lit(end) if end is not None else F.col("collected_at")
    per_db = (plan_cache.filter(run.between(low, high))
              .groupBy(*K, F.col("name").alias("plan"), "total_worker_time", "last_execution_time").agg(F.max("database_id").alias("database_id"))
              .filter(F.col("database_id").isNotNull())
              .groupBy(*K, "database_id").agg((F.sum("total_worker_time") / F.lit(1000.0)).alias("worker_time_ms_approx")))
    names = databases.select(*K, F.col("database_id").cast("bigint").alias("database_id"), F.col("name").alias("database_name"))
    return top_per(per_db, K, [F.desc("worker_time_ms_approx"), F.asc("database_id")], n).join(
        names, [*K, "database_id"], "left").select(*K, "database_id", "database_name", "worker_time_ms_approx")

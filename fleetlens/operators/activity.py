"""Sessions and requests at each capture: top requests, waits, blocking and its forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.common import K, top_per, utc_date
from fleetlens.functions.text import statement_text
from fleetlens.session import work_root


def requests_of(activity: DataFrame) -> DataFrame:
    """Rows of the activity snapshot that carry a request (idle sessions have none)."""
    return activity.filter(F.col("request_id").isNotNull())


def _db_names(databases: DataFrame, id_col: str) -> DataFrame:
    """One name per (capture, database id): rows sharing that key are copies."""
    return (databases.select(*K, F.col("database_id").alias(id_col), F.col("name").alias("database_name"))
            .distinct())


def active_requests(activity: DataFrame, databases: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` requests with the most CPU at each capture, with the running statement.

    The database shown is the *session's*.  The statement is cut from the batch
    by the request's UTF-16 byte offsets; a request without text is kept with a
    NULL statement.  The per-capture top-k is applied before the name lookup, so
    the join sees at most ``n`` rows per capture.
    """
    top = top_per(requests_of(activity), K,
                  [F.desc("cpu_time"), F.asc("session_id"), F.asc("request_id")], n)
    return (
        top.join(_db_names(databases, "session_database_id"), [*K, "session_database_id"], "left")
        .select(*K, "session_id", "request_id", "login_name", "host_name", "program_name",
                F.col("session_database_id").alias("database_id"), "database_name",
                F.col("request_status").alias("status"), "command", "cpu_time", "total_elapsed_time",
                "reads", "writes", "logical_reads", "wait_type", "wait_time", "wait_resource",
                "blocking_session_id",
                statement_text("batch_text", "statement_start_offset", "statement_end_offset")
                .alias("stmt_text"))
        .orderBy(*K, F.desc("cpu_time"), "session_id", "request_id")
    )


def blocked_requests(activity: DataFrame, databases: DataFrame) -> DataFrame:
    """Requests blocked by another session, longest wait first within each capture.

    A NULL or 0 blocker is not a block; negative ids (orphaned or deferred
    transactions) are kept.  The database shown is the *request's*.
    """
    blocked = requests_of(activity).filter(F.col("blocking_session_id") != 0)
    return (
        blocked.join(_db_names(databases, "request_database_id"), [*K, "request_database_id"], "left")
        .select(*K, "session_id", "request_id", "login_name", "host_name", "blocking_session_id",
                "wait_type", "wait_time", "database_name", "command")
        .orderBy(*K, F.desc("wait_time"), "session_id", "request_id")
    )


def session_counts(activity: DataFrame) -> DataFrame:
    """Sessions, running sessions and user sessions at each capture.

    A session with two requests counts once: sessions are first reduced to one
    row each (a partial aggregate per task), then counted per capture.
    """
    per_session = activity.groupBy(*K, "session_id").agg(
        F.max(F.coalesce(F.lower(F.col("session_status")) == "running", F.lit(False))).alias("running"),
        F.max(F.coalesce(F.col("is_user_process"), F.lit(False))).alias("user"),
    )
    return per_session.groupBy(*K).agg(
        F.count("session_id").alias("sessions_total"),
        F.count_if(F.col("running")).alias("sessions_running"),
        F.count_if(F.col("user")).alias("user_sessions"),
    )


def top_request_waits(activity: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` wait types with the most total wait time among current requests, per capture."""
    waits = (requests_of(activity).filter(F.col("wait_type").isNotNull())
             .groupBy(*K, "wait_type")
             .agg(F.count(F.lit(1)).alias("waiting_tasks"), F.sum("wait_time").alias("wait_duration_ms_sum")))
    return top_per(waits, K, [F.desc_nulls_last("wait_duration_ms_sum"), F.asc("wait_type")], n)


def top_waits(waiting_tasks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` wait types with the most total wait time among waiting tasks, per capture.

    No wait type is excluded as idle.  Input: ``(instance_name, collected_at,
    wait_type, wait_duration_ms)``, one row per waiting task.
    """
    waits = (waiting_tasks.groupBy(*K, "wait_type")
             .agg(F.count(F.lit(1)).alias("waiting_tasks"),
                  F.sum("wait_duration_ms").alias("wait_duration_ms_sum")))
    return top_per(waits, K, [F.desc_nulls_last("wait_duration_ms_sum"), F.asc("wait_type")], n)


def blocking_summary(activity: DataFrame) -> DataFrame:
    """Blocking per instance and UTC day over the snapshot history.

    Per day: captures taken, captures with at least one blocked request,
    blocked requests (as in :func:`blocked_requests`; copies count once), the
    longest wait of a blocked request, and the login whose sessions blocked
    the most requests (ties by login; a blocker absent from its capture has no
    login and is not ranked).  Every step is an aggregate combined on the map
    side or a top-1 per day, so a busy instance is never gathered whole.
    """
    day = utc_date("collected_at").alias("day")
    is_blocked = F.coalesce(F.col("request_id").isNotNull() & (F.col("blocking_session_id") != 0), F.lit(False))
    captures = (activity.groupBy(*K).agg(F.max(is_blocked).alias("has_blocking"))
                .groupBy("instance_name", day)
                .agg(F.count(F.lit(1)).alias("n_captures"), F.count_if("has_blocking").alias("captures_with_blocking")))
    blocked = (requests_of(activity).filter(F.col("blocking_session_id") != 0)
               .select(*K, "session_id", "request_id", "blocking_session_id", "wait_time").distinct())
    per_day = (blocked.groupBy("instance_name", day)
               .agg(F.count(F.lit(1)).alias("blocked_requests"), F.max("wait_time").alias("max_blocked_wait_ms")))
    logins = (activity.groupBy(*K, F.col("session_id").alias("blocking_session_id"))
              .agg(F.max("login_name").alias("blocker_login")))
    by_login = (blocked.join(logins, [*K, "blocking_session_id"], "left")
                .filter(F.col("blocker_login").isNotNull())
                .groupBy("instance_name", day, "blocker_login").agg(F.count(F.lit(1)).alias("n")))
    top = top_per(by_login, ["instance_name", "day"], [F.desc("n"), F.asc("blocker_login")], 1)
    return (captures.join(per_day, ["instance_name", "day"], "left")
            .join(top, ["instance_name", "day"], "left")
            .select("instance_name", "day", "n_captures", "captures_with_blocking",
                    F.coalesce("blocked_requests", F.lit(0)).alias("blocked_requests"), "max_blocked_wait_ms",
                    F.col("blocker_login").alias("top_blocker_login"), F.col("n").alias("top_blocker_blocked"))
            .orderBy("instance_name", "day"))


_BLOCKING_FOREST = """
WITH RECURSIVE chain (instance_name, collected_at, session_id, parent_session, lvl, path, seen, closes)
MAX RECURSION LEVEL {max_depth} AS (
  SELECT instance_name, collected_at, session_id, 0, 0, CAST(concat('SPID ', session_id) AS STRING),
         array(session_id), false
  FROM {{heads}}
  UNION ALL
  SELECT e.instance_name, e.collected_at, e.session_id, e.blocking_session_id, c.lvl + 1,
         left(concat(c.path, ' -> SPID ', e.session_id), 4000),
         array_append(c.seen, e.session_id), array_contains(c.seen, e.session_id)
  FROM chain c
  JOIN {{edges}} e
    ON e.instance_name = c.instance_name AND e.collected_at = c.collected_at
   AND e.blocking_session_id = c.session_id
  WHERE NOT c.closes
)
SELECT instance_name, collected_at, session_id, parent_session, lvl, path FROM chain
"""


def blocking_tree(activity: DataFrame, databases: DataFrame, max_depth: int = 1000) -> DataFrame:
    """Blocking chains at each capture as a forest grown from the head blockers.

    Roots are requests whose blocker is 0 (level 0, path ``SPID <id>``).  A
    request blocked by the session of a node at level L is its child at level
    L + 1, with the parent's path and `` -> SPID <id>``, cut at 4,000 characters.
    Cycles, and chains whose head has no request, are never reached and so are
    absent.  A session with two requests can still close a cycle below a head
    blocker; the request that closes it is listed once and its path grows no
    further, so the forest is finite.  A chain deeper than ``max_depth`` raises
    an error.

    The recursion runs as one recursive CTE over ids only: the nodes are the
    distinct (session, path) pairs, grown through the distinct blocker edges, so
    a session with two requests cannot duplicate a path.  Request details are
    joined once at the end.  A fleet's forest can exceed Spark's default cap on
    rows produced by a recursive CTE, so ``spark.sql.cteRecursionRowLimit`` is
    lifted while the forest is built; ``max_depth`` still bounds the recursion.
    """
    spark = activity.sparkSession
    reqs = requests_of(activity)
    heads = reqs.filter(F.col("blocking_session_id") == 0).select(*K, "session_id").distinct()
    edges = (reqs.filter(F.col("blocking_session_id") != 0)
             .select(*K, "session_id", "blocking_session_id").distinct())
    # Every level of the recursion joins the edges again: materialise them (and
    # the heads) once in the checkpoint folder instead of re-aggregating the
    # snapshot at each level.
    work_root(spark)
    heads, edges = heads.checkpoint(eager=True), edges.checkpoint(eager=True)
    limit_key = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(limit_key)
    spark.conf.set(limit_key, "-1")
    try:
        # The level after the deepest allowed one must come out empty.
        chains = spark.sql(_BLOCKING_FOREST.format(max_depth=int(max_depth) + 1), heads=heads, edges=edges).checkpoint(eager=True)
    finally:
        spark.conf.set(limit_key, limit)
    nodes = reqs.join(
        chains.withColumnRenamed("parent_session", "blocking_session_id"),
        [*K, "session_id", "blocking_session_id"], "inner")
    return (
        nodes.join(_db_names(databases, "request_database_id"), [*K, "request_database_id"], "left")
        .select(*K, "session_id", "request_id", "blocking_session_id", "login_name", "host_name",
                "database_name", "wait_type", "wait_time", "command",
                F.col("lvl").cast("int").alias("lvl"), "path")
        .orderBy(*K, "path", "session_id", "request_id")
    )

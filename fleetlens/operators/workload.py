"""Workload: query regressions between consecutive intervals, and the cost of statement shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import K, top_per
from fleetlens.functions.xml import action, as_long, data
from fleetlens.operators import events
from fleetlens.session import work_root

_PLAN = [*K, "database_id", "plan_id"]


def query_regressions(runtime: DataFrame, n: int = 20) -> DataFrame:
    """Plans whose average duration rose most from one interval to the next, per capture and database.

    Each interval is paired with the interval whose id is exactly one less, both
    durations known: a gap in the ids gives no pair.  Negative deltas stay and a
    plan can appear several times.  Only user databases (id over 4) are
    considered.  The top-k per database is a window limit.
    """
    rows = runtime.filter((F.col("database_id") > 4) & F.col("avg_duration").isNotNull())
    plan = Window.partitionBy(*_PLAN).orderBy("interval_id")
    pairs = (rows.withColumn("avg_duration_prev", F.lag("avg_duration").over(plan))
             .withColumn("previous", F.lag("interval_id").over(plan)).filter("previous = interval_id - 1")
             .select(*K, "database_id", "query_id", "plan_id", "interval_id", "avg_duration_prev",
                     F.col("avg_duration").alias("avg_duration_curr"),
                     (F.col("avg_duration") - F.col("avg_duration_prev")).alias("delta_duration"),
                     F.col("query_sql_text").alias("query_text")))
    top = top_per(pairs, [*K, "database_id"], [F.desc("delta_duration"), F.asc("plan_id"),
                                               F.asc("interval_id")], n)
    return top.orderBy(*K, "database_id", F.desc("delta_duration"), "plan_id", "interval_id")


def statement_shape(sql: Column) -> Column:
    """A statement without its literals, in lower case and with single blanks."""
    out = F.regexp_replace(sql, r"'[^']*+(?:''[^']*+)*+(?:'|\z)", "?")
    out = F.regexp_replace(out, r"(?<![\p{L}_@#$0-9])[0-9]+", "?")
    return F.trim(F.regexp_replace(F.lower(out), r"[ \t\r\n]+", " "))


def workload_digest(raw_events: DataFrame) -> DataFrame:
    """Calls, instances, duration, CPU and reads of each statement shape over the fleet, most CPU first.

    The calls are parsed once into the checkpoint folder.  The 95th percentile is
    exact: durations are counted by value first, then added up in order.
    """
    work_root(raw_events.sparkSession)
    e = F.col("e")
    calls = events.distinct_rows(
        events.events(raw_events, names=events.COMPLETED_CALLS), "instance_name", statement_shape(action(e, "sql_text")).alias("statement_shape"),
        as_long(data(e, "duration")).alias("duration"), as_long(data(e, "cpu_time")).alias("cpu_time"),
        as_long(data(e, "logical_reads")).alias("logical_reads")).withColumn("shape", F.sha2("statement_shape", 256)).checkpoint(eager=True)
    totals = calls.groupBy("shape").agg(
        F.first("statement_shape").alias("statement_shape"), F.count(F.lit(1)).alias("calls"),
        F.count_distinct("instance_name").alias("instances"), F.count("duration").alias("timed"),
        F.sum("duration").alias("total_duration_us"), F.sum("cpu_time").alias("total_cpu_time_us"),
        F.sum("logical_reads").alias("total_logical_reads"))
    same = lambda a, b: a["shape"].eqNullSafe(b["shape"])
    by_value = calls.filter("duration is not null").groupBy("shape", "duration").agg(F.count(F.lit(1)).alias("n"))
    upto = by_value.withColumn("upto", F.sum("n").over(Window.partitionBy("shape").orderBy("duration")))
    p95 = (upto.join(totals.select("shape", "timed").alias("t"), F.col("t.shape").eqNullSafe(upto["shape"]))
           .filter("100 * upto >= 95 * timed").groupBy(upto["shape"]).agg(F.min("duration").alias("p95_duration_us")))
    return (totals.join(p95, same(totals, p95), "left").orderBy(F.desc_nulls_last("total_cpu_time_us"))
            .select("statement_shape", "calls", "instances", "total_duration_us", "total_cpu_time_us", "total_logical_reads", "p95_duration_us"))

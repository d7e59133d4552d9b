"""What changed on the fleet's servers, and for how long: periods of equal state between captures.

Periods are built in two levels, within each UTC day and then over one row per
day's stretch, so the captures of a busy instance are never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import utc_date


def _changed(value: str, order: Window) -> Column:
    """1 where ``value`` differs from the row before, else 0; the first row differs."""
    before = F.lag(F.struct(value)).over(order)
    return F.when(before.isNull() | (F.struct(value) != before), 1).otherwise(0)


def periods(states: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Neighbouring captures of equal ``value`` as one row: ``first_seen``, ``last_seen`` and ``captures``.

    ``states`` has one row for each of ``keys`` and ``collected_at``, with no null ``value``.
    """
    day = states.select(*keys, value, "collected_at", utc_date("collected_at").alias("day"))
    in_day = Window.partitionBy(*keys, "day").orderBy("collected_at")
    stretches = (day.withColumn("changed", _changed(value, in_day)).withColumn("stretch", F.sum("changed").over(in_day))
                 .groupBy(*keys, "day", "stretch", value)
                 .agg(F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
                      F.count(F.lit(1)).alias("captures")))
    in_time = Window.partitionBy(*keys).orderBy("first_seen")
    return (stretches.withColumn("changed", _changed(value, in_time)).withColumn("period", F.sum("changed").over(in_time))
            .groupBy(*keys, "period", value)
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("captures").alias("captures"))
            .drop("period"))


def setting_history(configurations: DataFrame, server_properties: DataFrame) -> DataFrame:
    """Every value of each server setting and property, with the period it held and the value before.

    Settings count by their running value.  Names are compared in lower case.  A
    null or ``unknown`` value, and a capture without the name, neither end nor
    lengthen a period.  ``is_current`` marks the latest period.
    """
    named = lambda df, source, name, value: df.select("instance_name", "collected_at", F.lit(source).alias("source"),
                                                      F.lower(name).alias("name"), F.col(value).alias("value"))
    values = (named(configurations, "setting", "name", "value_in_use")
              .unionByName(named(server_properties, "property", "property", "value"))
              .filter(F.col("value").isNotNull() & (F.col("value") != "unknown"))
              .groupBy("instance_name", "source", "name", "collected_at").agg(F.max("value").alias("value")))
    keys = ["instance_name", "source", "name"]
    in_time = Window.partitionBy(*keys).orderBy("first_seen")
    return (periods(values, keys, "value")
            .select(*keys, "value", F.lag("value").over(in_time).alias("previous_value"), "first_seen", "last_seen", "captures",
                    F.lead("value").over(in_time).isNull().alias("is_current")))


def count_until(points: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """``points`` with ``n``, the number of ``events`` of the same ``key`` before each point's ``t``.

    Points with ``inclusive`` count events at ``t`` too.  Both tables have ``t``.  Events are
    counted along time within a UTC day, and one row per day carries the count on.
    """
    at = lambda df, rank, n, point: df.select(key, "t", rank.alias("rank"), n.alias("events"), point.alias("point"))
    own = F.struct(*points.columns)
    kind = points.select(own.alias("p")).schema["p"].dataType
    rows = (at(points, F.when(F.col("inclusive"), 2).otherwise(0), F.lit(0), own)
            .unionByName(at(events.filter(F.col("t").isNotNull()), F.lit(1), F.lit(1), F.lit(None).cast(kind)))
            .withColumn("day", utc_date("t")))
    in_day = Window.partitionBy(key, "day").orderBy("t", "rank")
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "day").agg(F.sum("events").alias("events"))
            .select(key, "day", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("carried")))
    return (rows.withColumn("so_far", F.sum("events").over(in_day)).filter(F.col("point").isNotNull())
            .join(days, [key, "day"]).select("point.*", (F.col("so_far") + F.col("carried")).alias("n")))


def replica_outages(replica_health: DataFrame, cluster_events: DataFrame) -> DataFrame:
    """When availability-group replicas were not healthy, and how many cluster events fell into that time.

    ``replica_health`` is the result of ``inventory.hadr_health``; rows without a known
    health are passed over.  An outage lasts from its first unhealthy capture to
    the healthy one that follows (null if none does).  Cluster events of the instance
    count from the last healthy capture before, as the cause may lie there.
    """
    replica = ["instance_name", "ag_name", "replica_server_name"]
    seen = (replica_health.filter(F.col("sync_health_desc").isNotNull()).groupBy(*replica, "collected_at")
            .agg(F.bool_and(F.col("sync_health_desc") == "HEALTHY").alias("healthy"),
                 F.bool_or(F.coalesce(F.col("role_desc") == "PRIMARY", F.lit(False))).alias("primary")))
    # the role rides along: captures of an outage differ in it, but belong together
    in_time = Window.partitionBy(*replica).orderBy("first_seen")
    stretches = periods(seen.withColumn("state", F.struct("healthy", "primary")), replica, "state").select(
        *replica, "first_seen", "last_seen", "captures", "state.*")
    outages = (stretches.withColumn("changed", _changed("healthy", in_time)).withColumn("outage", F.sum("changed").over(in_time))
               .groupBy(*replica, "outage", "healthy")
               .agg(F.min("first_seen").alias("started_at"), F.max("last_seen").alias("last_seen"), F.sum("captures").alias("captures"),
                    F.bool_or("primary").alias("was_primary")))
    in_turn = Window.partitionBy(*replica).orderBy("started_at")
    outages = (outages.withColumn("healthy_before", F.lag("last_seen").over(in_turn)).withColumn("ended_at", F.lead("started_at").over(in_turn))
               .filter(~F.col("healthy")))
    row = [*replica, "started_at", "ended_at", "captures", "was_primary"]
    point = lambda t, inclusive, sign: F.struct(t.alias("t"), F.lit(inclusive).alias("inclusive"), F.lit(sign).alias("sign"))
    ends = F.array(point(F.coalesce("healthy_before", "started_at"), False, -1), point(F.coalesce("ended_at", "last_seen"), True, 1))
    bounds = outages.select(*row, F.inline(ends))
    events = cluster_events.select("instance_name", F.col("event_time").alias("t"))
    return (count_until(bounds, events, "instance_name").groupBy(*row)
            .agg(F.sum(F.col("sign") * F.col("n")).alias("cluster_events")))

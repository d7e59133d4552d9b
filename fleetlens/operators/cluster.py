"""Failover-cluster state from the cluster event history.

A ``failover`` event names the node that took the instance over, so the node
hosting an instance at any moment is the node of its latest failover at or
before that moment: an as-of lookup.  Spark has no as-of join, so the lookup
is a running maximum over a time-ordered union of lookup points and events,
computed in two levels (within each UTC day, then carried across days from
one row per day) so that a busy instance never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import K, utc_date


def latest_at_or_before(points: DataFrame, events: DataFrame, key: list[str], value: str) -> DataFrame:
    """For each point ``(key, t)``, the struct ``value`` of the latest event with time <= t.

    ``events`` carries ``key``, ``t`` and a struct column ``value`` whose first
    field is the event time, so the maximum struct is the latest event (ties
    by the struct's later fields).  Points with no earlier event get NULL.
    """
    vtype = dict(events.dtypes)[value]
    pts = points.select(*key, "t", F.lit(1).alias("kind"), F.lit(None).cast(vtype).alias(value))
    evs = events.select(*key, "t", F.lit(0).alias("kind"), value)
    u = pts.unionByName(evs).withColumn("day", utc_date("t"))
    in_day = Window.partitionBy(*key, "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("in_day", F.max(value).over(in_day))
    per_day = u.groupBy(*key, "day").agg(F.max(value).alias("day_last"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*key, "day", F.max("day_last").over(before).alias("carried"))
    return (u.filter(F.col("kind") == 1).join(carry, [*key, "day"], "left")
            .select(*key, "t", F.coalesce("in_day", "carried").alias(value)))


def fci_health(databases: DataFrame, cluster_events: DataFrame) -> DataFrame:
    """Which physical node hosts each clustered instance at each capture.

    The captures are those of the database snapshot; the active node is the node
    of the latest ``failover`` event at or before the capture (NULL before the
    first one).  An instance is clustered when it has any cluster event; its
    machine name is the virtual host part of the instance name.
    """
    captures = databases.select(*K).distinct().withColumnRenamed("collected_at", "t")
    failovers = (cluster_events.filter((F.col("event_type") == "failover") & F.col("node_name").isNotNull()
                                       & F.col("event_time").isNotNull())
                 .select("instance_name", F.col("event_time").alias("t"),
                         F.struct(F.col("event_time").alias("at"), "node_name").alias("owner")))
    owners = latest_at_or_before(captures, failovers, ["instance_name"], "owner")
    members = cluster_events.select("instance_name").distinct().withColumn("member", F.lit(True))
    return (owners.join(members, ["instance_name"], "left")
            .select("instance_name", F.col("t").alias("collected_at"),
                    F.coalesce("member", F.lit(False)).alias("is_clustered"),
                    F.col("owner.node_name").alias("active_node"),
                    F.split("instance_name", r"\\")[0].alias("machine_name"),
                    F.col("instance_name").alias("server_name")))


def cluster_nodes(cluster_events: DataFrame) -> DataFrame:
    """Failover-cluster nodes seen for each instance, with first and last sighting and last event.

    An event without a time counts but cannot be the latest one.
    """
    ev = cluster_events.filter(F.col("node_name").isNotNull())
    return (ev.groupBy("instance_name", "node_name")
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.max_by("event_type", F.when(F.col("event_time").isNotNull(), F.struct("event_time", "id")))
                 .alias("last_event_type")))


def failover_history(cluster_events: DataFrame) -> DataFrame:
    """Every failover of each instance with the node it moved from and the node it moved to.

    ``from_node`` is the node of the instance's previous failover in
    ``(event_time, id)`` order (NULL for its first one).  Only failover events
    with a time and a node take part.  The previous failover is found in two
    levels: within each UTC day, and for a day's first failover from the last
    failover of earlier days, carried over one row per instance and day, so a
    busy instance never lands whole on one task.
    """
    fo = (cluster_events.filter((F.col("event_type") == "failover") & F.col("event_time").isNotNull()
                                & F.col("node_name").isNotNull())
          .withColumn("day", utc_date("event_time")))
    in_day = Window.partitionBy("instance_name", "day").orderBy("event_time", "id")
    fo = fo.withColumn("prev_in_day", F.lag("node_name").over(in_day))
    last_of_day = (fo.groupBy("instance_name", "day")
                   .agg(F.max(F.struct("event_time", "id", "node_name")).alias("day_last")))
    before = Window.partitionBy("instance_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_day.select("instance_name", "day", F.max("day_last").over(before)["node_name"].alias("carried"))
    return (fo.join(carry, ["instance_name", "day"], "left")
            .select("instance_name", "event_time", F.coalesce("prev_in_day", "carried").alias("from_node"),
                    F.col("node_name").alias("to_node"), "message", "id"))

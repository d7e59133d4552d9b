"""Access review from daily summaries: which logins are used, since when and from how many hosts.

Each load adds a summary of its time span, so history isn't read again.  Summaries merge by
minimum, maximum and distinct hosts, so loads may overlap, repeat or come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.common import utc_date
from fleetlens.operators import events
from fleetlens.operators.inventory import LOGIN_PRINCIPAL_TYPES
from fleetlens.sources.repository import time_bounded

_LOGIN = ["instance_name", "login_name"]


def login_summary(principals: DataFrame, sessions: DataFrame, raw_events: DataFrame, since=None, until=None) -> DataFrame:
    """One row per day, login and host with the first and last use, and one per day and principal with its last capture.

    Uses are user sessions and events with a login.  Login and host names are in lower case.
    ``since`` is included, ``until`` isn't.
    """
    used = sessions.filter("is_user_process").select("instance_name", "login_name", "host_name", F.col("collected_at").alias("t"))
    parsed = events.events(raw_events, since=since, until=until)
    in_events = parsed.select("instance_name", events.action(F.col("e"), "username").alias("login_name"),
                              events.action(F.col("e"), "client_hostname").alias("host_name"), F.col("event_time").alias("t"))
    uses = used.unionByName(in_events).filter(F.col("login_name").isNotNull() & F.col("t").isNotNull())
    nothing = F.lit(None).cast("timestamp")
    use = uses.select("instance_name", F.lower("login_name").alias("login_name"), F.lower("host_name").alias("host_name"), "t",
                      F.col("t").alias("used_at"), nothing.alias("listed_at"), F.lit(False).alias("can_log_in"))
    listed = principals.select("instance_name", F.lower("name").alias("login_name"), F.lit(None).cast("string").alias("host_name"),
                               F.col("collected_at").alias("t"), nothing.alias("used_at"), F.col("collected_at").alias("listed_at"),
                               F.coalesce(F.col("type").isin(*LOGIN_PRINCIPAL_TYPES), F.lit(False)).alias("can_log_in"))
    return (time_bounded(use.unionByName(listed), "t", since, until)
            .groupBy(*_LOGIN, "host_name", utc_date("t").alias("day"))
            .agg(F.min("used_at").alias("first_used"), F.max("used_at").alias("last_used"), F.max("listed_at").alias("last_listed"),
                 F.bool_or("can_log_in").alias("can_log_in")))


def load_logins(principals: DataFrame, sessions: DataFrame, raw_events: DataFrame, path: str, since=None, until=None) -> None:
    """Appends the summary of a time span to the table at ``path``."""
    (login_summary(principals, sessions, raw_events, since, until).repartition("day")
     .write.mode("append").partitionBy("day").parquet(path))


def login_review(spark: SparkSession, path: str) -> DataFrame:
    """Every login that was used or could log in, with its uses and whether the latest capture still lists it.

    ``exists_now`` is null for an instance whose principals were never captured.  A
    login never used has no times and 0 hosts.
    """
    logins = (spark.read.parquet(path).groupBy(*_LOGIN)
              .agg(F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used"),
                   F.count_distinct("host_name").alias("hosts"), F.max("last_listed").alias("last_listed"),
                   F.bool_or("can_log_in").alias("can_log_in")))
    latest = F.max("last_listed").over(Window.partitionBy("instance_name"))
    listed = F.when(latest.isNotNull(), F.coalesce(F.col("last_listed") == latest, F.lit(False)))
    return (logins.withColumn("exists_now", listed).filter(F.col("can_log_in") | F.col("first_used").isNotNull())
            .select(*_LOGIN, "exists_now", "first_used", "last_used", "hosts"))

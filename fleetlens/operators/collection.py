"""Whether the fleet still reports: silence and gaps of every feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import ts_lit

_HOUR = 3_600_000_000


def collection_gaps(backups: DataFrame, job_runs: DataFrame, db_size_daily: DataFrame, databases: DataFrame, as_of=None) -> DataFrame:
    """Last arrival and longest silence of each instance's four feeds.

    ``as_of`` is the newest time of any feed unless given; later rows are
    ignored.  A feed that an instance never sent has 0 captures and nulls.
    """
    times = {"backup": (backups, F.unix_micros("collected_at")), "job": (job_runs, F.unix_micros("collected_at")),
             "size": (db_size_daily, F.unix_date("collected_on").cast("bigint") * 24 * _HOUR),
             "snapshot": (databases, F.unix_micros("collected_at"))}
    seen = reduce(DataFrame.unionByName, [df.select("instance_name", F.lit(feed).alias("feed"), t.alias("t")).distinct()
                                          for feed, (df, t) in times.items()])
    end = F.unix_micros(ts_lit(as_of)) if as_of else F.lit(seen.agg(F.max("t")).first()[0]).cast("bigint")
    seen = seen.filter(F.col("t") <= end)
    before = F.lag("t").over(Window.partitionBy("instance_name", "feed").orderBy("t"))
    found = (seen.withColumn("gap", F.col("t") - before).groupBy("instance_name", "feed")
             .agg(F.count("t").alias("captures"), F.min("t").alias("first"), F.max("t").alias("last"), F.max("gap").alias("gap")))
    every = (seen.select("instance_name").distinct()
             .select("instance_name", F.explode(F.array(*[F.lit(f) for f in times])).alias("feed")))
    return (every.join(found, ["instance_name", "feed"], "left")
            .select("instance_name", "feed", F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"),
                    F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"),
                    ((end - F.col("last")) / _HOUR).alias("silent_hours"), (F.col("gap") / _HOUR).alias("longest_gap_hours")))

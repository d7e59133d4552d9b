"""Maintenance worklists: target databases, index fragmentation, index and statistics commands.

Nothing here executes a command: the operators return the worklist a
maintenance job would run, one row per command or per database script.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.common import K, quotename

REORGANIZE = "REORGANIZE"
REBUILD = "REBUILD WITH (ONLINE=ON)"
ROWSTORE_INDEX_TYPES = ("CLUSTERED", "NONCLUSTERED")


def user_databases(databases: DataFrame) -> DataFrame:
    """Online user databases at each capture (id over 4, state 0): the maintenance targets."""
    return (databases.filter((F.col("database_id") > 4) & (F.col("state") == 0))
            .select(*K, "database_id", "name").dropDuplicates([*K, "database_id"]))


def user_tables(index_stats: DataFrame) -> DataFrame:
    return index_stats.filter(F.col("object_type") == "U")


def index_fragmentation(index_stats: DataFrame) -> DataFrame:
    """Fragmentation of every user-table index, heaps (index 0) included, worst first per capture."""
    return (user_tables(index_stats)
            .select(*K, "database_id", "database_name", "object_id", "object_name", "index_id",
                    "index_name", "avg_fragmentation_in_percent", "page_count")
            .orderBy(*K, F.desc_nulls_last("avg_fragmentation_in_percent"), "database_id", "object_id",
                     "index_id"))


_INDEX = ["instance_name", "database_id", "object_id", "index_id"]


def index_fragmentation_trend(index_stats: DataFrame) -> DataFrame:
    """How the fragmentation of every user-table index moved across the index history.

    One row per index of a user table (heaps included) and instance: the number
    of captures it was seen in, its first and latest captures with a known
    fragmentation and the values then, the change between them, the change per
    day (NULL when both are the same capture), the highest value seen, and the
    names and page count of its latest capture.  Copies of a capture count once.
    Fastest-fragmenting first.  This is one aggregate keyed by the index and
    combined on the map side, so a busy instance spreads over its many indexes.
    """
    f = F.col("avg_fragmentation_in_percent")
    known = F.when(f.isNotNull(), F.struct(F.col("collected_at").alias("at"), f.alias("value")))
    per_index = user_tables(index_stats).groupBy(*_INDEX).agg(
        F.count_distinct("collected_at").alias("n_captures"),
        F.min(known).alias("first"),
        F.max(known).alias("last"),
        F.max(f).alias("max_fragmentation"),
        F.max_by(F.struct("database_name", "object_name", "index_name", "page_count"), "collected_at")
        .alias("latest"))
    days = (F.unix_micros("last.at") - F.unix_micros("first.at")) / F.lit(86_400_000_000.0)
    change = F.col("last.value") - F.col("first.value")
    return (per_index.select(
        "instance_name", "database_id", F.col("latest.database_name").alias("database_name"), "object_id",
        F.col("latest.object_name").alias("object_name"), "index_id", F.col("latest.index_name").alias("index_name"),
        "n_captures", F.col("first.at").alias("first_collected_at"), F.col("first.value").alias("first_fragmentation"),
        F.col("last.at").alias("last_collected_at"), F.col("last.value").alias("last_fragmentation"),
        change.alias("fragmentation_change"), F.when(days > 0, change / days).alias("change_per_day"),
        "max_fragmentation", F.col("latest.page_count").alias("page_count"))
        .orderBy(F.desc_nulls_last("fragmentation_change"), *_INDEX))


def index_maintenance_plan(index_stats: DataFrame, databases: DataFrame, low: float = 5,
                           high: float = 30, user_only: bool = True) -> DataFrame:
    """Reorganize or rebuild commands for fragmented user-table indexes.

    ``low <= f <= high`` reorganizes, ``f > high`` rebuilds online, anything else
    (or NULL) needs nothing.  With ``user_only``, only clustered and nonclustered
    indexes of the online user databases of the same capture are listed; that
    filter is a semi-join on the capture key, so no database row is duplicated.
    """
    f = F.col("avg_fragmentation_in_percent")
    action = F.when(f > high, F.lit(REBUILD)).when(f >= low, F.lit(REORGANIZE))
    idx = user_tables(index_stats).filter(F.col("index_id") > 0)
    if user_only:
        idx = (idx.filter(F.col("index_type").isin(*ROWSTORE_INDEX_TYPES))
               .join(user_databases(databases).select(*K, "database_id"), [*K, "database_id"], "left_semi"))
    return (idx.withColumn("action", action).filter(F.col("action").isNotNull())
            .select(*K, "database_name", "object_name", "index_name", f.alias("fragmentation"), "action",
                    F.concat(F.lit("ALTER INDEX "), quotename("index_name"), F.lit(" ON "),
                             quotename("object_name"), F.lit(" "), F.col("action"), F.lit(";"))
                    .alias("command")))


def stats_update_plan(index_stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Per database, the statistics-update script over its user tables.

    ``msdb`` is updated with ``FULLSCAN`` and the online user databases of the
    same capture with ``RESAMPLE``; other databases get no script.  Lines are
    ordered by schema then table (binary order), each ended by a newline.
    """
    tables = (user_tables(index_stats)
              .groupBy(*K, "database_id", "object_id")
              .agg(F.max("database_name").alias("database_name"), F.max("schema_name").alias("schema_name"),
                   F.max("object_name").alias("object_name")))
    targets = user_databases(databases).select(*K, "database_id", F.lit(True).alias("is_user"))
    mode = (F.when(F.col("database_name") == "msdb", F.lit("FULLSCAN"))
            .when(F.col("is_user"), F.lit("RESAMPLE")))
    lines = (tables.join(targets, [*K, "database_id"], "left")
             .withColumn("mode", mode).filter(F.col("mode").isNotNull())
             .select(*K, "database_id", "database_name", "schema_name", "object_name",
                     F.concat(F.lit("UPDATE STATISTICS "), quotename("schema_name"), F.lit("."),
                              quotename("object_name"), F.lit(" WITH "), F.col("mode"), F.lit(";\n"))
                     .alias("line")))
    return (lines.groupBy(*K, "database_id", "database_name")
            .agg(F.count(F.lit(1)).alias("n_tables"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("schema_name", "object_name",
                                                                                "line"))),
                                          lambda s: s["line"]), "").alias("script"))
            .select(*K, "database_name", "n_tables", "script"))

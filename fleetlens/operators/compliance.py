"""Policy checks: rules kept as rows and tested against facts kept as rows.

A rule says what one fact must be; a policy passes if all of its rules do.  A
new policy needs new rows, not code, and so does a new fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.common import K

RULE_SCHEMA = "policy string, fact string, comparison string, wanted string"

#: Backup compression on by default; cost threshold for parallelism of at least 30.
SERVER_RULES = [
    ("BackupCompressionDefault", "BackupCompressionDefault", "=", "1"),
    ("CostThresholdForParallelism", "CostThresholdForParallelism", ">=", "30"),
]

#: Automatic statistics creation and update both enabled.
DATABASE_RULES = [
    ("AutoStatistics", "AutoCreateStatisticsEnabled", "=", "1"),
    ("AutoStatistics", "AutoUpdateStatisticsEnabled", "=", "1"),
]

#: Rules that one check can have: they become part of its plan.
MAX_RULES = 1000


def rules(spark: SparkSession, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Rules from rows of policy, fact, comparison (``=``, ``<>``, ``<``, ``<=``, ``>`` or ``>=``) and wanted value."""
    return spark.createDataFrame(rows, RULE_SCHEMA)


def holds(value: Column, comparison: Column, wanted: Column) -> Column:
    """Whether ``value`` compares with ``wanted`` as asked: equality as text, order as numbers; null if it can't be told."""
    number, limit = value.try_cast("double"), wanted.try_cast("double")
    return (F.when(comparison == "=", value == wanted).when(comparison == "<>", value != wanted)
            .when(comparison == "<", number < limit).when(comparison == "<=", number <= limit)
            .when(comparison == ">", number > limit).when(comparison == ">=", number >= limit))


def _check(facts: DataFrame, keys: list[str], policies: DataFrame) -> DataFrame:
    """``(policy, passed)`` for every policy and every ``keys`` that has facts; a missing or null fact fails."""
    rows = policies.limit(MAX_RULES + 1).collect()
    if not 0 < len(rows) <= MAX_RULES:
        raise ValueError(f"a check takes 1 to {MAX_RULES} rules")
    known = facts.groupBy(*keys).agg(F.collect_set(F.struct("name", "value")).alias("facts"))

    def passes(rule) -> Column:
        own = F.filter("facts", lambda f: f["name"] == rule["fact"])
        met = lambda f: F.coalesce(holds(f["value"], F.lit(rule["comparison"]), F.lit(rule["wanted"])), F.lit(False))
        return (F.size(own) > 0) & F.forall(own, met)

    verdicts = []
    for policy in sorted({r["policy"] for r in rows}):
        all_met = reduce(Column.__and__, [passes(r) for r in rows if r["policy"] == policy])
        verdicts.append(F.struct(F.lit(policy).alias("policy"), all_met.alias("passed")))
    return known.select(*keys, F.inline(F.array(*verdicts)))


def server_policy_check(facts: DataFrame, policies: DataFrame | None = None) -> DataFrame:
    """``(policy, passed)`` for every server at every capture; facts without a database are the server's."""
    spark = facts.sparkSession
    return _check(facts.filter(F.col("database_id").isNull()), K, policies or rules(spark, SERVER_RULES))


def database_policy_check(facts: DataFrame, databases: DataFrame, policies: DataFrame | None = None) -> DataFrame:
    """``(policy, passed)`` for every database at every capture; the name is null where the capture doesn't list it."""
    spark = facts.sparkSession
    checked = _check(facts.filter(F.col("database_id").isNotNull()), [*K, "database_id"], policies or rules(spark, DATABASE_RULES))
    names = databases.select(*K, F.col("database_id").cast("bigint").alias("database_id"), F.col("name").alias("database_name"))
    return checked.join(names, [*K, "database_id"], "left").select(*K, "database_id", "database_name", "policy", "passed")

"""Fleet topology: which cluster each instance belongs to, and tagging extracts with it.

The topology is a small configuration document::

    {"central_repository": {"datasource": "..."},
     "clusters": [{"name": "CL1", "instances": ["HOST1\\\\SQL01", "HOST2\\\\SQL01"]}]}
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPOLOGY_SCHEMA = ("central_repository struct<datasource: string>, "
                   "clusters array<struct<name: string, instances: array<string>>>")


def read_topology(spark: SparkSession, path: str) -> DataFrame:
    """Read a topology JSON document (one document per file, spread over lines)."""
    return spark.read.schema(TOPOLOGY_SCHEMA).option("multiLine", True).json(path)


def cluster_membership(topology: DataFrame) -> DataFrame:
    """``(instance_key, cluster_name)``: each listed instance, compared without case, once.

    An instance listed by several clusters takes the alphabetically first name.
    """
    clusters = topology.select(F.explode("clusters").alias("c"))
    members = clusters.select(F.col("c.name").alias("cluster_name"), F.explode("c.instances").alias("instance"))
    return (members.filter(F.col("instance").isNotNull())
            .groupBy(F.lower("instance").alias("instance_key"))
            .agg(F.min("cluster_name").alias("cluster_name")))


def fleet_consolidate(extracts: DataFrame, topology: DataFrame) -> DataFrame:
    """Every extract row once, unchanged, plus the ``cluster_name`` of its instance (NULL if unlisted).

    The membership table has one row per configured instance.  Adaptive execution
    broadcasts it if it is small, and otherwise splits a hot instance's rows.
    """
    return (extracts.withColumn("instance_key", F.lower("instance_name"))
            .join(cluster_membership(topology), "instance_key", "left").drop("instance_key"))

"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so a lost executor repeats nothing before it."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with, as (node, component).

    Every round takes the smallest label among a node and its neighbours, then the label of
    that label, so long chains shrink by half.  It ends when no label changes.
    """
    # both directions from one row, as a union would find all links twice
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(both).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("component"))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(lower.join(ahead, "component").select("node", "old", F.least("component", "next").alias("component")), "labels")
        if moved.filter("component <> old").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")

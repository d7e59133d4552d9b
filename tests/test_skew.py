"""One hot file, instance or alert holding most rows: results stay exact and whole."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.common import top_per
from fleetlens.operators import alerts
from fleetlens.schemas import schema
from fleetlens.sources import errorlog

T0 = dt.datetime(2024, 1, 31)


def test_errorlog_entries_do_not_depend_on_block_size(spark):
    # A made-up log of one large file whose entries span many blocks.
    lines = []
    for i in range(3000):
        if i % 7 == 0:
            lines.append(f"2024-01-0{1 + i % 9} 10:{i % 60:02d}:00.00 spid{i % 50} entry {i}")
        else:
            lines.append(f"\tdetail {i}")
    rows = [("SRV\\HOT", "SRV%5CHOT/ERRORLOG", n + 1, text) for n, text in enumerate(lines)]
    rows += [("SRV\\B", "SRV%5CB/ERRORLOG", 1, "2024-01-01 00:00:00.00 Server lone")]
    df = spark.createDataFrame(rows, schema("errorlog_raw")).repartition(5)
    small = errorlog.errorlog_entries(df, block_lines=16)
    whole = errorlog.errorlog_entries(df, block_lines=10**9)
    assert small.count() == whole.count() == 3000 // 7 + 1 + 1
    assert small.exceptAll(whole).count() == 0
    assert sum(r["message"].count("\n") for r in small.collect()) == 3000 - (3000 // 7 + 1)


def test_alert_with_many_lines_keeps_exact_count(spark):
    t = T0 - dt.timedelta(minutes=5)
    rows = [(i, "SRV\\HOT", t, f"db{i:05d}", None, None, None, "FULL", True) for i in range(5000)]
    b = spark.createDataFrame(rows, schema("backup_obs")).repartition(7)
    a = alerts.alert_stale_backups(b, "2024-01-31T00:00:00Z", max_lines=1000).collect()[0]
    lines = a["body"].split("\n")
    assert a["n"] == 5000 and len(lines) == 1000
    assert lines[0].startswith("SRV\\HOT.db00000:") and lines[-1].startswith("SRV\\HOT.db00999:")


def test_top_k_in_a_hot_group_is_exact(spark):
    hot = spark.range(20000).select(F.lit("HOT").alias("k"), (F.col("id") * 7919 % 20000).alias("v"))
    cold = spark.range(10).select(F.lit("COLD").alias("k"), F.col("id").alias("v"))
    out = top_per(hot.unionByName(cold).repartition(9), ["k"], [F.desc("v")], 3).collect()
    assert sorted((r["k"], r["v"]) for r in out) == [("COLD", 7), ("COLD", 8), ("COLD", 9),
                                                    ("HOT", 19997), ("HOT", 19998), ("HOT", 19999)]

"""Invariants that hold whatever the data: totals, growth, per-instance unions, partitioning."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import activity, capacity, cluster, events, storage
from fleetlens.sources import errorlog
from fleetlens.sources.tables import read_table

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_drive_totals_equal_file_totals(spark, root):
    files = read_table(spark, root, "file_snap")
    by_drive = storage.io_by_drive(files).agg(F.sum("reads"), F.sum("bytes_written"), F.sum("io_stall_ms")).first()
    by_file = files.agg(F.sum("num_of_reads"), F.sum("num_of_bytes_written"), F.sum("io_stall")).first()
    assert tuple(by_drive) == tuple(by_file)


def test_growth_is_last_minus_first_without_nulls(spark, root):
    sizes = read_table(spark, root, "db_size_obs").filter(F.col("data_size_mb").isNotNull())
    growth = {(r[0], r[1]): r[2] for r in capacity.db_growth(sizes, AS_OF).collect()}
    kept = sizes.filter(F.col("collected_on") >= F.lit(dt.date(2024, 1, 2)))
    ends = (kept.groupBy("instance_name", "database_name")
            .agg(F.max_by("data_size_mb", "collected_on").alias("last"), F.min_by("data_size_mb", "collected_on")
                 .alias("first")).collect())
    assert growth and all(growth[(r[0], r[1])] == r["last"] - r["first"] for r in ends)


@pytest.mark.parametrize("op", ["session_counts", "top_request_waits", "io_by_drive", "blocking_tree",
                                "blocking_summary", "file_io_deltas"])
def test_fleet_result_is_the_union_of_instance_results(spark, root, op):
    act = read_table(spark, root, "file_snap" if op in ("io_by_drive", "file_io_deltas") else "activity_snap")
    dbs = read_table(spark, root, "database_snap")

    def run(df, d):
        fn = getattr(activity, op, None) or getattr(storage, op)
        return fn(df, d) if op in ("blocking_tree", "file_io_deltas") else fn(df)

    whole = run(act, dbs)
    names = [r[0] for r in act.select("instance_name").distinct().collect()]
    parts = [run(act.filter(F.col("instance_name") == n), dbs.filter(F.col("instance_name") == n)) for n in names]
    union = reduce(DataFrame.unionByName, parts)
    assert whole.exceptAll(union).count() == 0 and union.exceptAll(whole).count() == 0


def test_repartitioning_changes_nothing(spark, root):
    raw = read_table(spark, root, "xe_raw")
    a = events.event_shred(raw)
    b = events.event_shred(raw.repartition(13, "file_offset"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    act = read_table(spark, root, "activity_snap")
    dbs = read_table(spark, root, "database_snap")
    x = activity.active_requests(act, dbs)
    y = activity.active_requests(act.repartition(7), dbs.repartition(3))
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    fo = read_table(spark, root, "cluster_obs")
    p, q = cluster.failover_history(fo), cluster.failover_history(fo.repartition(5, "id"))
    assert p.exceptAll(q).count() == 0 and q.exceptAll(p).count() == 0
    lines = read_table(spark, root, "errorlog_raw")
    u = errorlog.errorlog_top_messages(lines, AS_OF)
    v = errorlog.errorlog_top_messages(lines.repartition(9, "line_no"), AS_OF)
    assert u.exceptAll(v).count() == 0 and v.exceptAll(u).count() == 0

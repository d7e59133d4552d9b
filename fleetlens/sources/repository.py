"""The central repository: typed time-bounded scans and append-only history tables.

History tables are Parquet folders partitioned by the capture's UTC date
(``capture_date``), so a time-bounded scan prunes partitions and an append
only touches the dates it writes.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.common import K, to_utc_datetime, ts_lit, utc_date
from fleetlens.schemas import history_schema
from fleetlens.sources.tables import exists, read_table

#: The time column that bounds each table's scans.
TIME_COLUMN = {
    "backup_obs": "collected_at", "job_obs": "collected_at", "audit_obs": "event_time",
    "cluster_obs": "event_time", "db_size_obs": "collected_on", "database_snap": "collected_at",
    "file_snap": "collected_at", "activity_snap": "collected_at", "index_snap": "collected_at",
    "querystore_snap": "collected_at", "server_properties": "collected_at", "querystore_options": "collected_at",
    "statistics": "collected_at", "catalog_snap": "collected_at",
}

PARTITION = "capture_date"


def time_bounded(df: DataFrame, time_col: str, since=None, until=None) -> DataFrame:
    """Rows with ``since <= t < until`` (either bound may be omitted)."""
    dtype = dict(df.dtypes)[time_col]
    if since is not None:
        lo = F.lit(to_utc_datetime(since).date()) if dtype == "date" else ts_lit(since)
        df = df.filter(F.col(time_col) >= lo)
    if until is not None:
        hi = F.lit(to_utc_datetime(until).date()) if dtype == "date" else ts_lit(until)
        df = df.filter(F.col(time_col) < hi)
    return df


def repository_scan(spark: SparkSession, root: str, table: str, since=None, until=None) -> DataFrame:
    """Typed, time-bounded read of an exported table, the filter pushed to the Parquet scan."""
    return time_bounded(read_table(spark, root, table), TIME_COLUMN[table], since, until)


def read_history(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """A stored history table, or None when nothing was written yet."""
    if not exists(spark, path):
        return None
    df = spark.read.parquet(path)
    cols = [f.name for f in history_schema(table)]
    return df.select(*cols, PARTITION)


def snapshot_append(df: DataFrame, path: str, table: str, as_of=None) -> int:
    """Append captures to history table ``table`` at ``path``; return the rows written.

    Rows without ``collected_at`` are stamped with ``as_of`` (UTC).  Columns are
    cast to the history schema.  A capture (all rows of one ``instance_name,
    collected_at``) already stored is skipped whole, so re-running an append
    after a failure writes nothing twice.  The check is an anti-join on the
    capture key and its date partition, which lets dynamic partition pruning
    read only the stored dates that the new rows touch.
    """
    spark = df.sparkSession
    if "collected_at" not in df.columns:
        if as_of is None:
            raise ValueError("rows carry no collected_at; pass as_of")
        df = df.withColumn("collected_at", ts_lit(as_of))
    schema = history_schema(table)
    rows = (df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
            .withColumn(PARTITION, utc_date("collected_at")))
    stored = read_history(spark, path, table)
    if stored is not None:
        dates = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        stored = stored.filter(F.col(PARTITION).isin(*dates)).select(*K, PARTITION).distinct()
        rows = rows.join(stored, [*K, PARTITION], "left_anti")
    rows = rows.persist()
    try:
        written = rows.count()
        if written:
            rows.write.mode("append").partitionBy(PARTITION).parquet(path)
    finally:
        rows.unpersist()
    return written


def retention_purge(history: DataFrame, time_col: str, as_of, days: int = 60) -> DataFrame:
    """History rows younger than ``days`` before ``as_of``; a row exactly at the cutoff stays."""
    cutoff = to_utc_datetime(as_of) - _dt.timedelta(days=days)
    return history.filter(F.col(time_col) >= ts_lit(cutoff))


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to a location that must not exist yet (never overwrites)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def csv_export(df: DataFrame, folder: str, name: str, as_of) -> str:
    """Write ``df`` as UTF-8 CSV with a header into ``<folder>/<name>_yyyyMMdd_HHmmss``.

    The result is a directory of part files, one per task; times are written in
    UTC and text keeps its leading and trailing blanks.  An existing export of the same name and time is never overwritten.
    """
    stamp = to_utc_datetime(as_of).strftime("%Y%m%d_%H%M%S")
    path = os.path.join(folder, f"{name}_{stamp}")
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("timeZone", "UTC")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`csv_export` back with its schema.

    Quotes and line breaks inside text survive, and empty text stays apart from NULL.
    """
    return (spark.read.schema(schema).option("header", True).option("timeZone", "UTC")
            .option("escape", '"').option("multiLine", True).option("nullValue", "\0")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def latest_snapshots(history: DataFrame, n: int = 10, order_key: str = "database_id") -> DataFrame:
    """The ``n`` most recent rows of a snapshot history per instance, for a smoke check.

    Rows are ranked by ``collected_at`` descending, ties by ``order_key``; the
    per-instance top-k is a window limit applied before the shuffle.
    """
    from fleetlens.common import top_per
    return top_per(history, ["instance_name"], [F.desc("collected_at"), F.asc(order_key)], n)

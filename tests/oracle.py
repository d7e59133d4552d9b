"""Compare a Spark result with DuckDB running the query's SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["xe_raw", "errorlog_raw", "backup_obs", "job_obs", "db_size_obs", "audit_obs", "cluster_obs",
          "database_snap", "file_snap", "activity_snap", "index_snap", "querystore_snap",
          "server_properties", "querystore_options", "statistics", "catalog_snap"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    if isinstance(v, (list, tuple)):
        return ("s", ",".join(str(x) for x in v))
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark={g} sql={w}"

"""Storage growth from daily database size samples."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import to_utc_datetime

_GROUP = ["instance_name", "database_name"]


def db_growth(db_size_daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Data-size growth of each database over the ``days`` before ``as_of``.

    Keeps the samples dated ``date(as_of) - days`` to ``date(as_of)`` (UTC dates,
    both ends included) *before* pairing, then sums ``size - previous size`` over
    consecutive samples; a pair with a NULL size adds 0, so the sum is last - first
    only when no size is NULL.  Shrinkage counts as negative growth.

    Exact repeated rows need no extra pass: a copy pairs with its original and
    adds exactly 0.  The window is partitioned by database, so each partition
    holds at most ``days + 1`` dates, and the grouping that follows reuses the
    window's partitioning without another shuffle.
    """
    end = to_utc_datetime(as_of).date()
    start = end - _dt.timedelta(days=days)
    kept = db_size_daily.filter(F.col("collected_on").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy(*_GROUP).orderBy("collected_on")
    step = F.col("data_size_mb") - F.lag("data_size_mb").over(w)
    return (
        kept.select(*_GROUP, F.coalesce(step, F.lit(0)).alias("step"))
        .groupBy(*_GROUP)
        .agg(F.sum("step").cast("decimal(28,2)").alias("growth_mb_30d"))
    )


def top_db_growth(db_size_daily: DataFrame, as_of, n: int = 20, days: int = 30) -> DataFrame:
    """The ``n`` fastest-growing databases of the fleet (20 on the dashboard, 10 in the report)."""
    return (
        db_growth(db_size_daily, as_of, days)
        .orderBy(F.desc("growth_mb_30d"), "instance_name", "database_name")
        .limit(n)
    )


def db_size_forecast(db_size_daily: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """The size each database reaches ``days`` after ``as_of`` if it keeps its trend.

    The trend is the least-squares line through its known sizes up to ``as_of``
    (the newest sample's date unless given).  A database with one sample has no
    trend; a falling line ends at 0.
    """
    end = to_utc_datetime(as_of).date() if as_of else db_size_daily.agg(F.max("collected_on")).first()[0]
    day, size = F.date_diff("collected_on", F.lit(end).cast("date")).cast("double"), F.col("data_size_mb").cast("double")
    known = db_size_daily.filter((F.col("collected_on") <= F.lit(end)) & F.col("data_size_mb").isNotNull()).distinct()
    found = known.groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("samples"), F.max_by("data_size_mb", "collected_on").alias("latest_size_mb"),
        F.regr_slope(size, day).alias("slope"), F.regr_intercept(size, day).alias("now"))
    trend = F.col("samples") > 1
    return found.select(*_GROUP, "samples", "latest_size_mb", F.when(trend, F.round("slope", 4)).alias("mb_per_day"),
                        F.when(trend, F.round(F.greatest(F.lit(0.0), F.col("now") + days * F.col("slope")), 2)).alias("forecast_mb"))

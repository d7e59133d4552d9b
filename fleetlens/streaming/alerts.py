"""Alerts evaluated at every half-hour tick over history read as a stream.

A fixed poll with a fixed look-back is a window: the alert at tick ``T``
covers ``T - lookback <= t < T``, with ticks every 30 minutes aligned to UTC
midnight.  Ticks with no matching row emit nothing.

A stream counts the matching rows of every tick's window.  Once the watermark
has passed a tick, no more rows are awaited for it: its alert is computed from
the history, exactly as the batch alert, and written once.  A batch repeated
after a restart finds its ticks in the sink and writes only those missing, so no
alert is lost or emitted twice and nothing is ever deleted.  The streaming state
holds one count for each open tick, and no lines.  :func:`current_alerts` adds the
alerts of ticks that are still open.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.common import top_per, utc_date
from fleetlens.operators import alerts as batch_alerts
from fleetlens.operators.dashboard import is_failed
from fleetlens.sources.tables import exists

TICK = _dt.timedelta(minutes=30)
_TICK_US = int(TICK.total_seconds() * 1_000_000)
ALERT_SCHEMA = "as_of timestamp, subject string, n bigint, body string"


@dataclass(frozen=True)
class AlertSpec:
    """What one alert matches and shows: its time column, look-back, filter, line and subject."""
    time_col: str
    lookback: _dt.timedelta
    matches: Callable[[], Column]
    line: Callable[[], Column] | None
    subject: str
    id_col: str = "id"


STALE_BACKUPS = AlertSpec("collected_at", batch_alerts.STALE_BACKUPS_LOOKBACK,
                          lambda: F.coalesce(F.col("is_stale"), F.lit(False)), batch_alerts.stale_backup_line,
                          batch_alerts.STALE_BACKUPS_SUBJECT)
FAILED_JOBS = AlertSpec("collected_at", batch_alerts.FAILED_JOBS_LOOKBACK, is_failed, batch_alerts.failed_job_line,
                        batch_alerts.FAILED_JOBS_SUBJECT)
PRIVILEGE_CHANGES = AlertSpec("event_time", batch_alerts.PRIVILEGE_CHANGES_LOOKBACK, lambda: F.lit(True), None,
                              batch_alerts.PRIVILEGE_CHANGES_SUBJECT)


def matching_rows(stream: DataFrame, spec: AlertSpec) -> DataFrame:
    """The rows an alert counts, reduced to ``(id, t, line)``."""
    line = spec.line() if spec.line else F.lit(None).cast("string")
    return (stream.filter(spec.matches() & F.col(spec.time_col).isNotNull())
            .select(F.col(spec.id_col).alias("id"), F.col(spec.time_col).alias("t"), line.alias("line")))


def covering_ticks(t: Column, lookback: _dt.timedelta) -> Column:
    """The ticks ``T`` (as epoch µs) with ``T - lookback <= t < T``."""
    us = F.unix_micros(t)
    first = us - F.pmod(us, F.lit(_TICK_US)) + _TICK_US
    steps = int(lookback / TICK)
    return F.sequence(first, first + (steps - 1) * _TICK_US, F.lit(_TICK_US))


def alerts_for(rows: DataFrame, ticks: DataFrame, spec: AlertSpec, max_lines: int = 1000) -> DataFrame:
    """Alert rows ``(as_of, subject, n, body)`` for the ``ticks`` (epoch µs), from stored ``rows``."""
    per_tick = (rows.select("id", "line", F.explode(covering_ticks(F.col("t"), spec.lookback)).alias("tick"))
                .join(ticks, "tick", "left_semi"))
    counts = per_tick.groupBy("tick").agg(F.count(F.lit(1)).alias("n"))
    if spec.line is None:
        body = F.concat(F.lit("Detected events: "), F.col("n").cast("string"))
        out = counts.select("tick", "n", body.alias("body"))
    else:
        first = top_per(per_tick, ["tick"], [F.asc("line")], max_lines)
        bodies = first.groupBy("tick").agg(F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("body"))
        out = counts.join(bodies, "tick")
    return out.select(F.timestamp_micros("tick").alias("as_of"), F.lit(spec.subject).alias("subject"),
                      F.col("n").cast("bigint").alias("n"), "body")


def closed_ticks(stream: DataFrame, spec: AlertSpec, delay: str = "10 minutes") -> DataFrame:
    """Ticks (epoch µs) with matching rows, each once, when no row can still arrive for it.

    Every row moves the watermark on, matching or not; rows later than ``delay`` may be dropped.
    """
    step = f"{int(TICK.total_seconds())} seconds"
    window = F.window(spec.time_col, f"{int(spec.lookback.total_seconds())} seconds", step)
    return (stream.withWatermark(spec.time_col, delay).groupBy(window).agg(F.count_if(spec.matches()).alias("n"))
            .filter(F.col("n") > 0).select(F.unix_micros("window.end").alias("tick")))


def _of_ticks(history: DataFrame, ticks: DataFrame, spec: AlertSpec, max_lines: int) -> DataFrame:
    """Alerts of ``ticks``, reading only the history that their windows cover."""
    first, last = ticks.agg(F.min("tick"), F.max("tick")).first()
    if first is None:
        return history.sparkSession.createDataFrame([], ALERT_SCHEMA)
    t = F.col(spec.time_col)
    covered = history.filter((t >= F.timestamp_micros(F.lit(first - int(spec.lookback.total_seconds() * 1_000_000))))
                             & (t < F.timestamp_micros(F.lit(last))))
    return alerts_for(matching_rows(covered, spec), ticks, spec, max_lines)


def _sink_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(f"{ALERT_SCHEMA}, day date").parquet(sink)


def start_alert_stream(stream: DataFrame, history: Callable[[], DataFrame], spec: AlertSpec, sink: str, checkpoint: str,
                       available_now: bool = False, every: str = "30 minutes",
                       max_lines: int = 1000, delay: str = "10 minutes") -> StreamingQuery:
    """Run ``spec`` over ``stream`` into the table at ``sink``, checkpointed at ``checkpoint``.

    ``history`` gives the same table as it is now, to take the lines of closed ticks from.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.persist()
        try:
            alerts = _of_ticks(history(), ticks, spec, max_lines).withColumn("day", utc_date("as_of"))
            if exists(batch.sparkSession, sink):
                stored = _sink_rows(batch.sparkSession, sink).select("as_of", "day")
                alerts = alerts.join(stored, ["as_of", "day"], "left_anti").select(alerts.columns)
            alerts.repartition("day").write.mode("append").partitionBy("day").parquet(sink)
        finally:
            ticks.unpersist()

    writer = closed_ticks(stream, spec, delay).writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def emitted_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that the stream has written, one for each closed tick."""
    if not exists(spark, sink):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return _sink_rows(spark, sink).drop("day")


def current_alerts(history: DataFrame, spec: AlertSpec, sink: str, max_lines: int = 1000) -> DataFrame:
    """All alerts up to now: those written, and those of later ticks, which may still change."""
    written = emitted_alerts(history.sparkSession, sink)
    newest = written.agg(F.max(F.unix_micros("as_of"))).first()[0]
    recent = history if newest is None else history.filter(
        F.col(spec.time_col) >= F.timestamp_micros(F.lit(newest - int(spec.lookback.total_seconds() * 1_000_000))))
    ticks = (matching_rows(recent, spec).select(F.explode(covering_ticks(F.col("t"), spec.lookback)).alias("tick"))
             .filter(F.col("tick") > F.lit(newest or 0)).distinct())
    return written.unionByName(_of_ticks(recent, ticks, spec, max_lines)).orderBy("as_of")

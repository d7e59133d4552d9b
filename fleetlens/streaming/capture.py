"""Continuous event capture: arriving XML events become event-history rows.

Two capture profiles decide what is kept, flushed on their own cadence:

* ``health`` keeps every ``error_reported`` plus ``rpc_completed`` and
  ``sql_batch_completed`` slower than 500,000 µs, within 30 seconds;
* ``activity`` keeps every ``rpc_starting`` and ``sql_batch_starting`` plus
  ``error_reported`` above severity 10, within 5 seconds.

Events are parsed as they arrive.  An exact repeat (a file read twice) is removed
by the keys in the streaming state, so the sink is never read again and a batch
takes as long after a year as on the first day.  The state keeps a key for
``repeats_within`` of its arrival, however old the event itself is.  Spark's file
sink writes every batch exactly once, also over restarts, partitioned by event date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.common import utc_date
from fleetlens.operators import events as ev
from fleetlens.schemas import history_schema
from fleetlens.sources.tables import exists

KEY = [*ev.ORIGIN, "xml_digest"]
COLUMNS = ["instance_name", "session_name", "event_name", "event_time", "severity", "error_number",
           "duration_ms", "cpu_time_ms", "logical_reads", "username", "client_host", "app_name",
           "database_name", "sql_text"]


@dataclass(frozen=True)
class Profile:
    names: tuple[str, ...]
    keep: object
    flush_every: str


#: Batches start well within the delays promised, 30 s for health and 5 s for activity, to leave them time to run.
PROFILES = {
    "health": Profile(("error_reported", *ev.COMPLETED_CALLS), ev.is_slow_call(500_000), "10 seconds"),
    "activity": Profile((*ev.STARTED_CALLS, "error_reported"), ev.is_user_activity(10), "1 second"),
}


def profile_rows(raw: DataFrame, profile: str) -> DataFrame:
    """Event-history rows of the raw events that ``profile`` keeps, with their key; repeats are still there."""
    p = PROFILES[profile]
    kept = ev.events(raw, names=p.names, keep=p.keep)
    return kept.select(*KEY, "event_name", "event_time", *ev.normalize_columns(F.col("e")))


def start_event_capture(raw_stream: DataFrame, sink: str, checkpoint: str, profile: str,
                        available_now: bool = False, repeats_within: str = "7 days") -> StreamingQuery:
    """Run the capture of ``profile`` from a stream of raw events into the table at ``sink``."""
    rows = (profile_rows(raw_stream, profile).withColumn("arrived_at", F.current_timestamp())
            .withWatermark("arrived_at", repeats_within).dropDuplicatesWithinWatermark(KEY))
    writer = (rows.select(*COLUMNS, utc_date("event_time").alias("event_date"))
              .writeStream.format("parquet").partitionBy("event_date").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    every = PROFILES[profile].flush_every
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def captured_events(spark: SparkSession, sink: str) -> DataFrame:
    """The event-history rows stored by a capture stream."""
    columns = {f.name: f.dataType.simpleString() for f in history_schema("xe_events")}
    schema = ", ".join(f"{c} {columns[c]}" for c in COLUMNS)
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, event_date date").parquet(sink).drop("event_date")

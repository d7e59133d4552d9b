"""Captured extended events: shredding, incident windows, CPU history and capture filters.

All event operators share :func:`events`, which parses each XML document once,
drops malformed documents, and counts exact repeated rows once.  Filters on the
event name or time are first applied to a cheap read of the opening tag, so
documents that cannot match are never fully parsed; the exact filter runs after
the parse.  The de-duplication shuffles only the rows that survive the filters,
keyed by the row's origin and a SHA-256 digest of its document, so the raw XML
itself never crosses the network.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.common import local_wall, to_utc_datetime, top_per, ts_lit
from fleetlens.functions.xml import (action, as_int, as_long, data, event_timestamp, health_record,
                                     is_well_formed, parse_event, raw_attribute)

ORIGIN = ["instance_name", "session_name", "file_path", "file_offset"]

ERROR_EVENTS = ("error_reported", "attention", "deadlock")
CPU_EVENT = "scheduler_monitor_system_health_ring_buffer_record"
COMPLETED_CALLS = ("rpc_completed", "sql_batch_completed")
STARTED_CALLS = ("rpc_starting", "sql_batch_starting")

INCIDENT_LOOKBACK = _dt.timedelta(minutes=60)


def events(raw: DataFrame, names: Sequence[str] | None = None,
           since: _dt.datetime | None = None, until: _dt.datetime | None = None,
           keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Well-formed events of ``raw`` with ``event_name``, ``event_time``, the parse ``e`` and
    ``xml_digest``, not yet made distinct (see :func:`distinct_rows`).

    ``names`` keeps events with one of those exact names; ``since``/``until``
    keep ``since <= event_time <= until``; ``keep`` is any further predicate on
    the parsed struct.
    """
    return keep_events(parse_all(raw, names, since, until), names, since, until, keep)


def parse_all(raw: DataFrame, names: Sequence[str] | None = None,
              since: _dt.datetime | None = None, until: _dt.datetime | None = None) -> DataFrame:
    """Every candidate row of ``raw`` parsed once: origin, ``xml_digest`` and the parse ``e``.

    Malformed documents are still here (their corrupt-record field is set).
    ``names`` and ``since``/``until`` skip, by a cheap read of the opening tag,
    documents that cannot match.  The parse is produced by a generator so that
    the optimizer cannot copy it into the filters that follow: each document is
    parsed exactly once.  Rows are parsed where they are read; a caller with few,
    large files can repartition ``raw`` first.
    """
    df = raw
    if names is not None:
        pre = raw_attribute("event_xml", "name")
        df = df.filter(pre.isNull() | pre.isin(*names))
    if since is not None or until is not None:
        pre_t = event_timestamp(raw_attribute("event_xml", "timestamp"))
        cond = F.lit(True)
        if since is not None:
            cond = cond & (pre_t >= ts_lit(since))
        if until is not None:
            cond = cond & (pre_t <= ts_lit(until))
        df = df.filter(pre_t.isNull() | cond)
    return df.select(*ORIGIN, F.sha2("event_xml", 256).alias("xml_digest"),
                     F.inline(F.array(F.struct(parse_event("event_xml").alias("e")))))


def keep_events(parsed: DataFrame, names: Sequence[str] | None = None,
                since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """The well-formed events of a :func:`parse_all` result that pass the exact filters."""
    p = parsed.filter(is_well_formed(F.col("e")))
    p = p.select(*ORIGIN, "xml_digest", F.col("e._name").alias("event_name"),
                 event_timestamp(F.col("e._timestamp")).alias("event_time"), "e")
    return filter_events(p, names, since, until, keep)


def stored_events(store: DataFrame, names: Sequence[str] | None = None,
                  since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                  keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Parsed events read back from an event store, exactly as :func:`events` gives them.

    The store (written by ``plans.capture.store_events``) holds each event's
    parse and is partitioned by the UTC date of the event, so a time window
    reads only the days it covers and nothing is parsed again.
    """
    df = store
    if since is not None:
        df = df.filter(F.col("event_date") >= F.lit(to_utc_datetime(since).date()))
    if until is not None:
        df = df.filter(F.col("event_date") <= F.lit(to_utc_datetime(until).date()))
    df = df.select(*ORIGIN, "xml_digest", "event_name", "event_time", "e")
    return filter_events(df, names, since, until, keep)


def filter_events(p: DataFrame, names: Sequence[str] | None = None,
                  since: _dt.datetime | None = None, until: _dt.datetime | None = None,
                  keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """The exact name, time and predicate filters on parsed events."""
    if names is not None:
        p = p.filter(F.col("event_name").isin(*names))
    if since is not None:
        p = p.filter(F.col("event_time") >= ts_lit(since))
    if until is not None:
        p = p.filter(F.col("event_time") <= ts_lit(until))
    if keep is not None:
        p = p.filter(keep(F.col("e")))
    return p


def digest_of(*columns: str) -> Column:
    """Sixteen bytes that tell rows apart by these columns; a NULL is equal to a NULL only."""
    return F.unhex(F.left(F.sha2(F.to_json(F.struct(*columns)), 256), F.lit(32)))


def distinct_rows(ev: DataFrame, *columns: str | Column) -> DataFrame:
    """Project parsed events to flat ``columns`` and count rows equal in all of ``raw`` once.

    Two rows of ``raw`` are equal exactly when their origin and the SHA-256
    digest of their document are, so the projection is made distinct together
    with those keys.  With only flat columns this is a hash aggregate with a
    map-side partial, and the raw XML never crosses the network.  Digests don't
    compress, so half of each, as bytes, is sent: 16 bytes instead of 64.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    named = [c for c in columns if isinstance(c, str)]
    extra = [c for c in ORIGIN if c not in named]
    own = [] if "xml_digest" in named else [F.unhex(F.left("xml_digest", F.lit(32))).alias("digest")]
    out = ev.select(*cols, *extra, *own).distinct()
    return out.select(*out.columns[:len(cols)])


def malformed(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` whose document is not well-formed XML (the rows events() drops)."""
    return raw.filter(~is_well_formed(parse_event("event_xml")))


def shred_columns(e: Column) -> list[Column]:
    return [
        as_int(data(e, "error_number")).alias("error_number"),
        as_int(data(e, "severity")).alias("severity"),
        as_int(data(e, "state")).alias("state"),
        data(e, "message").alias("message_text"),
        action(e, "sql_text").alias("sql_text"),
        action(e, "database_name").alias("database_name"),
        action(e, "client_hostname").alias("host_name"),
        action(e, "username").alias("login_name"),
        as_int(action(e, "session_id")).alias("session_id"),
    ]


def event_shred(raw: DataFrame) -> DataFrame:
    """Eleven typed fields of every distinct well-formed event, with its origin."""
    return distinct_rows(events(raw), "instance_name", "file_path", "file_offset", "event_time",
                         "event_name", *shred_columns(F.col("e")))


def local_instant(wall: str, tz: str) -> _dt.datetime:
    """The instant of an ISO wall-clock time in zone ``tz``, or of its own offset if it has one."""
    t = _dt.datetime.fromisoformat(wall)
    if t.tzinfo is None:
        t = t.replace(tzinfo=ZoneInfo(tz))
    return t.astimezone(_dt.timezone.utc)


def incident_bounds(as_of=None, start_local: str | None = None, end_local: str | None = None,
                    tz: str = "UTC", lookback: _dt.timedelta = INCIDENT_LOOKBACK
                    ) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC bounds of a local-time incident window (default: the hour before ``as_of``).

    Local wall-clock bounds are converted with the zone's real rules, so a window
    across a daylight-saving change is still exact.
    """
    end = local_instant(end_local, tz) if end_local else to_utc_datetime(as_of)
    start = local_instant(start_local, tz) if start_local else end - lookback
    return start, end


def incident_window(raw: DataFrame, as_of=None, start_local: str | None = None,
                    end_local: str | None = None, tz: str = "UTC") -> DataFrame:
    """Events inside the incident window, both ends included, with their local time."""
    start, end = incident_bounds(as_of, start_local, end_local, tz)
    return incident_window_of(events(raw, since=start, until=end), tz)


def incident_window_of(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    """:func:`incident_window` over events already parsed and cut to the window."""
    return distinct_rows(ev, "instance_name", "file_path", "file_offset", "event_time",
                         local_wall("event_time", tz).alias("event_time_local"), "event_name",
                         *shred_columns(F.col("e")))


def incident_errors(raw: DataFrame, as_of=None, start_local: str | None = None,
                    end_local: str | None = None, tz: str = "UTC", n: int = 1000,
                    names: Sequence[str] = ERROR_EVENTS) -> DataFrame:
    """The ``n`` earliest errors, attentions and deadlocks of each instance in the window.

    The per-instance top-k is a window limit applied before and after the
    shuffle, so even a hot instance sends at most ``n`` rows per task.
    """
    start, end = incident_bounds(as_of, start_local, end_local, tz)
    return errors_of(events(raw, names=names, since=start, until=end), tz, n, names)


def errors_of(ev: DataFrame, tz: str = "UTC", n: int = 1000, names: Sequence[str] = ERROR_EVENTS) -> DataFrame:
    """:func:`incident_errors` over events already parsed and cut to the window."""
    ev = ev.filter(F.col("event_name").isin(*names))
    shredded = distinct_rows(ev, "instance_name", "file_path", "file_offset", "event_time", "event_name",
                             *shred_columns(F.col("e")))
    top = top_per(shredded, ["instance_name"], [F.asc("event_time"), F.asc("file_path"),
                                                F.asc("file_offset")], n)
    return (top.orderBy("instance_name", "event_time", "file_path", "file_offset")
            .select("instance_name", local_wall("event_time", tz).alias("event_time_local"),
                    "event_name", "error_number", "severity", "state", "database_name", "host_name",
                    "login_name", "session_id", "message_text", "sql_text", "file_path", "file_offset"))


def cpu_timeline(raw: DataFrame, as_of=None, start_local: str | None = None,
                 end_local: str | None = None, tz: str = "UTC", event_name: str = CPU_EVENT) -> DataFrame:
    """Process and idle CPU percentages from the scheduler-monitor records in the window.

    The record travels as inner XML in data ``systemHealth``; it is parsed in a
    second, small ``from_xml`` only for the events that are kept.
    """
    start, end = incident_bounds(as_of, start_local, end_local, tz)
    return cpu_of(events(raw, names=[event_name], since=start, until=end), tz, event_name)


def cpu_of(ev: DataFrame, tz: str = "UTC", event_name: str = CPU_EVENT) -> DataFrame:
    """:func:`cpu_timeline` over events already parsed and cut to the window."""
    ev = ev.filter(F.col("event_name") == event_name)
    health = health_record(data(F.col("e"), "systemHealth"))["schedulerMonitorEvent"]["systemHealth"]
    return (distinct_rows(ev, "instance_name", "event_time", "file_path", "file_offset",
                          as_int(health["ProcessUtilization"]).alias("cpu_process_percent"),
                          as_int(health["SystemIdle"]).alias("cpu_idle_percent"))
            .orderBy("event_time", "instance_name", "file_path", "file_offset")
            .select("instance_name", local_wall("event_time", tz).alias("event_time_local"),
                    "cpu_process_percent", "cpu_idle_percent"))


def is_slow_call(min_us: int):
    """Predicate on a parsed event: an error, or a completed call slower than ``min_us``."""
    def keep(e: Column) -> Column:
        return (e["_name"] == "error_reported") | (
            e["_name"].isin(*COMPLETED_CALLS) & F.coalesce(as_long(data(e, "duration")) > min_us, F.lit(False)))
    return keep


def is_user_activity(above_severity: int):
    """Predicate on a parsed event: a statement start, or an error above ``above_severity``."""
    def keep(e: Column) -> Column:
        return e["_name"].isin(*STARTED_CALLS) | (
            (e["_name"] == "error_reported")
            & F.coalesce(as_int(data(e, "severity")) > above_severity, F.lit(False)))
    return keep


def capture_slow_calls(raw: DataFrame, min_us: int = 500_000) -> DataFrame:
    """Health capture: every error, plus completed calls slower than ``min_us`` µs.

    A NULL duration is not over the threshold; the error stack is kept for errors only.
    """
    ev = events(raw, names=["error_reported", *COMPLETED_CALLS], keep=is_slow_call(min_us))
    e = F.col("e")
    is_error = F.col("event_name") == "error_reported"
    return distinct_rows(ev, "instance_name", "event_time", "event_name",
                     as_long(data(e, "duration")).alias("duration_us"),
                     as_int(data(e, "error_number")).alias("error_number"),
                     as_int(data(e, "severity")).alias("severity"),
                     action(e, "sql_text").alias("sql_text"),
                     F.when(is_error, action(e, "tsql_stack")).alias("tsql_stack"),
                     "file_path", "file_offset")


def capture_user_activity(raw: DataFrame, above_severity: int = 10) -> DataFrame:
    """Activity capture: every statement start, plus errors above ``above_severity``.

    The database id is carried by the two start events only.
    """
    ev = events(raw, names=[*STARTED_CALLS, "error_reported"], keep=is_user_activity(above_severity))
    e = F.col("e")
    started = F.col("event_name").isin(*STARTED_CALLS)
    return distinct_rows(ev, "instance_name", "event_time", "event_name",
                     as_int(data(e, "severity")).alias("severity"),
                     action(e, "client_app_name").alias("app_name"),
                     action(e, "username").alias("username"),
                     action(e, "client_hostname").alias("client_host"),
                     action(e, "sql_text").alias("sql_text"),
                     F.when(started, as_int(action(e, "database_id"))).alias("database_id"),
                     "file_path", "file_offset")


#: Columns of the flat event history rows that :func:`event_normalize` returns, in order.
NORMALIZED_COLUMNS = ["instance_name", "collected_at", "session_name", "event_name", "event_time", "severity",
                      "error_number", "duration_ms", "cpu_time_ms", "logical_reads", "username", "client_host",
                      "app_name", "database_name", "sql_text"]


def normalize_columns(e: Column) -> list[Column]:
    """The flat event-history fields; durations and CPU from µs to whole ms."""
    return [
        as_int(data(e, "severity")).alias("severity"),
        as_int(data(e, "error_number")).alias("error_number"),
        F.floor(as_long(data(e, "duration")) / 1000).cast("bigint").alias("duration_ms"),
        F.floor(as_long(data(e, "cpu_time")) / 1000).cast("bigint").alias("cpu_time_ms"),
        as_long(data(e, "logical_reads")).alias("logical_reads"),
        action(e, "username").alias("username"),
        action(e, "client_hostname").alias("client_host"),
        action(e, "client_app_name").alias("app_name"),
        action(e, "database_name").alias("database_name"),
        action(e, "sql_text").alias("sql_text"),
    ]


def event_normalize(raw: DataFrame, as_of) -> DataFrame:
    """Every distinct well-formed event as a row of the flat event history table."""
    return normalized_of(parse_all(raw), as_of)


def normalized_of(parsed_all: DataFrame, as_of) -> DataFrame:
    """:func:`event_normalize` over a :func:`parse_all` result, so one parse can serve several sinks."""
    rows = distinct_rows(keep_events(parsed_all), "instance_name", "session_name", "event_name", "event_time",
                         *normalize_columns(F.col("e")))
    return rows.select("instance_name", ts_lit(as_of).alias("collected_at"), *rows.columns[1:])


def xe_files(raw: DataFrame, as_of) -> DataFrame:
    """The event-file registry: every file per instance and session, malformed rows included.

    ``n_events`` counts distinct rows of the file (exact repeats once).  Rows are
    first reduced per file and offset, then counted per file with a partial
    aggregate, so one very large file does not land whole on one task.
    """
    rows = raw.select("instance_name", "session_name", "file_path", "file_offset",
                      F.sha2("event_xml", 256).alias("d")).distinct()
    return (rows.groupBy("instance_name", "session_name", "file_path")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select("instance_name", ts_lit(as_of).alias("collected_at"), "session_name",
                    "file_path", "n_events"))


def cpu_by_database(raw: DataFrame, as_of=None, start_local: str | None = None, end_local: str | None = None,
                    tz: str = "UTC", n: int = 50) -> DataFrame:
    """Approximate CPU (ms) per database of the calls completed in the incident window.

    This reads the captured ``rpc_completed`` and ``sql_batch_completed`` events,
    whose ``cpu_time`` is in µs; it is the event-history counterpart of the
    plan-cache figure of :func:`fleetlens.operators.inventory.cpu_by_database`.
    A call without a database name is grouped under NULL.
    """
    start, end = incident_bounds(as_of, start_local, end_local, tz)
    return cpu_per_database_of(events(raw, names=list(COMPLETED_CALLS), since=start, until=end), n)


def cpu_per_database_of(ev: DataFrame, n: int = 50) -> DataFrame:
    """:func:`cpu_by_database` over events already parsed and cut to the window."""
    ev = ev.filter(F.col("event_name").isin(*COMPLETED_CALLS))
    per_db = (distinct_rows(ev, "instance_name", action(F.col("e"), "database_name").alias("database_name"),
                            as_long(data(F.col("e"), "cpu_time")).alias("cpu_us"))
              .groupBy("instance_name", "database_name")
              .agg((F.sum("cpu_us") / F.lit(1000.0)).alias("worker_time_ms_approx")))
    return top_per(per_db, ["instance_name"], [F.desc_nulls_last("worker_time_ms_approx"),
                                               F.asc_nulls_last("database_name")], n)


def stored_fields(ev: DataFrame) -> DataFrame:
    """Every distinct event of an event store (see ``plans.capture.store_events``) in flat, typed columns."""
    e = F.col("e")
    record = F.when(F.col("event_name") == CPU_EVENT, health_record(data(e, "systemHealth")))
    # a column of its own, so that both percentages come from one parse of the record
    ev = ev.withColumn("health", record["schedulerMonitorEvent"]["systemHealth"])
    return distinct_rows(ev, "instance_name", "session_name", "file_path", "file_offset", "event_time", "event_name",
                         *shred_columns(e), as_long(data(e, "duration")).alias("duration_us"),
                         as_long(data(e, "cpu_time")).alias("cpu_time_us"),
                         as_int(F.col("health.ProcessUtilization")).alias("cpu_process_percent"),
                         as_int(F.col("health.SystemIdle")).alias("cpu_idle_percent"))

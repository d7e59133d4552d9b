"""Capture jobs: compute a result once, then store it in history and export it as CSV.

The result is checkpointed into the cluster's checkpoint folder before it is
written anywhere, so both sinks receive exactly the same rows and a lost
executor never forces a recomputation that could differ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import maintenance, storage
from fleetlens.schemas import history_schema
from fleetlens.session import work_root
from fleetlens.sources.errorlog import errorlog_entries
from fleetlens.sources.repository import csv_export, snapshot_append
from fleetlens.sources.tables import exists


def computed_once(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def capture(result: DataFrame, table: str, history_path: str | None, export_folder: str | None,
            as_of, store: bool = True, csv: bool = True) -> DataFrame:
    """Send one computed result to the history table and to a CSV export; return the rows."""
    rows = computed_once(result)
    if store and history_path:
        snapshot_append(rows, history_path, table)
    if csv and export_folder:
        csv_export(rows, export_folder, table, as_of)
    return rows


def database_baseline_capture(databases: DataFrame, files: DataFrame, history_path: str | None,
                              export_folder: str | None, as_of, store: bool = True,
                              csv: bool = True) -> DataFrame:
    """Database baselines computed once, appended to history and exported as CSV."""
    return capture(storage.database_baseline(databases, files), "database_baseline", history_path,
                   export_folder, as_of, store, csv)


def index_stats_rows(index_stats: DataFrame) -> DataFrame:
    """Rows of the index history table: user-table index fragmentation and page counts."""
    return maintenance.index_fragmentation(index_stats).select(
        "instance_name", "collected_at", "database_name", "object_name", "index_name",
        F.col("avg_fragmentation_in_percent").alias("avg_fragmentation_percent"), "page_count")


def index_stats_capture(index_stats: DataFrame, history_path: str) -> int:
    """Append index fragmentation to the index history; stored captures are skipped whole."""
    return snapshot_append(index_stats_rows(index_stats), history_path, "index_stats_snapshot")


#: What tells a stored error-log entry apart: a restarted file counts its lines from 1 again.
_ENTRY_KEY = ["instance_name", "file_path", "line_no", "log_date"]


def errorlog_history_append(lines: DataFrame, history_path: str) -> int:
    """Append parsed error-log entries that the history lacks; return the rows written.

    An entry that has gained lines since it was stored is appended again, and
    :func:`errorlog_history` gives its longest version.
    """
    spark = lines.sparkSession
    entries = errorlog_entries(lines)
    if exists(spark, history_path):
        stored = (spark.read.schema(history_schema("audit_errorlog")).parquet(history_path)
                  .groupBy(*_ENTRY_KEY).agg(F.max(F.length("message")).alias("stored")))
        entries = (entries.join(stored, _ENTRY_KEY, "left")
                   .filter(F.col("stored").isNull() | (F.length("message") > F.col("stored"))).drop("stored"))
    entries = entries.select(*history_schema("audit_errorlog").names).persist()
    try:
        n = entries.count()
        if n:
            entries.write.mode("append").parquet(history_path)
    finally:
        entries.unpersist()
    return n


def errorlog_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored error-log entries, each once and in its longest version."""
    stored = spark.read.schema(history_schema("audit_errorlog")).parquet(history_path)
    longest = F.max_by(F.struct("log_source", "message"), F.length("message"))
    return stored.groupBy(*_ENTRY_KEY).agg(longest.alias("entry")).select(*_ENTRY_KEY, "entry.*")


def history_folder(df: DataFrame, *parts: str) -> str:
    return os.path.join(work_root(df.sparkSession), *parts)


def health_capture(cluster_health: DataFrame, replica_health: DataFrame, history_root: str | None,
                   export_folder: str | None, as_of, store: bool = True, csv: bool = True) -> dict[str, DataFrame]:
    """Cluster and replica health of every capture, each computed once, appended to its history and exported as CSV."""
    return capture_all({"health_fci": cluster_health, "health_hadr": replica_health}, history_root, export_folder, as_of, store, csv)


#: Columns kept with each stored event so that a re-load can recognise it.
EVENT_LINEAGE = ["file_path", "file_offset", "xml_digest"]


#: Events parsed in one task.
TASK_EVENTS = 1 << 15


def parsed_once(raw: DataFrame) -> DataFrame:
    """Every row of an event export parsed once, kept in the checkpoint folder (see ``events.parse_all``).

    The rows are first dealt out by their time, :data:`TASK_EVENTS` to a task.  An export may have
    all its rows in one block that only one task can read, and a parse is many times larger than
    the compressed XML.  A task then has few dates, so tables partitioned by date get few files.
    The time's text is enough for that: it is in the order of time but for events of other zones.
    """
    from fleetlens.functions.xml import raw_attribute
    from fleetlens.operators import events as ev

    work_root(raw.sparkSession)
    n_tasks = -(-raw.count() // TASK_EVENTS)
    if n_tasks > 1:
        raw = raw.repartitionByRange(n_tasks, raw_attribute("event_xml", "timestamp"), "file_path", "file_offset")
    return ev.parse_all(raw).checkpoint(eager=True)


def event_history_rows(parsed_all: DataFrame, as_of) -> DataFrame:
    """Rows of the event history for a :func:`parsed_once` result: one per distinct well-formed event.

    Each row is an ``event_normalize`` row plus the event's origin, document
    digest and UTC date (the history's partition).
    """
    from fleetlens.common import ts_lit, utc_date
    from fleetlens.operators import events as ev

    rows = ev.distinct_rows(ev.keep_events(parsed_all), "instance_name", "session_name", "event_name", "event_time",
                            *ev.normalize_columns(F.col("e")), "file_path", "file_offset", "xml_digest")
    return rows.select("instance_name", ts_lit(as_of).alias("collected_at"), *rows.columns[1:],
                       utc_date("event_time").alias("event_date"))


def load_event_history(raw: DataFrame, history_path: str, as_of, parsed_all: DataFrame | None = None,
                       rows: DataFrame | None = None) -> tuple[int, int]:
    """Append the distinct well-formed events of ``raw`` to the event history.

    Returns ``(rows written, malformed rows dropped)``; the malformed count is
    also logged.  Each stored event keeps its origin and document digest, and
    events already stored are skipped, so loading the same input again writes
    nothing.  The history is partitioned by the UTC date of the event.  The
    export is parsed once, into the checkpoint folder, and both the rows and the
    malformed count come from that one parse.  A caller that needs the parse or
    the rows for more passes them (see :func:`parsed_once` and
    :func:`event_history_rows`), so nothing is parsed or de-duplicated twice.
    """
    import logging

    from fleetlens.functions.xml import is_well_formed

    if parsed_all is None:
        parsed_all = parsed_once(raw)
    if rows is None:
        rows = event_history_rows(parsed_all, as_of)
    rows = _not_stored(rows, history_path, ["instance_name", "session_name", *EVENT_LINEAGE, "event_date"])
    rows = rows.persist()
    try:
        written = rows.count()
        if written:
            rows.write.mode("append").partitionBy("event_date").parquet(history_path)
    finally:
        rows.unpersist()
    bad = parsed_all.filter(~is_well_formed(F.col("e"))).count()
    logging.getLogger("fleetlens").info("event load: %d rows written, %d malformed rows dropped", written, bad)
    return written, bad


def _not_stored(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not yet in the table at ``path`` (NULLs compare equal)."""
    spark = rows.sparkSession
    if not exists(spark, path):
        return rows
    stored = spark.read.parquet(path).select(*key)
    same = [rows[c].eqNullSafe(stored[c]) for c in key]
    return rows.join(stored, same, "left_anti")


def _append_events(rows: DataFrame, store_path: str, n: int) -> None:
    if n:
        rows.write.mode("append").partitionBy("event_date").parquet(store_path)


def store_events(raw: DataFrame, store_path: str, parsed_all: DataFrame | None = None) -> int:
    """Append the well-formed events of ``raw``, parsed, to an event store; return rows written.

    Each row keeps the event's origin, document digest, name, time and whole
    parse, partitioned by the UTC date of the event, so the windowed event
    operators can run over the store (``operators.events.stored_events``) and
    read only the days they cover, without reading or parsing the XML again.
    Events already stored are skipped, so loading the same export twice writes
    nothing.  Malformed rows are counted and logged.  Exact repeated rows of the export are stored as they are and
    counted once by the operators, as with the export itself.
    """
    import logging

    from fleetlens.common import utc_date
    from fleetlens.functions.xml import is_well_formed
    from fleetlens.operators import events as ev

    if parsed_all is None:
        parsed_all = parsed_once(raw)
    rows = ev.keep_events(parsed_all).withColumn("event_date", utc_date("event_time"))
    good = is_well_formed(F.col("e"))
    written, bad = parsed_all.agg(F.count_if(good), F.count_if(~good)).first()
    if not exists(parsed_all.sparkSession, store_path):
        _append_events(rows, store_path, written)
    else:
        # digests tell what is new, so whole events are joined only if some of them, but not all, are stored
        digest = ev.digest_of(*ev.ORIGIN, "xml_digest")
        stored = parsed_all.sparkSession.read.parquet(store_path).select(digest.alias("stored"))
        new = rows.select(digest.alias("new")).join(stored, F.col("new") == F.col("stored"), "left_anti").persist()
        try:
            found, written = written, new.count()
            if written < found:
                rows = rows.join(new, digest == F.col("new"), "left_semi")
            _append_events(rows, store_path, written)
        finally:
            new.unpersist()
    logging.getLogger("fleetlens").info("event store: %d rows written, %d malformed rows dropped", written, bad)
    return written


def capture_all(results: dict[str, DataFrame], history_root: str | None, export_folder: str | None, as_of,
                store: bool = True, csv: bool = True) -> dict[str, DataFrame]:
    """Run a capture group: each ``{history table: result}`` is computed once, then stored and exported.

    The ``baseline`` group is ``instance_baseline`` and ``database_baseline``;
    the ``health`` group is ``health_fci`` and ``health_hadr``.  Either sink can
    be switched off.
    """
    return {table: capture(df, table, os.path.join(history_root, table) if history_root else None,
                           export_folder, as_of, store, csv)
            for table, df in results.items()}

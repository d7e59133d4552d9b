"""Files and sizes: cumulative I/O per file and per drive, and database baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import K

_IO = [("reads", "num_of_reads"), ("writes", "num_of_writes"), ("bytes_read", "num_of_bytes_read"),
       ("bytes_written", "num_of_bytes_written")]


def _db_names(databases: DataFrame) -> DataFrame:
    """One name per (capture, database_id): rows sharing that key are copies, so a
    distinct (a hash aggregate) collapses them."""
    return databases.select(*K, "database_id", F.col("name").alias("database_name")).distinct()


def io_by_file(file_stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Cumulative I/O of every file at each capture, busiest (reads + writes) first.

    The database name comes from the same capture and is NULL when the database
    is not in the snapshot.  No time window applies: the counters are cumulative.
    """
    out = (
        file_stats.join(_db_names(databases), [*K, "database_id"], "left")
        .select(*K, "database_id", "database_name", "file_id", "type_desc", "physical_name",
                *[F.col(src).alias(dst) for dst, src in _IO],
                "io_stall_read_ms", "io_stall_write_ms", "io_stall")
    )
    return out.orderBy(*K, F.desc(F.col("reads") + F.col("writes")), "database_id", "file_id")


def io_by_drive(file_stats: DataFrame) -> DataFrame:
    """Cumulative I/O summed per drive letter at each capture, busiest first.

    The drive is the upper-cased first character of the path, so ``d:\\`` and
    ``D:\\`` merge and network paths group under ``\\``.
    """
    drive = F.upper(F.substring("physical_name", 1, 1)).alias("drive_letter")
    sums = [F.sum(src).alias(dst) for dst, src in _IO] + [
        F.sum("io_stall_read_ms").alias("io_stall_read_ms"),
        F.sum("io_stall_write_ms").alias("io_stall_write_ms"),
        F.sum("io_stall").alias("io_stall_ms"),
    ]
    return (file_stats.groupBy(*K, drive).agg(*sums)
            .orderBy(*K, F.desc(F.col("reads") + F.col("writes")), "drive_letter"))


_COUNTERS = ["num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written", "io_stall_read_ms",
             "io_stall_write_ms"]


def file_io_deltas(file_stats: DataFrame, databases: DataFrame) -> DataFrame:
    """I/O of every file since its previous capture: the two-sample measure of I/O in a window.

    The file counters are cumulative since the instance started, so the I/O of
    an interval is the difference between two captures of the same file.  A
    counter lower than before means the instance restarted in between; the
    row is flagged ``counters_reset`` and shows the counts since the restart
    (the current values).  Average latencies are stall time per read or write,
    NULL when there were none.  A file's first capture has no interval and no
    row.  The previous capture is looked up per file, so each window partition
    holds one file's captures and a busy instance spreads over its files.
    """
    per_file = Window.partitionBy("instance_name", "database_id", "file_id").orderBy("collected_at")
    prev = file_stats.select(*K, "database_id", "file_id", "type_desc", "physical_name", *_COUNTERS,
                             F.lag("collected_at").over(per_file).alias("prev_collected_at"),
                             *[F.lag(c).over(per_file).alias(f"prev_{c}") for c in _COUNTERS])
    # A copy of a capture (equal in its key) follows its twin: it is no interval.
    prev = prev.filter(F.col("prev_collected_at") < F.col("collected_at"))
    reset = F.greatest(*[F.col(c) < F.col(f"prev_{c}") for c in _COUNTERS])
    delta = {c: F.when(F.col("counters_reset"), F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}"))
             for c in _COUNTERS}
    out = (prev.withColumn("counters_reset", reset)
           .join(_db_names(databases), [*K, "database_id"], "left")
           .select(*K, "prev_collected_at", "database_id", "database_name", "file_id", "type_desc", "physical_name",
                   ((F.unix_micros("collected_at") - F.unix_micros("prev_collected_at")) / 1_000_000.0)
                   .alias("interval_sec"),
                   delta["num_of_reads"].alias("reads"), delta["num_of_writes"].alias("writes"),
                   delta["num_of_bytes_read"].alias("bytes_read"), delta["num_of_bytes_written"].alias("bytes_written"),
                   delta["io_stall_read_ms"].alias("io_stall_read_ms"),
                   delta["io_stall_write_ms"].alias("io_stall_write_ms"), "counters_reset"))
    out = out.select("*",
                     F.when(F.col("reads") > 0, F.col("io_stall_read_ms") / F.col("reads")).alias("avg_read_ms"),
                     F.when(F.col("writes") > 0, F.col("io_stall_write_ms") / F.col("writes")).alias("avg_write_ms"))
    return out.orderBy(*K, F.desc(F.col("io_stall_read_ms") + F.col("io_stall_write_ms")), "database_id", "file_id")


def _mb(pages):
    return F.round(pages * 8 / F.lit(1024).cast("decimal(10,0)"), 2).cast("decimal(18,2)")


def database_baseline(databases: DataFrame, files: DataFrame) -> DataFrame:
    """Settings and data, log and used-log sizes in MB of each database with id > 1.

    Sizes are 8 KB pages summed per file type (``ROWS`` for data, ``LOG`` for
    the log and its used space), times 8 / 1024, rounded half up to 2 decimals.
    A database with no such file, or only NULLs, shows NULL rather than 0; files
    of databases missing from the snapshot are ignored.  The per-database sums are
    a partial aggregate before the shuffle, then a left join on the capture key.
    """
    is_rows = F.upper(F.col("type_desc")) == "ROWS"
    is_log = F.upper(F.col("type_desc")) == "LOG"
    sizes = files.groupBy(*K, "database_id").agg(
        F.sum(F.when(is_rows, F.col("size"))).alias("rows_pages"),
        F.sum(F.when(is_log, F.col("size"))).alias("log_pages"),
        F.sum(F.when(is_log, F.col("space_used"))).alias("log_used_pages"),
    )
    dbs = databases.filter(F.col("database_id") > 1).dropDuplicates([*K, "database_id"])
    return (
        dbs.join(sizes, [*K, "database_id"], "left")
        .select(*K, F.col("name").alias("database_name"), "database_id", "compatibility_level",
                "state_desc", "recovery_model_desc", "user_access_desc",
                _mb(F.col("rows_pages")).alias("db_size_mb"),
                _mb(F.col("log_pages")).alias("log_size_mb"),
                _mb(F.col("log_used_pages")).alias("log_used_mb"))
    )


_SETTINGS = ["compatibility_level", "state_desc", "recovery_model_desc", "user_access_desc"]


def baseline_drift(baselines: DataFrame) -> DataFrame:
    """How each database's baseline moved since the database was last captured.

    For every database baseline row: the latest earlier capture that has the
    database, the change of data and log size in MB (NULL when either side is
    unknown), the settings whose value changed, and a status: ``new`` when no
    earlier capture has the database, ``changed`` when a setting changed,
    ``same`` otherwise.  A capture may miss a database, so its instance's previous
    one doesn't decide.  :func:`dropped_databases` lists those that are gone.
    """
    captures = baselines.select(*K, "database_id").distinct()
    prev_capture = captures.withColumn("prev_collected_at", F.lag("collected_at").over(
        Window.partitionBy("instance_name", "database_id").orderBy("collected_at")))
    prev = baselines.select("instance_name", F.col("collected_at").alias("prev_collected_at"), "database_id",
                            F.col("db_size_mb").alias("prev_db_size_mb"), F.col("log_size_mb").alias("prev_log_size_mb"),
                            *[F.col(c).alias(f"prev_{c}") for c in _SETTINGS], F.lit(True).alias("seen"))
    joined = (baselines.join(prev_capture, [*K, "database_id"], "left")
              .join(prev, ["instance_name", "prev_collected_at", "database_id"], "left"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in _SETTINGS]),
                       lambda x: x.isNotNull())
    status = (F.when(F.col("seen").isNull(), F.lit("new"))
              .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("same")))
    return joined.select(*K, "database_id", "database_name", "prev_collected_at",
                         (F.col("db_size_mb") - F.col("prev_db_size_mb")).alias("db_size_mb_change"),
                         (F.col("log_size_mb") - F.col("prev_log_size_mb")).alias("log_size_mb_change"),
                         F.when(F.col("seen").isNull(), F.array().cast("array<string>")).otherwise(changed)
                         .alias("changed_settings"),
                         status.alias("status"))


def file_space(files: DataFrame, databases: DataFrame) -> DataFrame:
    """Size, used and free space of every database file at each capture, fullest first.

    Sizes are 8 KB pages shown in MB (two decimals, half up); ``used_pct`` is
    used / size x 100, NULL when the used space is unknown or the file is empty.
    """
    def mb(c: str):
        return _mb(F.col(c))

    pct = F.when(F.col("size") > 0, F.round(F.col("space_used") * 100.0 / F.col("size"), 2))
    return (files.join(_db_names(databases), [*K, "database_id"], "left")
            .select(*K, "database_id", "database_name", "file_id", "type_desc", "physical_name",
                    mb("size").alias("size_mb"), mb("space_used").alias("used_mb"),
                    (mb("size") - mb("space_used")).alias("free_mb"), pct.alias("used_pct"))
            .orderBy(*K, F.desc_nulls_last("used_pct"), "database_id", "file_id"))


def dropped_databases(databases: DataFrame, files: DataFrame, backup_status: DataFrame) -> DataFrame:
    """User databases that are missing from their instance's latest capture.

    One row per database, told apart by instance and exact name: when it was last
    captured, how many of the instance's captures came later, the size of its data
    files then in MB, and its newest full backup in all history.  A database that
    was away and came back isn't listed.  System databases (ids 1 to 4) only count
    as signs of a capture.
    """
    captures = databases.select(*K).distinct()
    latest = captures.groupBy("instance_name").agg(F.max("collected_at").alias("latest"))
    seen = (databases.filter(F.col("database_id") > 4).groupBy("instance_name", F.col("name").alias("database_name"))
            .agg(F.max(F.struct("collected_at", "database_id")).alias("last")))
    gone = (seen.join(latest, "instance_name").filter(F.col("last.collected_at") < F.col("latest"))
            .select("instance_name", "database_name", F.col("last.collected_at").alias("last_seen"), F.col("last.database_id").alias("database_id")))
    missed = (gone.select("instance_name", "last_seen").distinct().join(captures, "instance_name")
              .filter(F.col("collected_at") > F.col("last_seen"))
              .groupBy("instance_name", "last_seen").agg(F.count(F.lit(1)).alias("captures_missed")))
    sizes = (files.filter(F.col("type_desc") == "ROWS").groupBy(*K, "database_id").agg(_mb(F.sum("size")).alias("last_size_mb"))
             .withColumnRenamed("collected_at", "last_seen"))
    backups = backup_status.groupBy("instance_name", "database_name").agg(F.max("last_full").alias("last_full"))
    return (gone.join(missed, ["instance_name", "last_seen"])
            .join(sizes, ["instance_name", "last_seen", "database_id"], "left")
            .join(backups, ["instance_name", "database_name"], "left")
            .select("instance_name", "database_name", "last_seen", "captures_missed", "last_size_mb", "last_full"))

"""Server error logs: collected lines folded back into timestamped entries.

A line that starts ``yyyy-MM-dd HH:mm:ss.SS`` and a blank opens an entry: the
time, a source token (``Server``, ``Logon``, ``spid51``...) and the message.
Every later line without such a start (tabbed details, stack frames, blank
lines) continues the entry above it.  Lines before a file's first entry are
dropped.

Finding each line's entry is a running maximum of start line numbers.  It is
computed in two levels so that no task ever holds a whole file: within blocks
of ``block_lines`` consecutive lines, and across blocks from one small row per
block.  Entries are then assembled by a grouping on (file, first line).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.common import instant_from_utc_wall, last, percent_decode, top_per

_FILE = ["instance_name", "file_path"]
ENTRY_START = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})[ \t]"
_ENTRY = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})[ \t]+([^ \t]*)[ \t]*(.*)$"


def errorlog_entries(lines: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Entries ``(instance_name, file_path, line_no, log_date, log_source, message)``, unordered."""
    text = F.regexp_replace("line", r"\r\z", "")
    df = lines.select(*_FILE, "line_no", text.alias("text"))
    df = df.withColumn("is_start", F.col("text").rlike(ENTRY_START))
    df = df.withColumn("block", F.floor(F.col("line_no") / block_lines))
    start_no = F.when(F.col("is_start"), F.col("line_no"))
    in_block = Window.partitionBy(*_FILE, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("start_in_block", F.max(start_no).over(in_block))
    per_block = df.groupBy(*_FILE, "block").agg(F.max(start_no).alias("last_start"))
    before = Window.partitionBy(*_FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*_FILE, "block", F.max("last_start").over(before).alias("carried"))
    df = (df.join(carry, [*_FILE, "block"], "left")
          .withColumn("entry", F.coalesce("start_in_block", "carried"))
          .filter(F.col("entry").isNotNull()))
    piece = F.when(F.col("is_start"), F.regexp_extract("text", _ENTRY, 3)).otherwise(F.col("text"))
    head = F.col("line_no") == F.col("entry")
    stamp = F.regexp_extract("text", _ENTRY, 1).try_cast("timestamp_ntz")
    df = df.select(*_FILE, "entry", "line_no", piece.alias("piece"),
                   F.when(head, stamp).alias("stamp"),
                   F.when(head, F.regexp_extract("text", _ENTRY, 2)).alias("source"))
    return (df.groupBy(*_FILE, "entry")
            .agg(F.max("stamp").alias("stamp"), F.max("source").alias("log_source"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "piece"))),
                                          lambda s: s["piece"]), "\n").alias("message"))
            .select(*_FILE, F.col("entry").alias("line_no"),
                    instant_from_utc_wall("stamp").alias("log_date"), "log_source", "message"))


def errorlog_scan(lines: DataFrame, n: int | None = None) -> DataFrame:
    """Error-log entries newest first (ties by file and line); ``n`` keeps only the first n."""
    out = errorlog_entries(lines).orderBy(F.desc("log_date"), "file_path", "line_no")
    return out.limit(n) if n is not None else out


def entry_start_time(line: str | Column) -> Column:
    """The time of a line that opens an entry, as an instant; NULL for any other line.

    Every entry's ``log_date`` is the time of its opening line, so the newest
    opening line gives the newest entry without assembling entries.
    """
    return instant_from_utc_wall(F.regexp_extract(line, ENTRY_START, 1).try_cast("timestamp_ntz"))


def errorlog_top_messages(lines: DataFrame, as_of, days: int = 7, n: int = 20) -> DataFrame:
    """The weekly error-log review: each instance's most frequent messages before the report time.

    Entries with ``as_of - days <= log_date < as_of`` are grouped by instance
    and the first line of their message, compared exactly as logged.  Each
    group gives its entry count, first and last sighting, and the source of its
    latest entry (ties by file and line).  The ``n`` most frequent groups of
    each instance are kept (ties: latest sighting first, then message).  The
    counts combine map-side and the per-instance top-k runs on both sides of
    the shuffle, so a busy instance never sends all its groups to one task.
    """
    entries = errorlog_entries(lines).filter(last("log_date", as_of, _dt.timedelta(days=days)))
    first_line = F.split("message", "\n", 2)[0]
    groups = (entries.groupBy("instance_name", first_line.alias("message"))
              .agg(F.count(F.lit(1)).alias("n_entries"), F.min("log_date").alias("first_seen"),
                   F.max("log_date").alias("last_seen"),
                   F.max_by("log_source", F.struct("log_date", "file_path", "line_no")).alias("last_source")))
    top = top_per(groups, ["instance_name"],
                  [F.desc("n_entries"), F.desc("last_seen"), F.asc("message")], n)
    return top.orderBy("instance_name", F.desc("n_entries"), F.desc("last_seen"), "message")


def read_errorlog_files(spark, glob: str, instance_name: str | None = None) -> DataFrame:
    """Read collected error-log text files into ``(instance_name, file_path, line_no, line)``.

    Each file is read whole (``wholetext``) so that line numbers are exact; the
    instance is the parent folder name, percent-decoded, unless given.
    """
    files = spark.read.text(glob, wholetext=True).select(
        percent_decode(F.col("_metadata.file_path")).alias("file_path"), F.col("value"))
    inst = F.lit(instance_name) if instance_name else percent_decode(
        F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1))
    lines = files.select(inst.alias("instance_name"), "file_path",
                         # A newline at the very end closes the last line rather than opening one.
                         F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"))
    return lines.select("instance_name", "file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")

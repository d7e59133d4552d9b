"""Reading captured event files: XML text exports rolled over per instance and session.

Files are laid out as ``<instance, %5C for \\>/<session>_<n>.xel.xml`` and hold
one ``<event ...>...</event>`` document after another.  Each file is read whole
(files roll over at a fixed size, so a file is bounded) and split at every
closing tag; the position of an event in its file is its ``file_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.common import percent_decode

_CLOSE = "</event>"


def event_file_scan(spark: SparkSession, glob: str) -> DataFrame:
    """Every event of every file matching ``glob``, as rows shaped like ``xe_raw``.

    ``instance_name`` is the percent-decoded parent folder, ``session_name`` the
    file name before its last ``_<n>``.  Blank text after the last event of a
    file is dropped; a truncated last event is kept as it is (the parsers drop
    it as malformed).
    """
    files = spark.read.text(glob, wholetext=True).select(
        percent_decode(F.col("_metadata.file_path")).alias("full_path"), "value")
    rel = F.regexp_extract("full_path", r"([^/]+/[^/]+)$", 1)
    pieces = files.select(
        percent_decode(F.regexp_extract("full_path", r"([^/]+)/[^/]+$", 1)).alias("instance_name"),
        F.regexp_extract("full_path", r"/([^/]+)_\d+\.xel\.xml$", 1).alias("session_name"),
        rel.alias("file_path"),
        F.posexplode(F.split("value", _CLOSE)).alias("file_offset", "piece"))
    return (pieces.filter(F.btrim("piece", F.lit(" \t\r\n")) != "")
            .select("instance_name", "session_name", "file_path", F.col("file_offset").cast("bigint"),
                    F.concat(F.regexp_replace("piece", r"^\s+", ""), F.lit(_CLOSE)).alias("event_xml")))

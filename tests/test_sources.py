"""Reading raw files: event XML exports and error-log text files."""

import os

from fleetlens.operators import events
from fleetlens.plans import capture
from fleetlens.sources import errorlog
from fleetlens.sources.events import event_file_scan


def test_event_files_are_split_into_events(spark, tmp_root):
    folder = os.path.join(tmp_root, "SRV%5CA")
    os.makedirs(folder)
    # Made-up event files for the test; the second file ends in a deliberately truncated event.
    docs = ['<event name="attention" timestamp="2024-01-01T00:00:00Z"></event>',
            '<event name="error_reported" timestamp="2024-01-01T00:00:01Z"><data name="severity"><value>16'
            '</value></data></event>']
    with open(os.path.join(folder, "health_clone_0.xel.xml"), "w", encoding="utf-8") as f:
        f.write("\n".join(docs) + "\n")
    with open(os.path.join(folder, "user_activity_3.xel.xml"), "w", encoding="utf-8") as f:
        f.write(docs[0] + '\n<event name="rpc_starting" timestamp="2024-01-0')
    raw = event_file_scan(spark, os.path.join(tmp_root, "*", "*.xel.xml"))
    rows = sorted((r["session_name"], r["file_offset"], r["instance_name"]) for r in raw.collect())
    assert rows == [("health_clone", 0, "SRV\\A"), ("health_clone", 1, "SRV\\A"),
                    ("user_activity", 0, "SRV\\A"), ("user_activity", 1, "SRV\\A")]
    shredded = events.event_shred(raw).collect()
    assert len(shredded) == 3 and events.malformed(raw).count() == 1
    assert {r["severity"] for r in shredded} == {None, 16}


def test_errorlog_files_are_numbered_per_file(spark, tmp_root):
    folder = os.path.join(tmp_root, "SRV%5CA")
    os.makedirs(folder)
    # Made-up log lines for the test.
    with open(os.path.join(folder, "ERRORLOG"), "w", encoding="utf-8") as f:
        f.write("2024-01-02 17:47:32.57 Logon Timeout expired.\r\n\tdetail\r\n2024-01-02 17:48:00.00 Server ok\r\n")
    lines = errorlog.read_errorlog_files(spark, os.path.join(tmp_root, "*", "ERRORLOG"))
    entries = errorlog.errorlog_scan(lines).collect()
    assert [(e["line_no"], e["log_source"], e["message"], e["instance_name"]) for e in entries] == [
        (3, "Server", "ok", "SRV\\A"), (1, "Logon", "Timeout expired.\n\tdetail", "SRV\\A")]


def test_capture_group_writes_each_table_and_export(spark, tmp_root):
    df = spark.createDataFrame([("SRV\\A", None, True, "N1", "SRV", "SRV\\A")],
                               "instance_name string, collected_at timestamp, is_clustered boolean, "
                               "active_node string, machine_name string, server_name string")
    from pyspark.sql import functions as F
    df = df.withColumn("collected_at", F.lit("2024-01-31 00:00:00").cast("timestamp"))
    out = capture.capture_all({"health_fci": df}, os.path.join(tmp_root, "h"), os.path.join(tmp_root, "x"),
                              "2024-01-31T00:00:00Z")
    assert out["health_fci"].count() == 1
    assert spark.read.parquet(os.path.join(tmp_root, "h", "health_fci")).count() == 1
    assert os.listdir(os.path.join(tmp_root, "x")) == ["health_fci_20240131_000000"]

"""Event parsing checked against a plain-Python parse, plus hand-made edge cases."""

import datetime as dt
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from fleetlens.operators import events

from conftest import data_dir

UTC = dt.timezone.utc


def _first(root, tag, name):
    for child in root.findall(tag):
        if child.get("name") == name:
            v = child.find("value")
            if v is None:
                return None
            return v.text if v.text is not None else ""
    return None


def _int(s):
    try:
        return int(s.strip()) if s is not None else None
    except ValueError:
        return None


def brute_force_shred(rows):
    out = []
    for inst, sess, path, off, xml in set(rows):
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        ts = root.get("timestamp")
        t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
        out.append((inst, path, off, t, root.get("name"),
                    _int(_first(root, "data", "error_number")), _int(_first(root, "data", "severity")),
                    _int(_first(root, "data", "state")), _first(root, "data", "message"),
                    _first(root, "action", "sql_text"), _first(root, "action", "database_name"),
                    _first(root, "action", "client_hostname"), _first(root, "action", "username"),
                    _int(_first(root, "action", "session_id"))))
    return sorted(out, key=repr)


def test_event_shred_matches_python_parse(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/xe_raw.parquet")
    pdf = pd.read_parquet(f"{data_dir('sf0.001')}/xe_raw.parquet")
    want = brute_force_shred([tuple(r) for r in pdf.itertuples(index=False)])
    got = sorted([tuple(r) for r in events.event_shred(raw).collect()], key=repr)
    assert len(got) == len(want)
    assert got == want


def _raw(spark, docs, instance="SRV\\A"):
    rows = [(instance, "health_clone", f"f{i % 2}.xml", i, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "instance_name string, session_name string, file_path string, "
                                       "file_offset bigint, event_xml string")


def ev(name, ts, data=(), action=()):
    d = "".join(f'<data name="{k}"><value>{v}</value></data>' for k, v in data)
    a = "".join(f'<action name="{k}"><value>{v}</value></action>' for k, v in action)
    return f'<event name="{name}" package="sqlserver" timestamp="{ts}">{d}{a}</event>'


def test_shred_edge_cases(spark):
    # Made-up events for the test; the last one is deliberately truncated.
    docs = [
        ev("error_reported", "2024-01-30T23:10:00.123Z", [("severity", "16"), ("severity", "3"),
                                                         ("message", "a &lt; b &amp; c")]),
        ev("error_reported", "2024-01-30T23:11:00Z", [("severity", "x1")], [("sql_text", "  select 1\r\n")]),
        ev("error_reported", "2024-01-30T23:12:00Z")[:-9],
    ]
    raw = _raw(spark, docs).unionByName(_raw(spark, docs[:1]))
    got = {r["event_time"].minute: r for r in events.event_shred(raw).collect()}
    assert set(got) == {10, 11}
    assert got[10]["severity"] == 16 and got[10]["state"] is None
    assert got[10]["message_text"] == "a < b & c"
    assert got[11]["severity"] is None and got[11]["sql_text"] == "  select 1\n"
    assert events.malformed(raw).count() == 1


def test_capture_thresholds_are_strict(spark):
    docs = [
        ev("rpc_completed", "2024-01-01T00:00:00Z", [("duration", "500000")]),
        ev("rpc_completed", "2024-01-01T00:00:01Z", [("duration", "500001")]),
        ev("sql_batch_completed", "2024-01-01T00:00:02Z"),
        ev("error_reported", "2024-01-01T00:00:03Z", [("severity", "10")], [("tsql_stack", "&lt;frame/&gt;")]),
        ev("error_reported", "2024-01-01T00:00:04Z", [("severity", "11")]),
        ev("rpc_starting", "2024-01-01T00:00:05Z", action=[("database_id", "7")]),
        ev("attention", "2024-01-01T00:00:06Z"),
    ]
    raw = _raw(spark, docs)
    slow = {r["event_time"].second: r for r in events.capture_slow_calls(raw).collect()}
    assert set(slow) == {1, 3, 4}
    assert slow[3]["tsql_stack"] == "<frame/>" and slow[1]["tsql_stack"] is None
    assert slow[1]["duration_us"] == 500001
    act = {r["event_time"].second: r for r in events.capture_user_activity(raw).collect()}
    assert set(act) == {4, 5}
    assert act[5]["database_id"] == 7 and act[4]["database_id"] is None


def test_incident_window_is_inclusive_and_local(spark):
    docs = [ev("error_reported", "2024-07-01T08:00:00Z"), ev("attention", "2024-07-01T09:00:00Z"),
            ev("deadlock", "2024-07-01T09:00:00.001Z"), ev("rpc_starting", "2024-07-01T08:30:00Z")]
    raw = _raw(spark, docs)
    # Warsaw is UTC+2 in July: 10:00-11:00 local is 08:00-09:00 UTC.
    out = events.incident_window(raw, start_local="2024-07-01 10:00:00", end_local="2024-07-01 11:00:00",
                                 tz="Europe/Warsaw").collect()
    assert sorted(r["event_name"] for r in out) == ["attention", "error_reported", "rpc_starting"]
    assert all(r["event_time_local"] == r["event_time"] + dt.timedelta(hours=2) for r in out)
    errs = events.incident_errors(raw, start_local="2024-07-01 10:00:00", end_local="2024-07-01 11:00:00",
                                  tz="Europe/Warsaw", n=1).collect()
    assert [r["event_name"] for r in errs] == ["error_reported"]


def test_incident_errors_top_n_per_instance(spark):
    docs = [ev("error_reported", f"2024-01-01T00:00:{s:02d}Z") for s in range(10)]
    raw = _raw(spark, docs, "SRV\\A").unionByName(_raw(spark, docs[::-1], "SRV\\B"))
    out = events.incident_errors(raw, as_of="2024-01-01T00:30:00Z", n=3).collect()
    got = sorted((r["instance_name"], r["event_time_local"].second) for r in out)
    assert got == [(i, s) for i in ("SRV\\A", "SRV\\B") for s in range(3)]


def test_cpu_timeline_reads_nested_record(spark):
    rec = ('<record record_id="7"><schedulerMonitorEvent><systemHealth><ProcessUtilization>42'
           '</ProcessUtilization><SystemIdle>5x</SystemIdle></systemHealth></schedulerMonitorEvent></record>')
    docs = [f'<event name="{events.CPU_EVENT}" timestamp="2024-01-01T00:10:00Z"><data name="systemHealth">'
            f'<value>{rec}</value></data></event>',
            f'<event name="{events.CPU_EVENT}" timestamp="2024-01-01T00:05:00Z"></event>']
    out = events.cpu_timeline(_raw(spark, docs), as_of="2024-01-01T01:00:00Z").collect()
    assert [(r["cpu_process_percent"], r["cpu_idle_percent"]) for r in out] == [(None, None), (42, None)]


def test_xe_files_counts_distinct_rows(spark):
    # Made-up events for the test; the second one is deliberately truncated.
    docs = [ev("attention", "2024-01-01T00:00:00Z"), "<event name="]
    raw = _raw(spark, docs)
    raw = raw.unionByName(raw)
    out = {r["file_path"]: r["n_events"] for r in events.xe_files(raw, "2024-02-01").collect()}
    assert out == {"f0.xml": 1, "f1.xml": 1}


def test_event_normalize_units(spark):
    docs = [ev("rpc_completed", "2024-01-01T00:00:00Z", [("duration", "1999"), ("cpu_time", "1000"),
                                                          ("logical_reads", "5")],
               [("client_app_name", "app"), ("client_hostname", "h"), ("username", "u")])]
    r = events.event_normalize(_raw(spark, docs), "2024-02-01T00:00:00Z").collect()[0]
    assert (r["duration_ms"], r["cpu_time_ms"], r["logical_reads"]) == (1, 1, 5)
    assert (r["app_name"], r["client_host"], r["username"]) == ("app", "h", "u")
    assert r["collected_at"] == dt.datetime(2024, 2, 1)


# -- every event query against a plain-Python version, over a whole table ------------------------

WINDOW = dict(start_local="2024-01-20 00:00:00", end_local="2024-01-31 12:00:00", tz="Europe/Warsaw")
REPORT_TIME = "2024-02-01T00:00:00Z"
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _parsed_distinct(root):
    """``(raw row, parsed root, UTC event time)`` for every distinct well-formed row of xe_raw."""
    pdf = pd.read_parquet(f"{root}/xe_raw.parquet")
    out = []
    for row in set(pdf.itertuples(index=False, name=None)):
        try:
            doc = ET.fromstring(row[4])
        except ET.ParseError:
            continue
        t = dt.datetime.fromisoformat(doc.get("timestamp").replace("Z", "+00:00"))
        t = (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None)
        out.append((row, doc, t))
    return out


def _window_utc():
    from zoneinfo import ZoneInfo
    zone = ZoneInfo(WINDOW["tz"])

    def utc(s):
        return dt.datetime.fromisoformat(s).replace(tzinfo=zone).astimezone(UTC).replace(tzinfo=None)
    return utc(WINDOW["start_local"]), utc(WINDOW["end_local"])


def _local(t):
    from zoneinfo import ZoneInfo
    return t.replace(tzinfo=UTC).astimezone(ZoneInfo(WINDOW["tz"])).replace(tzinfo=None)


def _shred(doc):
    return (_int(_first(doc, "data", "error_number")), _int(_first(doc, "data", "severity")),
            _int(_first(doc, "data", "state")), _first(doc, "data", "message"), _first(doc, "action", "sql_text"),
            _first(doc, "action", "database_name"), _first(doc, "action", "client_hostname"),
            _first(doc, "action", "username"), _int(_first(doc, "action", "session_id")))


def _same(df, want):
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert len(got) == len(want)
    assert got == sorted(want, key=repr)


def _raw_of(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/xe_raw.parquet")


@SCALES
def test_incident_window_and_errors_match_python(spark, scale):
    lo, hi = _window_utc()
    inside = [(row, doc, t) for row, doc, t in _parsed_distinct(data_dir(scale)) if lo <= t <= hi]
    assert inside
    want = [(row[0], row[2], row[3], t, _local(t), doc.get("name"), *_shred(doc)) for row, doc, t in inside]
    _same(events.incident_window(_raw_of(spark, scale), **WINDOW), want)

    errors = sorted(((row, doc, t) for row, doc, t in inside
                     if doc.get("name") in ("error_reported", "attention", "deadlock")),
                    key=lambda x: (x[0][0], x[2], x[0][2], x[0][3]))
    n, kept, seen = 3, [], {}
    for row, doc, t in errors:
        seen[row[0]] = seen.get(row[0], 0) + 1
        if seen[row[0]] <= n:
            e = _shred(doc)
            kept.append((row[0], _local(t), doc.get("name"), e[0], e[1], e[2], e[5], e[6], e[7], e[8], e[3], e[4],
                         row[2], row[3]))
    assert max(seen.values()) > n
    got = [tuple(r) for r in events.incident_errors(_raw_of(spark, scale), n=n, **WINDOW).collect()]
    assert got == kept


def _health(doc):
    for d in doc.findall("data"):
        if d.get("name") == "systemHealth":
            v = d.find("value")
            rec = v.find("record") if v is not None else None
            if rec is None:
                return None, None
            sh = rec.find("schedulerMonitorEvent/systemHealth")
            if sh is None:
                return None, None
            return _int(sh.findtext("ProcessUtilization")), _int(sh.findtext("SystemIdle"))
    return None, None


@SCALES
def test_cpu_timeline_matches_python(spark, scale):
    lo, hi = _window_utc()
    want = [(row[0], _local(t), *_health(doc)) for row, doc, t in _parsed_distinct(data_dir(scale))
            if lo <= t <= hi and doc.get("name") == events.CPU_EVENT]
    assert want
    got = events.cpu_timeline(_raw_of(spark, scale), **WINDOW)
    _same(got, want)
    times = [r["event_time_local"] for r in got.collect()]
    assert times == sorted(times)


@SCALES
def test_capture_filters_match_python(spark, scale):
    parsed = _parsed_distinct(data_dir(scale))
    slow = []
    for row, doc, t in parsed:
        name, duration = doc.get("name"), _int(_first(doc, "data", "duration"))
        if name == "error_reported" or (name in events.COMPLETED_CALLS and duration is not None
                                        and duration > 500_000):
            slow.append((row[0], t, name, duration, _int(_first(doc, "data", "error_number")),
                         _int(_first(doc, "data", "severity")), _first(doc, "action", "sql_text"),
                         _first(doc, "action", "tsql_stack") if name == "error_reported" else None, row[2], row[3]))
    _same(events.capture_slow_calls(_raw_of(spark, scale)), slow)

    activity = []
    for row, doc, t in parsed:
        name, severity = doc.get("name"), _int(_first(doc, "data", "severity"))
        started = name in events.STARTED_CALLS
        if started or (name == "error_reported" and severity is not None and severity > 10):
            activity.append((row[0], t, name, severity, _first(doc, "action", "client_app_name"),
                             _first(doc, "action", "username"), _first(doc, "action", "client_hostname"),
                             _first(doc, "action", "sql_text"),
                             _int(_first(doc, "action", "database_id")) if started else None, row[2], row[3]))
    _same(events.capture_user_activity(_raw_of(spark, scale)), activity)


@SCALES
def test_event_normalize_and_file_registry_match_python(spark, scale):
    report_time = dt.datetime(2024, 2, 1)

    def ms(s):
        v = _int(s)
        return None if v is None else v // 1000
    want = [(row[0], report_time, row[1], doc.get("name"), t, _int(_first(doc, "data", "severity")),
             _int(_first(doc, "data", "error_number")), ms(_first(doc, "data", "duration")),
             ms(_first(doc, "data", "cpu_time")), _int(_first(doc, "data", "logical_reads")),
             _first(doc, "action", "username"), _first(doc, "action", "client_hostname"),
             _first(doc, "action", "client_app_name"), _first(doc, "action", "database_name"),
             _first(doc, "action", "sql_text"))
            for row, doc, t in _parsed_distinct(data_dir(scale))]
    _same(events.event_normalize(_raw_of(spark, scale), REPORT_TIME), want)

    pdf = pd.read_parquet(f"{data_dir(scale)}/xe_raw.parquet").drop_duplicates()
    files = pdf.groupby(["instance_name", "session_name", "file_path"]).size()
    want_files = [(i, report_time, s, f, int(c)) for (i, s, f), c in files.items()]
    _same(events.xe_files(_raw_of(spark, scale), REPORT_TIME), want_files)


def test_event_store_serves_the_window_queries(spark, tmp_root):
    import os

    from fleetlens.plans import capture
    raw = _raw_of(spark, "sf0.001")
    path = os.path.join(tmp_root, "event_store")
    assert capture.store_events(raw, path) > 0
    assert capture.store_events(raw, path) == 0
    store = spark.read.parquet(path)
    start, end = events.incident_bounds(None, WINDOW["start_local"], WINDOW["end_local"], WINDOW["tz"])
    tz = WINDOW["tz"]

    window = events.stored_events(store, since=start, until=end)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan.split("PartitionFilters")[1]

    got = events.incident_window_of(window, tz)
    want = events.incident_window(raw, **WINDOW)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert ([tuple(r) for r in events.errors_of(window, tz, n=3).collect()]
            == [tuple(r) for r in events.incident_errors(raw, n=3, **WINDOW).collect()])
    assert ([tuple(r) for r in events.cpu_of(window, tz).collect()]
            == [tuple(r) for r in events.cpu_timeline(raw, **WINDOW).collect()])

    from fleetlens.plans import reports
    snap = {t: spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet")
            for t in ("activity_snap", "database_snap", "file_snap")}
    args = (snap["activity_snap"], snap["database_snap"], snap["file_snap"], None,
            WINDOW["start_local"], WINDOW["end_local"], tz)
    from_store = reports.incident_report(None, *args, event_store=store)
    from_raw = reports.incident_report(raw, *args)
    for section in ("errors", "cpu", "cpu_by_database"):
        assert (sorted(map(tuple, from_store[section].collect()), key=repr)
                == sorted(map(tuple, from_raw[section].collect()), key=repr)), section

    from fleetlens import jobs
    window_args = dict(start_local=WINDOW["start_local"], end_local=WINDOW["end_local"], tz=tz)
    stored_job = jobs.incident_report(spark, data_dir("sf0.001"), event_store=path, **window_args)
    raw_job = jobs.incident_report(spark, data_dir("sf0.001"), **window_args)
    assert (sorted((r["section"], r["row"]) for r in stored_job.collect())
            == sorted((r["section"], r["row"]) for r in raw_job.collect()))


def test_window_jobs_need_only_the_event_store(spark, tmp_root):
    import os

    from fleetlens import jobs
    from fleetlens.plans import capture
    path = os.path.join(tmp_root, "window_store")
    capture.store_events(_raw_of(spark, "sf0.001"), path)
    for job in (jobs.incident_window, jobs.incident_errors, jobs.cpu_timeline):
        for window in ({}, WINDOW):  # by default the last hour before the newest event's midnight
            # there is no export in this folder
            stored = job(spark, tmp_root, event_store=path, **window)
            plan = stored._jdf.queryExecution().executedPlan().toString()
            assert "event_date#" in plan.split("PartitionFilters")[1] and "event_xml" not in plan
            want = job(spark, data_dir("sf0.001"), **window)
            assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_parsing_is_dealt_out_from_a_single_block(spark, tmp_root, monkeypatch):
    from collections import Counter

    from pyspark.sql import functions as F

    from fleetlens.plans import capture

    _raw_of(spark, "sf0.001").coalesce(1).write.parquet(tmp_root + "/raw")
    raw = spark.read.parquet(tmp_root + "/raw")
    monkeypatch.setattr(capture, "TASK_EVENTS", 100)
    parsed = capture.parsed_once(raw)
    sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == raw.count() > 500 and max(sizes) <= 300
    key = lambda df: Counter(map(tuple, df.select(*events.ORIGIN, "xml_digest").collect()))
    assert key(parsed) == key(events.parse_all(raw))


def test_event_store_takes_only_new_events(spark, tmp_root):
    from collections import Counter

    from fleetlens.plans import capture
    # Made-up events for the test, among them one without a readable time and one that is deliberately truncated.
    docs = [ev("attention", "2024-01-01T00:00:00Z"), ev("attention", "2024-01-02T00:00:00+02:00"), ev("deadlock", "soon"),
            ev("rpc_starting", "2024-01-03T00:00:00Z"), ev("attention", "2024-01-03T00:00:00Z")[:-9]]
    raw = _raw(spark, docs).unionByName(_raw(spark, docs, None)).unionByName(_raw(spark, docs[:1]))
    first, path = raw.filter("file_offset < 2"), tmp_root + "/store"
    assert capture.store_events(raw.filter("file_offset = 4"), path) == 0  # nothing to store yet
    # repeated rows are stored as they are, and a missing instance is no different from a missing one
    assert [capture.store_events(x, path) for x in (first, first, raw, raw)] == [5, 0, 4, 0]
    key = lambda df: Counter(map(tuple, df.select(*events.ORIGIN, "xml_digest").collect()))
    assert key(spark.read.parquet(path)) == key(events.events(raw))
    assert capture.store_events(_raw(spark, docs[:2], ""), path) == 2
    assert capture.store_events(_raw(spark, docs[:2], "SRV\\B"), path) == 2  # nothing of it is stored


def test_stored_health_records_are_parsed_once(spark, tmp_root):
    from fleetlens.plans import capture
    record = ('<record record_id="7"><schedulerMonitorEvent><systemHealth><ProcessUtilization>42</ProcessUtilization>'
              '<SystemIdle>5x</SystemIdle></systemHealth></schedulerMonitorEvent></record>')
    docs = [f'<event name="{name}" timestamp="2024-01-01T00:10:00Z"><data name="systemHealth"><value>{record}</value></data></event>'
            for name in (events.CPU_EVENT, "attention")] + [ev(events.CPU_EVENT, "2024-01-01T00:00:00Z")]
    capture.store_events(_raw(spark, docs), tmp_root + "/store")
    out = events.stored_fields(events.stored_events(spark.read.parquet(tmp_root + "/store")))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("from_xml") == 1
    got = {r["file_offset"]: (r["cpu_process_percent"], r["cpu_idle_percent"]) for r in out.collect()}
    assert got == {0: (42, None), 1: (None, None), 2: (None, None)}


def test_only_repeated_rows_count_once_and_short_digests_are_sent(spark):
    # Made-up events for the test; they differ in fields that the result leaves out.
    docs = [ev("attention", "2024-01-01T00:00:00Z", [("other", str(i))]) for i in range(3)]
    raw = spark.createDataFrame([(i, s, "f", 1, d) for i in ("A", None) for s in ("x", "", None) for d in docs] * 2,
                                "instance_name string, session_name string, file_path string, file_offset bigint, event_xml string")
    out = events.event_shred(raw)
    assert sorted((r["instance_name"] or "" for r in out.collect())) == [""] * 9 + ["A"] * 9
    aggregate = next(x for x in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x)
    assert "digest" in aggregate and "xml_digest" not in aggregate

"""Parsing captured extended events: one XML document per event.

An event looks like::

    <event name="error_reported" timestamp="2024-01-30T23:10:00.123Z">
      <data name="severity"><value>16</value></data>
      <action name="session_id"><value>51</value></action>
    </event>

The document is parsed once with ``from_xml`` into a small fixed schema: the two
attributes and the ``data`` and ``action`` children as ``(name, value)`` arrays.
A field is the value of the *first* child with its name; an absent child gives
NULL (never 0 or ''), entities are decoded and text is not trimmed.  A document
that is not well formed, or isn't exactly one event, gives NULL and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.common import col

EVENT_SCHEMA = ("struct<_name: string, _timestamp: string, "
                "data: array<struct<_name: string, value: string>>, "
                "action: array<struct<_name: string, value: string>>>")

#: A document inside an outer element: its events, and whatever else stands beside them.
_DOCUMENT_SCHEMA = f"event array<{EVENT_SCHEMA}>, _VALUE string, other array<string>, _corrupt_record string"
_OUTER = "event-document"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "wildcardColName": "other",
    "ignoreSurroundingSpaces": "false",
}

#: The nested scheduler-monitor record carried as the value of data ``systemHealth``.
HEALTH_RECORD_SCHEMA = ("_record_id string, schedulerMonitorEvent struct<systemHealth: "
                        "struct<ProcessUtilization: string, SystemIdle: string>>")

_ZONED = r"(Z|[+-]\d\d:?\d\d)$"


def parse_event(xml: str | Column) -> Column:
    """``from_xml`` of one event document into :data:`EVENT_SCHEMA`; NULL if it isn't exactly one event.

    The parser stops at the end of the root element and would not see what follows,
    so the document, without its XML declaration, is parsed inside an outer element.
    """
    body = F.regexp_replace(col(xml), r"\A<\?xml\s[^>]*\?>", "")
    document = F.from_xml(F.concat(F.lit(f"<{_OUTER}>"), body, F.lit(f"</{_OUTER}>")), _DOCUMENT_SCHEMA, XML_OPTIONS)
    one_event = lambda d: (d["_corrupt_record"].isNull() & (F.size(d["event"]) == 1) & d["_VALUE"].isNull() & d["other"].isNull())
    # through an array, so that the parse stands in the expression once
    return F.get(F.filter(F.array(document), one_event), F.lit(0))["event"][0]


def is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull()


def field(children: Column, name: str) -> Column:
    """The value of the first child named ``name``; NULL when there is none."""
    return F.try_element_at(F.filter(children, lambda c: c["_name"] == F.lit(name)), F.lit(1))["value"]


def data(parsed: Column, name: str) -> Column:
    return field(parsed["data"], name)


def action(parsed: Column, name: str) -> Column:
    return field(parsed["action"], name)


def event_timestamp(text: Column) -> Column:
    """The ``timestamp`` attribute as an instant; a value without a zone is UTC."""
    zoned = F.when(text.rlike(_ZONED), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def as_int(c: Column) -> Column:
    return c.try_cast("int")


def as_long(c: Column) -> Column:
    return c.try_cast("bigint")


def raw_attribute(xml: str | Column, name: str) -> Column:
    """A cheap read of an attribute of the root element, for pre-filtering only.

    It looks at the opening tag alone, so a filter on it can skip the full parse
    of documents that cannot match; a NULL here must always be kept.
    """
    return F.nullif(F.regexp_extract(col(xml), rf'^\s*<event\b[^>]*\s{name}="([^"&]*)"', 1), F.lit(""))


def health_record(value: Column) -> Column:
    return F.from_xml(value, HEALTH_RECORD_SCHEMA, {"ignoreSurroundingSpaces": "false"})

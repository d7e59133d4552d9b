"""Shared building blocks: the capture key, look-back windows, top-k and times.

Time handling never depends on ``spark.sql.session.timeZone``: instants are
compared as instants, and wherever a wall clock is needed (dates, printed
times, local incident windows) it is derived from epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The capture key shared by every snapshot table.
K: list[str] = ["instance_name", "collected_at"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Normalise an ``as_of``-style argument to an aware UTC ``datetime``.

    Strings are ISO-8601; a value without an offset is read as UTC.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_lit(value: str | _dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for an instant, independent of the session zone."""
    micros = int(to_utc_datetime(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def last(c: str | Column, as_of: str | _dt.datetime, lookback: _dt.timedelta) -> Column:
    """``as_of - lookback <= t < as_of``: the look-back window of reports and alerts."""
    end = to_utc_datetime(as_of)
    return (col(c) >= ts_lit(end - lookback)) & (col(c) < ts_lit(end))


def utc_wall(c: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), F.expr(_EPOCH_NTZ))


def local_wall(c: str | Column, tz: str) -> Column:
    """The wall-clock time of an instant in zone ``tz``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(c))


def instant_from_utc_wall(c: str | Column) -> Column:
    """The instant whose UTC wall clock is the ``TIMESTAMP_NTZ`` value ``c``.

    It goes through text, as arithmetic would read ``c`` in the session's zone,
    where some wall-clock times don't exist.
    """
    return F.concat(col(c).cast("string"), F.lit("Z")).cast("timestamp")


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(c))


def fmt_utc(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm") -> Column:
    """An instant printed in UTC; NULL stays NULL."""
    return F.date_format(utc_wall(c), pattern)


def top_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group by ``order``.

    Spark plans ``row_number() <= n`` as a ``WindowGroupLimit`` on both sides of
    the shuffle, so each task keeps at most ``n`` rows per group before the
    exchange; a hot group never arrives whole at one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def order_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Sort the whole result by ``keys`` and then ``order`` within each group."""
    return df.orderBy(*[F.col(k).asc() for k in keys], *order)


def status_is(c: str | Column, word: str) -> Column:
    """A status compared trimmed of blanks and without case; NULL is never a match."""
    return F.coalesce(F.lower(F.trim(col(c))) == F.lit(word.lower()), F.lit(False))


def quotename(c: str | Column) -> Column:
    """``[name]`` with every ``]`` doubled, as the server quotes identifiers."""
    return F.concat(F.lit("["), F.replace(col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def select_as(df: DataFrame, columns: Iterable[tuple[str, str | Column]]) -> DataFrame:
    return df.select(*[col(src).alias(name) for name, src in columns])


def percent_decode(c: str | Column) -> Column:
    """Undo percent-encoding (``%5C`` is ``\\``), leaving ``+`` as it is.

    File URIs reported by Spark are percent-encoded, and instance folders encode
    the backslash of ``HOST\\INSTANCE`` the same way.
    """
    return F.url_decode(F.replace(col(c), F.lit("+"), F.lit("%2B")))

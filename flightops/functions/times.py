"""Time and day rules for loosely typed departure texts.

A time text is ``YYYY-MM-DD``, then ``T`` or one space, then ``HH:MM:SS``,
optionally followed by ``Z`` or ``+HH:MM`` / ``-HH:MM``. Zoned texts are
converted to UTC; unzoned texts stand as written. Anything else is null.

The result is a ``TIMESTAMP_NTZ`` built from the text's fields, so it never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.functions.text import strip_ws

TIME_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d{2}:\d{2})?$"
)
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def parse_time_text(c: Column) -> Column:
    """Parse a time text under the time rule; bad or impossible values give null."""
    t = strip_ws(c)
    wall = F.try_make_timestamp_ntz(
        _int(t.substr(1, 4)),
        _int(t.substr(6, 2)),
        _int(t.substr(9, 2)),
        _int(t.substr(12, 2)),
        _int(t.substr(15, 2)),
        _int(t.substr(18, 2)),
    )
    zone = t.substr(20, 6)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(
        F.length(zone) == 6,
        sign * (_int(zone.substr(2, 2)) * 60 + _int(zone.substr(5, 2))),
    ).otherwise(F.lit(0))
    return F.when(t.rlike(TIME_TEXT_PATTERN), F.timestamp_add("MINUTE", -offset, wall))


def parse_date_text(c: Column) -> Column:
    """Parse a plain ``YYYY-MM-DD`` text into a date; anything else gives null."""
    t = strip_ws(c)
    d = F.try_make_timestamp_ntz(
        _int(t.substr(1, 4)), _int(t.substr(6, 2)), _int(t.substr(9, 2)),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.to_date(d))


def to_time(c: Column, dtype: T.DataType) -> Column:
    """Any date-like column as ``TIMESTAMP_NTZ`` (UTC for zoned values)."""
    if isinstance(dtype, T.StringType):
        return parse_time_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        # Local time would give two moments the same name when clocks go back.
        return from_micros(F.unix_micros(c))
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def day_key(c: Column, dtype: T.DataType) -> Column:
    """Reduce a date-like column to its calendar day (UTC for zoned values)."""
    if isinstance(dtype, T.DateType):
        return c
    return F.to_date(to_time(c, dtype))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both NTZ), negative when end is earlier.

    Field arithmetic keeps the result free of the session time zone.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86400 + _second_of_day(end) - _second_of_day(start)


def to_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 to an NTZ time, free of the session time zone."""
    minutes = F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def from_micros(c: Column) -> Column:
    """The NTZ time that lies ``c`` microseconds after 1970-01-01."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + c * F.expr("INTERVAL '0.000001' SECOND")

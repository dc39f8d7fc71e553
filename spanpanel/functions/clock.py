"""Arithmetic on dates and timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts values around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column

ISO_DATE_OR_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_local_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert a ``timestamp`` to wall-clock time in ``zone``."""
    utc_time = F.expr(_EPOCH) + F.unix_micros(column(instant)) * F.expr(
        "INTERVAL 0.000001 SECOND"
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def floor_to_minute(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the minute."""
    time = column(time)
    zero = F.lit(0)
    return time - F.make_dt_interval(zero, zero, zero, F.extract(F.lit("SECOND"), time))


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date of ``time``."""
    return column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(time), "month")


def date_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal, or a typed null if it is ``None``."""
    return F.lit(day and day.isoformat()).cast("date")


def date_id(day: ColumnOrName) -> Column:
    """Encode a date as the integer ``yyyyMMdd``."""
    day = column(day)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (column(end) - column(start)).cast("interval minute").cast("bigint")


def to_epoch_minutes(time: ColumnOrName) -> Column:
    """Convert a minute-precision timestamp to minutes since the Unix epoch."""
    return minutes_between(F.expr(_EPOCH), time)


def from_epoch_minutes(epoch_minutes: ColumnOrName) -> Column:
    """Convert minutes since the Unix epoch to a timestamp; the inverse of ``to_epoch_minutes``."""
    return F.expr(_EPOCH) + column(epoch_minutes) * F.expr("INTERVAL 1 MINUTE")


def add_minutes(time: ColumnOrName, minutes: int) -> Column:
    """Add a fixed number of minutes to ``time``."""
    return column(time) + F.expr(f"INTERVAL {minutes} MINUTES")


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the first day of each month, from the month of ``start`` through that of ``end``."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda k: F.add_months(month_of(start), k)
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, returning null if invalid.

    A plain cast is too lenient: it parses ``2024`` as ``2024-01-01``.
    """
    text = column(text)
    return F.when(text.rlike(ISO_DATE_OR_TIME), text.try_cast("timestamp_ntz"))

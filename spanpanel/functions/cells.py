"""Conversion of spreadsheet cells, given as a cell type and raw text, to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanpanel.functions.clock import parse_iso_time
from spanpanel.sources.xlsx import NUMBER, TEMPORAL, TEXT

# A target type that accepts any cell: a string with dates in ISO format and numbers as stored.
ANY_TEXT = "any_text"

# Serial dates count days from 1899-12-30. The 1904 date system starts this many days later.
_OFFSET_1904 = 1462
# The 1900 date system treats 1900 as a leap year, so serial numbers below this need a day added.
_PHANTOM_LEAP_DAY = 60
_SECONDS_PER_DAY = 86400
# The years 1 to 9999, in seconds from 1899-12-30.
_VALID_SECONDS = (-693593 * _SECONDS_PER_DAY, 2958466 * _SECONDS_PER_DAY - 1)


def serial_to_time(serial: Column, date_1904: Column) -> Column:
    """Convert an Excel serial date to ``timestamp_ntz``, rounded to the second; null if invalid."""
    serial = serial.try_cast("double")
    offset_days = (
        F.when(date_1904, _OFFSET_1904).when(serial < _PHANTOM_LEAP_DAY, 1).otherwise(0)
    )
    seconds = F.floor((serial + offset_days) * _SECONDS_PER_DAY + 0.5)
    time = F.expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.when(~F.isnan(serial) & seconds.between(*_VALID_SECONDS), time)


def cell_as(
    target_type: str, cell_type: Column, text: Column, date_1904: Column
) -> Column:
    """Cast a cell to the SQL type ``target_type``, returning null if it is incompatible.

    Text converts to a date or timestamp only from ISO format, and only whole numbers to a string.
    """
    if target_type in ("timestamp_ntz", "date"):
        time = F.when(cell_type == TEMPORAL, serial_to_time(text, date_1904))
        return time.when(cell_type == TEXT, parse_iso_time(text)).cast(target_type)
    if target_type == "string":
        return F.when(cell_type == TEXT, text).when(
            cell_type == NUMBER, whole_number(text).cast("string")
        )
    if target_type == "bigint":
        return F.when(cell_type == NUMBER, whole_number(text).try_cast("bigint"))
    if target_type == "double":
        return F.when(cell_type == NUMBER, text.try_cast("double"))
    if target_type == ANY_TEXT:
        time = serial_to_time(text, date_1904)
        return F.when(cell_type == TEMPORAL, time.cast("string")).otherwise(text)
    raise ValueError(f"Cells cannot be read as {target_type}.")


def whole_number(text: Column) -> Column:
    """Parse ``text`` as an exact decimal if it is a whole number; otherwise return null."""
    return F.when(text.try_cast("double") % 1 == 0, text.try_cast("decimal(38, 0)"))

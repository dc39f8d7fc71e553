"""Lightweight views of raw rows for jobs that do not need full cleaning or its exclusion rules.

All views convert empty strings to null and truncate timestamps to the minute. A booking is keyed
by person, facility and book-in time. Rows that share a key are *versions* of the same booking.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of, minutes_between
from spanpanel.operators.schema import normalize_values, select_columns, text_columns
from spanpanel.operators.timelines import Timelines


def has_values(df: DataFrame, column_names: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the given columns is null or empty."""
    string_columns = text_columns(df)
    conditions = [F.isnotnull(name) for name in column_names]
    conditions += [F.col(name) != "" for name in column_names if name in string_columns]
    return reduce(operator.and_, conditions)


def select_complete_rows(
    raw: DataFrame, required: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select and normalize the given columns, dropping rows that lack a ``required`` value."""
    selected = select_columns(raw, [*required, *extra_columns])
    return normalize_values(selected.where(has_values(selected, required)))


def select_booking_rows(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the booking key and ``extra_columns`` from rows with a complete key."""
    return select_complete_rows(raw, c.BOOKING_KEY, *extra_columns)


def select_stay_rows(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select person, stay start time and date, and ``extra_columns`` from rows with a stay."""
    stay_rows = select_complete_rows(raw, [c.PERSON, c.STAY_START], *extra_columns)
    return stay_rows.withColumn(c.STAY_START_DATE, date_of(c.STAY_START))


def latest_end(end_column: str) -> Column:
    """Aggregate the versions of an interval to their latest end, or null if any is open."""
    return F.when(F.count(end_column) == F.count("*"), F.max(end_column))


def collapse_versions(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate versions to one row per booking, with its book-out and any extra ``aggregates``."""
    return rows.groupBy(*c.BOOKING_KEY).agg(
        latest_end(c.BOOK_OUT).alias(c.BOOK_OUT), *aggregates
    )


def group_stints_by(raw: DataFrame, key: str) -> Timelines:
    """Return one row per booking with its book-out, grouped by person or facility."""
    return Timelines.of(select_booking_rows(raw, c.BOOK_OUT), key).transform(
        collapse_versions
    )


def latest_book_out(stints: Timelines) -> Column:
    """Return the latest book-out across all ``stints`` as a scalar expression."""
    return stints.scalar(F.max(c.BOOK_OUT))


def get_completed_stints(stints: DataFrame) -> DataFrame:
    """Return closed stints with a positive duration, adding ``minutes`` and ``log_hours``."""
    minutes = minutes_between(c.BOOK_IN, c.BOOK_OUT)
    return stints.where(F.col(c.BOOK_OUT) > F.col(c.BOOK_IN)).withColumns(
        {"minutes": minutes, "log_hours": F.ln(minutes / 60)}
    )

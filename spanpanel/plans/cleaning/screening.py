"""Normalize and deduplicate raw rows, and exclude those with missing keys or conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of, to_epoch_minutes
from spanpanel.functions.keys import stay_id, stint_id
from spanpanel.operators.dedupe import nulls_last_sort_key
from spanpanel.operators.measures import next_value, position, varies
from spanpanel.operators.schema import normalize_values
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning import details
from spanpanel.plans.cleaning.rules import ExclusionRule

DATE_SOURCES = {
    c.BOOK_IN_DATE: c.BOOK_IN,
    c.BOOK_OUT_DATE: c.BOOK_OUT,
    c.STAY_START_DATE: c.STAY_START,
}


def prepare_raw_stints(raw: DataFrame) -> DataFrame:
    """Convert blanks to null, truncate timestamps to the minute, and add dates and hashed IDs."""
    return add_dates_and_ids(normalize_values(raw))


def add_dates_and_ids(stints: DataFrame) -> DataFrame:
    """Add the book-in, book-out and stay start dates, and the stint and stay IDs."""
    return stints.withColumns(
        {
            **{name: date_of(source) for name, source in DATE_SOURCES.items()},
            c.STINT_ID: stint_id(*c.BOOKING_KEY),
            c.STAY_ID: stay_id(c.PERSON, date_of(c.STAY_START)),
        }
    )


def screen_stints(raw: Timelines) -> Timelines:
    """Normalize raw rows grouped by person and apply rules 2 to 8, leaving one row per stint.

    The IDs are long and none of these rules needs them, so they are added last.
    """
    # Overwriting the partition key, even with the same values, would trigger another shuffle.
    rows = raw.transform(lambda df: normalize_values(df, skip=[c.PERSON]))
    rows = rows.with_columns({c.STAY_START_DATE: date_of(c.STAY_START)})
    rows = exclude_conflicting_stays(rows)
    rows = exclude_overlapping_stays(rows)
    stints = keep_latest_versions(rows)
    stints = stints.exclude(
        F.col(c.BOOK_OUT) == F.col(c.BOOK_IN), ExclusionRule.ZERO_LENGTH
    )
    return stints.transform(add_dates_and_ids)


def exclude_conflicting_stays(rows: Timelines) -> Timelines:
    """Apply rules 2 to 4, so every stay has a start date, one end time and one end date."""
    rows = rows.scan(
        {
            "_ends_differ": varies(c.STAY_END),
            "_end_dates_differ": varies(c.STAY_END_DATE),
        },
        within=[c.STAY_START_DATE],
    )
    return (
        rows.exclude_groups(F.col("_ends_differ"), ExclusionRule.CONFLICTING_STAY_ENDS)
        .exclude(F.isnull(c.STAY_START_DATE), ExclusionRule.NO_STAY_START)
        .exclude(F.col("_end_dates_differ"), ExclusionRule.CONFLICTING_END_DATES)
        .drop("_ends_differ", "_end_dates_differ")
    )


def exclude_overlapping_stays(rows: Timelines) -> Timelines:
    """Apply rule 5, excluding persons with overlapping stays.

    Rows with the same start already share an end, so checking the last of them is sufficient.
    """
    rows = rows.scan(
        {"_next_start": next_value(c.STAY_START)},
        order=[c.STAY_START_DATE, c.STAY_START],
    )
    next_start = F.col("_next_start")
    overlaps = (F.col(c.STAY_START) < next_start) & (next_start < F.col(c.STAY_END))
    return rows.exclude_groups(overlaps, ExclusionRule.OVERLAPPING_STAYS).drop(
        "_next_start"
    )


def keep_latest_versions(rows: Timelines) -> Timelines:
    """Apply rules 6 and 7: deduplicate bookings, preferring open rows, then the latest book-out."""
    rows = rows.exclude(
        F.isnull(c.FACILITY) | F.isnull(c.BOOK_IN), ExclusionRule.NO_BOOKING_KEY
    )
    other_columns = [
        name
        for name in details.LEADING_COLUMNS
        if name not in (*c.BOOKING_KEY, c.BOOK_OUT)
    ]
    tiebreakers = (*other_columns, *details.sort_keys(rows.schema))
    sort_order = [-to_epoch_minutes(c.BOOK_OUT), nulls_last_sort_key(*tiebreakers)]
    rows = rows.scan(
        {"_version": position()}, within=[c.BOOK_IN, c.FACILITY], order=sort_order
    )
    return rows.exclude(F.col("_version") > 1, ExclusionRule.SUPERSEDED_VERSION).drop(
        "_version"
    )

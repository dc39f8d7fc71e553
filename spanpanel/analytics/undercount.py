"""Reconciliation of the panel population against the raw bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of
from spanpanel.functions.text import is_redacted
from spanpanel.operators.intervals import DayRange, daily_counts, segment_ranges
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.bookings import latest_book_out, group_stints_by
from spanpanel.plans.panel import Period, get_stints_with_days
from spanpanel.sources.checkpoints import checkpoint

_COUNT_COLUMNS = ("panel_persons", "excluded", "unplaced", "unidentified")


def panel_undercount(raw: DataFrame, clean: Timelines, period: Period) -> DataFrame:
    """Return the panel population, missing person counts and coverage ratio for each panel date.

    A person in custody according to the raw bookings but missing from the panel is ``excluded`` if
    cleaning dropped all their stints, and ``unplaced`` otherwise. ``open_only`` counts those in
    either group who are covered only by a booking that was never closed. Rows without a valid
    identifier are counted by case number as ``unidentified``.
    """
    persons = lookup_join(
        _person_coverage_intervals(raw, get_stints_with_days(clean, period).rows()),
        clean.rows().select(c.PERSON, F.lit(True).alias("has_stints")).distinct(),
        [c.PERSON],
    )
    is_missing = (F.col("by_closed") | F.col("by_open")) & ~F.col("in_panel")
    conditions = {
        "panel_persons": F.col("in_panel"),
        "excluded": is_missing & F.isnull("has_stints"),
        "unplaced": is_missing & F.col("has_stints"),
        "open_only": is_missing & ~F.col("by_closed"),
        "unidentified": F.col("by_case"),
    }
    segments = persons.unionByName(
        _case_coverage_intervals(raw, period), allowMissingColumns=True
    )
    counts = daily_counts(
        segments,
        [],
        {name: _day_range_when(cond) for name, cond in conditions.items()},
        c.DAY,
    )
    # The unpartitioned window is safe because the data is already aggregated to one row per date.
    populated_day = F.when(F.col("panel_persons") > 0, F.col(c.DAY))
    window = Window.partitionBy()
    in_span = F.col(c.DAY).between(
        F.min(populated_day).over(window), F.max(populated_day).over(window)
    )
    coverage = F.try_divide("panel_persons", sum(map(F.col, _COUNT_COLUMNS)))
    counts_in_span = counts.withColumn("in_span", in_span).where("in_span")
    return counts_in_span.select(c.DAY, *conditions, coverage.alias("coverage"))


def _person_coverage_intervals(raw: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each person's date intervals, flagged ``in_panel``, ``by_closed`` and ``by_open``."""
    stints = group_stints_by(raw, c.PERSON)
    end = F.coalesce(c.BOOK_OUT, latest_book_out(stints))
    booking_ranges = (
        stints.rows()
        .where(_is_identified())
        .select(
            c.PERSON,
            date_of(c.BOOK_IN).alias(c.FIRST_DAY),
            date_of(end).alias(c.LAST_DAY),
            F.nvl2(c.BOOK_OUT, F.lit("by_closed"), F.lit("by_open")).alias("layer"),
        )
    )
    combined = booking_ranges.union(
        ranges.select(c.PERSON, c.FIRST_DAY, c.LAST_DAY, F.lit("in_panel"))
    )
    layers = {
        name: _day_range_when(F.col("layer") == name)
        for name in ("in_panel", "by_closed", "by_open")
    }
    grouped = Timelines.of(checkpoint(combined), c.PERSON)
    range_cols = (c.FIRST_DAY, c.LAST_DAY)
    return grouped.transform(
        lambda df: segment_ranges(df, [c.PERSON], layers, *range_cols)
    ).rows()


def _case_coverage_intervals(raw: DataFrame, period: Period) -> DataFrame:
    """Return date intervals per case, flagged ``by_case``, for rows without a valid identifier."""
    unidentified = raw.where(
        ~_is_identified().eqNullSafe(True) & F.isnotnull("eid_case")
    )
    day_range = (
        date_of(c.BOOK_IN),
        F.least(date_of(c.BOOK_OUT), F.lit(period.end).cast("date")),
    )
    return segment_ranges(
        unidentified, ["eid_case"], {"by_case": day_range}, c.FIRST_DAY, c.LAST_DAY
    )


def _is_identified() -> Column:
    return (F.col(c.PERSON) != "") & ~is_redacted(c.PERSON)


def _day_range_when(condition: Column) -> DayRange:
    return F.when(condition, F.col(c.FIRST_DAY)), c.LAST_DAY

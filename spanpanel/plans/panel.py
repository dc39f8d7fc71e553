"""Expand clean stints into a panel with one row per person and day.

Day ranges, next facilities and day-counter offsets are all computed at the stint level. The
ranges are exploded last, so the daily rows are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.functions.clock import date_id, date_literal
from spanpanel.functions.geo import haversine_km
from spanpanel.functions.keys import stay_id, stint_id
from spanpanel.functions.names import resolve_name_collisions
from spanpanel.operators import measures as m
from spanpanel.operators.intervals import count_days_inclusive, expand_days
from spanpanel.operators.schema import select_columns
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.job import ADDED_COLUMNS as CLEANING_COLUMNS
from spanpanel.session import compute_task_count

NEXT_FACILITY = f"next_{c.FACILITY}"

# Clean stint columns that describe an interval or position and do not apply at the daily grain.
DROPPED_COLUMNS = (
    c.BOOK_IN,
    c.BOOK_OUT,
    c.BOOK_IN_DATE,
    c.STAY_START,
    c.STAY_END,
    c.STAY_START_DATE,
    c.STAY_END_DATE,
    "latitude",
    "longitude",
    "rn",
    "next_book_in_date_time",
    "next_book_in_date",
)
ADDED_COLUMNS = (
    "in_detention",
    NEXT_FACILITY,
    "next_city",
    "next_state",
    "distance_km",
    c.DAY,
    "days_in_current_detention",
    "days_in_current_stay",
    "date_id",
)
DAYS_PER_PARTITION = 2_000_000

_CLEAN_COLUMNS = (*c.STANDARD_COLUMNS, *CLEANING_COLUMNS)


@dataclass(frozen=True)
class Period:
    """The inclusive date range of a panel. Both bounds are ``None`` if no stint has ended yet."""

    start: date | None
    end: date | None


def group_by_person(clean: DataFrame) -> Timelines:
    """Group a materialized table of clean stints by person."""
    return Timelines.of(clean, c.PERSON)


def observed_period(clean: DataFrame) -> Period:
    """Infer the panel period from book-out dates.

    It runs from the earliest book-out of a stint with an assigned day to the latest of any stint.
    """
    book_in = F.col(c.BOOK_IN_DATE)
    book_out = F.col(c.BOOK_OUT_DATE)
    end, min_overnight_end, min_same_day_end = clean.agg(
        F.max(book_out),
        F.min(F.when(book_in < book_out, book_out)),
        F.min(F.when(book_in == book_out, book_out)),
    ).first()
    start = min_overnight_end or end
    if min_same_day_end is not None and min_same_day_end < start:
        # A same-day stint is assigned its date only if it is the person's last booking that day.
        last_bookings = (
            clean.where(book_in < date_literal(start))
            .groupBy(c.PERSON, c.BOOK_IN_DATE)
            .agg(F.max_by(book_out, F.struct(*c.STINT_ORDER)).alias(c.BOOK_OUT_DATE))
        )
        start = (
            last_bookings.where(book_in == book_out).agg(F.min(book_out)).first()[0]
            or start
        )
    return Period(start, end)


def assign_days(stints: Timelines, period: Period) -> Timelines:
    """Assign each stint a ``first_day`` and ``last_day`` within ``period``.

    Open stints extend to the end of the period. The release day is included unless the person is
    booked in again that day. A range may be empty; ``owns_day`` indicates whether it is non-empty
    before clipping to the period. ``shares_days`` flags persons whose ranges can overlap because
    they have an open stint that is not their last.
    """
    is_open = F.isnull(c.BOOK_OUT_DATE)
    stints = stints.scan(
        {
            "_booked_again": m.next_value(c.BOOK_IN_DATE),
            "_open": m.count_rows(is_open),
            "_open_at_end": m.last_value(is_open.cast("int")),
        },
        order=c.STINT_ORDER,
    )
    start = date_literal(period.start)
    end = date_literal(period.end)
    book_out = F.coalesce(c.BOOK_OUT_DATE, end)
    last_day = F.date_sub(book_out, F.equal_null("_booked_again", book_out).cast("int"))
    return stints.with_columns(
        {
            c.BOOK_OUT_DATE: book_out,
            c.FIRST_DAY: F.greatest(c.BOOK_IN_DATE, start),
            c.LAST_DAY: F.least(last_day, end),
            "owns_day": F.col(c.BOOK_IN_DATE) <= last_day,
            "shares_days": F.col("_open") > F.col("_open_at_end"),
        }
    )


def get_stints_with_days(stints: Timelines, period: Period) -> Timelines:
    """Return the stints with days assigned in ``period``, which suffice for population counts."""
    return assign_days(stints, period).where(F.col(c.FIRST_DAY) <= F.col(c.LAST_DAY))


def build_day_ranges(stints: Timelines, period: Period) -> Timelines:
    """Build the unexpanded panel: each stint's day range, next facility and distance to it.

    The next-facility lookup skips stints with no assigned day, but not those outside the period.
    """
    destination_columns = (c.FACILITY, "city", "state", "latitude", "longitude")
    ranges = assign_days(stints, period).where(F.col("owns_day"))
    ranges = ranges.scan(
        {f"next_{name}": m.next_value(name) for name in destination_columns},
        within=[c.STAY_ID],
        order=c.STINT_ORDER,
    )
    return ranges.where(F.col(c.FIRST_DAY) <= F.col(c.LAST_DAY)).with_columns(
        {
            "in_detention": F.isnull(c.STAY_END_DATE),
            "distance_km": haversine_km(
                "latitude", "longitude", "next_latitude", "next_longitude"
            ),
        }
    )


def count_earlier_days(ranges: Timelines) -> Timelines:
    """Add ``earlier_days``, the number of panel days in the stay that precede each range."""
    ranges = ranges.scan(
        {
            "earlier_days": m.preceding(
                F.sum, count_days_inclusive(c.FIRST_DAY, c.LAST_DAY)
            )
        },
        within=[c.STAY_ID],
        order=c.STINT_ORDER,
    )
    return ranges.with_columns(
        {"earlier_days": F.zeroifnull("earlier_days").cast("int")}
    )


def map_panel_column_names(clean_columns: Sequence[str]) -> dict[str, str]:
    """Map retained clean columns to their panel names, adding ``_raw`` on a name collision."""
    retained = [name for name in clean_columns if name not in DROPPED_COLUMNS]
    renames = resolve_name_collisions(retained, ADDED_COLUMNS)
    return {name: renames.get(name, name) for name in retained}


def daily_panel(
    clean: DataFrame,
    period: Period | None = None,
    corrections: Corrections = NO_CORRECTIONS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per stint and assigned day, sorted by person and date.

    ``clean`` is scanned more than once and should be a materialized table. ``period`` defaults to
    its observed period. Adaptive query execution cannot account for the rows added by expansion,
    so ``num_partitions`` is derived from the number of days by default.
    """
    period = period or observed_period(clean)
    num_partitions = num_partitions or get_output_partition_count(
        clean.sparkSession, _count_covered_days(clean, period)
    )
    ranges = build_ranges_with_offsets(
        clean, period, corrections, key_ranges=num_partitions
    )
    segments = _split_into_disjoint_segments(ranges.rows())
    if ranges.oversize_rows:
        # Range-partition to restore global order when a person has too many rows for one task.
        segments = segments.repartitionByRange(num_partitions, c.PERSON, "_from")
    return expand_segments(
        segments.sortWithinPartitions(c.PERSON, "_from"), clean.columns
    )


def get_output_partition_count(spark: SparkSession, num_days: int) -> int:
    """Return the partition count for writing ``num_days`` rows, with at least one per core."""
    return compute_task_count(spark, num_days, DAYS_PER_PARTITION)


def build_ranges_with_offsets(
    clean: DataFrame,
    period: Period,
    corrections: Corrections,
    key_ranges: int | None = None,
) -> Timelines:
    """Build day ranges from clean stints, with the ``earlier_days`` offset for the stay counter.

    Extra columns get numbered internal names so that temporary columns cannot overwrite them.
    """
    stints = omit_derivable_ids(
        clean.toDF(*_map_internal_column_names(clean.columns).values())
    )
    grouped = Timelines.of(stints, c.PERSON, key_ranges=key_ranges)
    ranges = build_day_ranges(grouped.transform(restore_ids), period)
    if corrections.count_days_across_stay:
        return count_earlier_days(ranges)
    return ranges.with_columns({"earlier_days": F.lit(0)})


def expand_segments(segments: DataFrame, clean_columns: Sequence[str]) -> DataFrame:
    """Explode each segment into one panel row per day from ``_from`` to ``_through``.

    ``segments`` must also have the columns produced by ``build_ranges_with_offsets``.
    """
    days_in_stint = count_days_inclusive(c.FIRST_DAY, c.DAY)
    daily_rows = expand_days(
        segments, "_from", "_through", c.DAY, "_number"
    ).withColumns(
        {
            "days_in_current_detention": days_in_stint,
            "days_in_current_stay": days_in_stint + F.col("earlier_days"),
            "date_id": date_id(c.DAY),
        }
    )
    internal_names = _map_internal_column_names(clean_columns)
    output_names = map_panel_column_names(clean_columns)
    selected = select_columns(
        daily_rows, [*(internal_names[name] for name in output_names), *ADDED_COLUMNS]
    )
    return selected.toDF(*output_names.values(), *ADDED_COLUMNS)


def omit_derivable_ids(stints: DataFrame) -> DataFrame:
    """Null out IDs that ``restore_ids`` can recompute from the row, to halve the shuffle size.

    Other IDs, such as those of merged stays, are preserved by wrapping them in a struct.
    """
    ids = _hashed_ids(stints).items()
    return stints.withColumns(
        {n: F.when(~F.equal_null(n, derived), F.struct(n)) for n, derived in ids}
    )


def restore_ids(stints: DataFrame) -> DataFrame:
    """Reverse ``omit_derivable_ids``. The columns used to hash the IDs must be unchanged."""
    ids = _hashed_ids(stints).items()
    return stints.withColumns(
        {n: F.nvl2(n, F.col(n)[n], derived) for n, derived in ids}
    )


def _hashed_ids(stints: DataFrame) -> dict[str, Column]:
    ids = {c.STINT_ID: stint_id(*c.BOOKING_KEY)}
    if c.STAY_START_DATE in stints.columns:
        ids[c.STAY_ID] = stay_id(c.PERSON, c.STAY_START_DATE)
    return ids


def _map_internal_column_names(clean_columns: Sequence[str]) -> dict[str, str]:
    return {
        name: name if name in _CLEAN_COLUMNS else f"_extra_{index}"
        for index, name in enumerate(clean_columns)
    }


def _count_covered_days(clean: DataFrame, period: Period) -> int:
    start = F.greatest(c.BOOK_IN_DATE, date_literal(period.start))
    end = F.least(c.BOOK_OUT_DATE, date_literal(period.end))
    return (
        clean.agg(
            F.sum(F.greatest(count_days_inclusive(start, end), F.lit(0)))
        ).first()[0]
        or 0
    )


def _split_into_disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split ranges into segments that, once sorted, expand to rows in date order.

    Disjoint ranges are left intact. In the rare case that a person's ranges overlap, they are
    split into single-day segments.
    """
    may_overlap = F.col("shares_days")
    max_offset = F.when(may_overlap, F.datediff(c.LAST_DAY, c.FIRST_DAY)).otherwise(0)
    start = F.date_add(c.FIRST_DAY, F.col("_piece"))
    segments = ranges.withColumn("_piece", F.explode(F.sequence(F.lit(0), max_offset)))
    return segments.withColumns(
        {
            "_from": start,
            "_through": F.when(may_overlap, start).otherwise(F.col(c.LAST_DAY)),
        }
    )

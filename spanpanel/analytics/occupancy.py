"""Minute-level occupancy metrics that the daily panel is too coarse to capture.

Uses a sweep line: stints become arrival and departure events, with running sums per facility.
This avoids a self-join on stints, and a busy facility's events are spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import to_epoch_minutes, minutes_between, month_of
from spanpanel.operators.measures import next_value, preceding, running
from spanpanel.operators.timelines import Timelines
from spanpanel.plans import bookings
from spanpanel.sources.checkpoints import checkpoint


def peak_occupancy(raw_df: DataFrame) -> DataFrame:
    """Compute each facility's peak concurrent stints, first peak time and total minutes at peak.

    Events are pre-aggregated by minute, so the sweep does not grow with the number of stints.
    """
    stints = bookings.collapse_versions(
        bookings.select_booking_rows(raw_df, c.BOOK_OUT)
    )
    events = _occupancy_events(stints, stints.agg(F.max(c.BOOK_OUT)).scalar())
    deltas = checkpoint(
        events.groupBy(c.FACILITY, "at").agg(F.sum("step").alias("step"))
    )
    intervals = (
        Timelines.of(deltas, c.FACILITY)
        .scan(
            {"level": running(F.sum, "step"), "until": next_value("at")}, order=["at"]
        )
        .rows()
    )
    return (
        intervals.where(F.col("level") > 0)
        .groupBy(c.FACILITY, "level")
        .agg(
            F.min("at").alias("at"),
            F.sum(minutes_between("at", "until")).alias("minutes"),
        )
        .groupBy(c.FACILITY)
        .agg(
            F.max("level").alias("peak_occupancy"),
            F.max_by("at", "level").alias("peak_at"),
            F.max_by("minutes", "level").alias("minutes_at_peak"),
            F.sum("minutes").alias("minutes_occupied"),
        )
    )


def co_detention_exposure(raw_df: DataFrame) -> DataFrame:
    """For each stint, count overlapping stints in the same facility and total overlap minutes.

    The overlap count is the other arrivals before its end minus the departures up to its start.
    Shared minutes are the facility's total stint-minutes during the stint minus its own duration.
    """
    delta, minute = F.col("step"), F.col("minute")
    stints = bookings.group_stints_by(raw_df, c.FACILITY)
    latest_book_out = bookings.latest_book_out(stints)
    events = stints.transform(
        lambda df: _occupancy_events(df, latest_book_out).withColumn(
            "minute", to_epoch_minutes("at")
        )
    )
    events = events.scan(
        {
            "arrived": preceding(F.sum, (delta > 0).cast("int")),
            "left": preceding(F.sum, (delta < 0).cast("int")),
            "offset": preceding(F.sum, delta * minute),
        },
        order=["minute", "step"],
    ).rows()
    cumulative_minutes = (F.col("arrived") - F.col("left")) * minute - F.col("offset")
    overlaps_including_self = F.sum(
        F.when(delta < 0, F.col("arrived")).otherwise(-F.col("left"))
    )
    duration_minutes = -F.sum(delta * minute)
    shared_minutes = -F.sum(delta * cumulative_minutes) - duration_minutes
    return events.groupBy(*c.BOOKING_KEY).agg(
        (overlaps_including_self - 1).alias("overlapping_stints"),
        shared_minutes.alias("shared_minutes"),
        (shared_minutes / duration_minutes).alias("mean_others"),
    )


def hold_room_overstays(
    clean_df: DataFrame, limits_in_hours: Sequence[int] = (12, 72)
) -> DataFrame:
    """Count stints over each limit per hold room and month, ranking rooms by the first limit."""
    limits_in_minutes = {f"over_{hours}_hours": hours * 60 for hours in limits_in_hours}
    # Ranking runs after aggregation, so the window has only one row per room and month.
    rank_window = Window.partitionBy("book_in_month").orderBy(
        F.desc(next(iter(limits_in_minutes)))
    )
    return (
        bookings.get_completed_stints(
            clean_df.where(F.col("type_grouped") == "Hold Room")
        )
        .groupBy(c.FACILITY, month_of(c.BOOK_IN).alias("book_in_month"))
        .agg(
            F.count("*").alias("stints"),
            *(
                F.count_if(F.col("minutes") > limit).alias(name)
                for name, limit in limits_in_minutes.items()
            ),
            (F.max("minutes") / 60).alias("longest_hours"),
        )
        .withColumn("month_rank", F.rank().over(rank_window))
    )


def _occupancy_events(stints: DataFrame, latest_book_out: Column) -> DataFrame:
    """Emit two events per stint of positive duration: ``step`` 1 at its start and -1 at its end.

    Open stints use ``latest_book_out`` as their end time.
    """
    stints_with_end = stints.withColumn("end", F.coalesce(c.BOOK_OUT, latest_book_out))
    event_cols = F.stack(F.lit(2), c.BOOK_IN, F.lit(1), "end", F.lit(-1)).alias(
        "at", "step"
    )
    return stints_with_end.where(F.col("end") > F.col(c.BOOK_IN)).select(
        *c.BOOKING_KEY, event_cols
    )

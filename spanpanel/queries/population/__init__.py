"""How many people were held, where, and how closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import occupancy, population, undercount
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.panel import get_stints_with_days
from spanpanel.queries.inputs import (
    load_clean_stints,
    raw_stints,
    load_stints_and_period,
)


def facility_daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """How many people were in each facility on each day."""
    columns = ("state", "type_grouped", c.FINAL_ORDER, "previously_removed")
    return population.facility_daily_census(_load_day_ranges(spark, folder, *columns))


def daily_stock_and_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the system-wide daily population, entries, exits and transfers."""
    return population.daily_stock_and_flow(_load_day_ranges(spark, folder))


def average_daily_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly bed days and mean population by facility, by state and in total."""
    return population.average_daily_population(_load_day_ranges(spark, folder, "state"))


def facility_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods when a facility's population spikes above its recent baseline."""
    return population.facility_surges(_load_day_ranges(spark, folder))


def time_held_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize time held for the people in custody at each month end."""
    day_ranges = _load_day_ranges(spark, folder, c.STAY_START_DATE, "type_grouped")
    return population.time_held_snapshots(day_ranges.rows())


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute minute-level peak occupancy per facility, including stints missing from the panel."""
    return occupancy.peak_occupancy(raw_stints(spark, folder))


def co_detention_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number and duration of same-facility overlaps for each booking."""
    return occupancy.co_detention_exposure(raw_stints(spark, folder))


def hold_room_overstays(spark: SparkSession, folder: str) -> DataFrame:
    """Report stints exceeding 12 and 72 hours in short-term hold rooms, by month."""
    stints = load_clean_stints(
        spark, folder, c.FACILITY, c.BOOK_IN, c.BOOK_OUT, "type_grouped"
    )
    return occupancy.hold_room_overstays(stints.rows())


def panel_undercount(spark: SparkSession, folder: str) -> DataFrame:
    """How many people in the raw bookings the panel misses on each date, and why."""
    return undercount.panel_undercount(
        raw_stints(spark, folder), *load_stints_and_period(spark, folder)
    )


def _load_day_ranges(spark: SparkSession, folder: str, *columns: str) -> Timelines:
    return get_stints_with_days(*load_stints_and_period(spark, folder, *columns))

"""Stay duration and outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import stays
from spanpanel.queries.inputs import load_clean_stints

_STAY_COLUMNS = (
    c.STAY_ID,
    c.STAY_NUMBER,
    c.STAY_START_DATE,
    c.STAY_END_DATE,
    c.STAY_REASON,
)


def stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stay with its length, route, distance travelled and outcome."""
    location_columns = (c.FACILITY, "latitude", "longitude")
    columns = (
        *_STAY_COLUMNS,
        c.STAY_START,
        c.STAY_END,
        *c.STINT_ORDER,
        *location_columns,
    )
    return stays.stay_summary(load_clean_stints(spark, folder, *columns))


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, median and upper-quantile completed stay length by release month and reason."""
    return stays.length_of_stay(_load_stay_stints(spark, folder, "rn"))


def release_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the survival curve of stays by days held, treating open stays as censored."""
    return stays.release_survival(
        _load_stay_stints(spark, folder, c.BOOK_OUT_DATE, c.FINAL_ORDER)
    )


def rebooking_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rates of return to custody within 30, 90 and 365 days."""
    return stays.rebooking_rates(
        load_clean_stints(spark, folder, *_STAY_COLUMNS, c.BOOK_OUT_DATE)
    )


def outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed stays and removals by gender, age band and citizenship, with subtotals."""
    demographic_columns = ("gender", "birth_year", "citizenship_country")
    return stays.outcome_cube(
        _load_stay_stints(spark, folder, "rn", *demographic_columns)
    )


def final_order_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stay's final order preceded book-in and the days held after the order."""
    columns = (c.BOOK_OUT_DATE, c.FINAL_ORDER, "final_order_date")
    return stays.final_order_timing(_load_stay_stints(spark, folder, *columns))


def _load_stay_stints(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return load_clean_stints(spark, folder, *_STAY_COLUMNS, *columns).rows()

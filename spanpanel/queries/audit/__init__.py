"""Audit reports for documenting what cleaning and the panel exclude from a study's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import audit, repairs
from spanpanel.corrections import ALL_CORRECTIONS
from spanpanel.plans.cleaning.job import clean_histories, label_excluded_rows
from spanpanel.plans.panel import get_stints_with_days
from spanpanel.queries.inputs import (
    load_clean_stints,
    load_cleaning_input,
    resolve_output_folder,
    raw_stints,
    load_stints_and_period,
)


def cleaning_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and persons removed by each of the fourteen cleaning rules."""
    return audit.cleaning_attrition(
        label_excluded_rows(load_cleaning_input(spark, folder), keep=[c.PERSON])
    )


def exclusion_ledger(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Report exclusions by person and rule, and write the excluded rows to ``excluded_stints``."""
    raw_df = raw_stints(spark, folder)
    return audit.exclusion_audit(
        label_excluded_rows(raw_df, keep=raw_df.columns),
        resolve_output_folder(spark, out),
    )


def exclusion_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cleaning exclusion rates across groups of people."""
    return audit.exclusion_bias(
        raw_stints(spark, folder), load_clean_stints(spark, folder).rows()
    )


def correction_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stints that the corrections add, remove or change."""
    # Corrections do not affect the optional columns or the facility details.
    raw_df = load_cleaning_input(spark, folder, *c.REQUIRED_COLUMNS)
    baseline = clean_histories(raw_df)
    corrected = clean_histories(raw_df, corrections=ALL_CORRECTIONS)
    key_columns = (c.STINT_ID, c.PERSON)
    return audit.correction_differences(
        baseline.rows_by(*key_columns), corrected.rows_by(*key_columns)
    )


def panel_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find days within a stay on which the person has no panel row."""
    return audit.panel_day_gaps(
        get_stints_with_days(*load_stints_and_period(spark, folder, c.STAY_ID))
    )


def stints_missing_from_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Count clean stints with no panel days, by facility and reason."""
    return audit.stints_missing_from_panel(
        *load_stints_and_period(spark, folder, c.BOOK_OUT)
    )


def double_counted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates on which the panel has multiple rows for the same person."""
    return audit.double_counted_days(
        get_stints_with_days(*load_stints_and_period(spark, folder)).rows()
    )


def cleaning_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that cleaning fills, sets to null or replaces in each column."""
    return repairs.cleaning_repairs(
        load_cleaning_input(spark, folder, *repairs.REPAIRED_COLUMNS)
    )


def merged_stay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stays merged across a transfer and the days added by merging."""
    return repairs.merged_stay_gaps(load_cleaning_input(spark, folder))

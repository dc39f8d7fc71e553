"""Data quality reports on an extract's columns, codes and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import editions
from spanpanel.functions.clock import month_of
from spanpanel.plans import lineage
from spanpanel.plans.ingest import ingest_facilities
from spanpanel.plans.panel import build_day_ranges
from spanpanel.plans.validation import validate_extract
from spanpanel.queries.inputs import (
    NEXT_FACILITY_INPUT_COLUMNS,
    facilities,
    resolve_output_folder,
    raw_stints,
    load_stints_and_period,
)
from spanpanel.sources.tables import read_table


def validate_raw_stints(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Validate the extract, write valid and invalid rows separately, and return error counts."""
    facilities_df = read_table(spark, folder, "facility_list")
    return validate_extract(
        raw_stints(spark, folder), facilities_df, resolve_output_folder(spark, out)
    )


def facility_list_changes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Diff the incoming facility list against the stored one and report the downstream impact."""
    workbooks_df = read_table(spark, folder, "facility_workbooks")
    incoming_df = ingest_facilities(workbooks_df, resolve_output_folder(spark, out))
    stints, period = load_stints_and_period(spark, folder, *NEXT_FACILITY_INPUT_COLUMNS)
    day_ranges_df = build_day_ranges(stints, period).rows()
    stored_df = facilities(spark, folder)
    return editions.facility_list_changes(
        stored_df, incoming_df, stints.rows(), day_ranges_df
    )


def column_lineage(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Report where each source column is dropped and how many of its values reach each table."""
    table_names = ("stint_workbooks", "facility_workbooks", "stint_updates")
    tables = (read_table(spark, folder, name) for name in table_names)
    return lineage.column_lineage(*tables, resolve_output_folder(spark, out))

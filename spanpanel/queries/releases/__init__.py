"""Queries that apply and summarize the data releases following the base extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.analytics import revisions
from spanpanel.operators.schema import to_wall_clock_time
from spanpanel.queries.inputs import facilities, resolve_output_folder, raw_stints
from spanpanel.queries.panel import PANEL_COLUMNS
from spanpanel.sources.tables import read_table, write_table


def panel_changes_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each data release revises past population counts and whether they are final."""
    return revisions.panel_changes_by_release(*_load_extract_and_updates(spark, folder))


def _load_extract_and_updates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return raw_stints(spark, folder), to_wall_clock_time(
        read_table(spark, folder, "stint_updates"), "UTC"
    )

"""Ingestion and validation of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.operators import schema
from spanpanel.plans import ingest
from spanpanel.queries.inputs import facilities, resolve_output_folder
from spanpanel.sources.tables import read_table
from spanpanel.sources.workbooks import Workbooks


def ingest_stints(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load every sheet of the booking workbooks into one typed table of raw stints."""
    workbooks_df = read_table(spark, folder, "stint_workbooks")
    return ingest.ingest_stints(workbooks_df, resolve_output_folder(spark, out)).select(
        *c.RAW_STINT_COLUMNS
    )


def ingest_facilities(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the facility workbooks into a table with one row per code."""
    workbooks_df = read_table(spark, folder, "facility_workbooks")
    return ingest.ingest_facilities(workbooks_df, resolve_output_folder(spark, out))


def facility_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically deduplicate the facility list by facility code."""
    return facilities(spark, folder)


def workbook_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each booking workbook's size and whether it is loadable or a duplicate."""
    return ingest.workbook_inventory(read_table(spark, folder, "stint_workbooks"))


def workbook_type_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Report column type conflicts between a workbook's sheets and the cells lost as a result."""
    workbooks_df = read_table(spark, folder, "stint_workbooks")
    return Workbooks.decode(workbooks_df, ingest.STINT_LAYOUT).type_clashes()


def union_harmonized(spark: SparkSession, folder: str) -> DataFrame:
    """Union the two extracts, reconciling mismatched column types."""
    table_names = ("raw_stints", "retyped_stints")
    return schema.union_harmonized(
        {name: read_table(spark, folder, name) for name in table_names}
    )

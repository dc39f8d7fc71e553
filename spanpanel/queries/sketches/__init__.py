"""Approximate aggregates with known error bounds, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel.analytics import sketches
from spanpanel.queries.inputs import resolve_output_folder, raw_stints
from spanpanel.sources.tables import write_table


def approx_distinct_persons(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct persons at four aggregation levels.

    Also writes the underlying sketches, one per facility and month, to ``person_sketches``.
    """
    sketches_df = sketches.person_sketches(raw_stints(spark, folder))
    stored_df = write_table(
        sketches_df, resolve_output_folder(spark, out), "person_sketches"
    )
    return sketches.distinct_persons(stored_df)


def approx_stint_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of stint length per facility."""
    return sketches.stint_quantiles(raw_stints(spark, folder))


def approx_facility_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many people each pair of the 30 busiest facilities has held in common."""
    return sketches.facility_overlap(raw_stints(spark, folder))

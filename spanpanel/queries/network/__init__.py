"""Graph analysis of the transfer network."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanpanel.analytics import network
from spanpanel.queries.inputs import raw_stints


def facility_transfer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each facility's centrality in the transfer network."""
    return network.facility_transfer_rank(raw_stints(spark, folder))


def feeder_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Group facilities that send transfers to the same hubs."""
    return network.feeder_systems(raw_stints(spark, folder))


def earliest_transfer_reach(
    spark: SparkSession, folder: str, start: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Find how soon transfers could spread an outbreak to each facility from the busiest one."""
    return network.earliest_transfer_reach(raw_stints(spark, folder), start)


def expected_onward_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected number of remaining transfers for a person in each facility."""
    return network.expected_onward_moves(raw_stints(spark, folder))


def travel_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of people who were transferred together."""
    return network.travel_cohorts(raw_stints(spark, folder))

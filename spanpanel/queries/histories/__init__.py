"""Raw custody histories and their conflicts, with no cleaning exclusions applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel.analytics import histories
from spanpanel.queries.inputs import raw_stints


def latest_stint_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each booking with its version count."""
    return histories.latest_stint_versions(raw_stints(spark, folder))


def conflicting_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Find stays whose rows have conflicting start or end times or reasons."""
    return histories.conflicting_stays(raw_stints(spark, folder))


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Find stays that overlap the same person's next stay."""
    return histories.overlapping_stays(raw_stints(spark, folder))


def overlapping_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings that start before an earlier booking for the same person has ended."""
    return histories.overlapping_stints(raw_stints(spark, folder))


def stale_open_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings that are still open although the person has a later booking."""
    return histories.stale_open_stints(raw_stints(spark, folder))


def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per person with their latest known attributes."""
    return histories.person_profiles(raw_stints(spark, folder))


def transfer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return chains of stays linked by any number of transfers."""
    return histories.transfer_chains(raw_stints(spark, folder))


def custody_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Derive continuous custody periods from the bookings alone."""
    return histories.custody_spells(raw_stints(spark, folder))

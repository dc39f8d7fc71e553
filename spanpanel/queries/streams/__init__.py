"""Streaming jobs that process all available files in the input folder and then stop.

Rerunning a job with the same ``out`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.queries.inputs import resolve_output_folder, raw_stints
from spanpanel.sources.workbooks import ROW_KEY
from spanpanel.streaming import activity, alerts, updates, workbooks
from spanpanel.streaming.runner import stream_table


def stream_workbook_ingest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest each booking workbook once, recording the source of every row."""
    workbooks_df = stream_table(spark, folder, "stint_workbooks", c.WORKBOOK_TYPES)
    ingested_df = workbooks.workbook_ingest(
        workbooks_df, resolve_output_folder(spark, out)
    ).catch_up()
    return ingested_df.select(*ROW_KEY, *c.RAW_STINT_COLUMNS)


def stream_latest_stints(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain the latest version of each booking from the update stream."""
    return updates.latest_stints(
        _stream_stint_updates(spark, folder), resolve_output_folder(spark, out)
    ).catch_up()


def stream_custody_roster(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain the current custody roster from the base extract and the update stream."""
    raw_df = raw_stints(spark, folder)
    updates_df = _stream_stint_updates(spark, folder)
    return updates.custody_roster(
        raw_df, updates_df, resolve_output_folder(spark, out)
    ).catch_up()


def stream_daily_bookings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain daily counts of book-ins and book-outs per facility."""
    return activity.daily_bookings(
        _stream_raw_stints(spark, folder), resolve_output_folder(spark, out)
    ).catch_up()


def stream_intake_waves(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sessionize each facility's arrivals into intake waves."""
    return activity.intake_waves(
        _stream_raw_stints(spark, folder), resolve_output_folder(spark, out)
    ).catch_up()


def stream_transfer_matches(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Match outbound transfers to arrivals at other facilities, and report unmatched transfers."""
    return activity.transfer_matches(
        _stream_raw_stints(spark, folder), resolve_output_folder(spark, out)
    ).catch_up()


def stream_conflict_alerts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Emit an alert when incoming rows introduce a conflict in a person's history."""
    return alerts.conflict_alerts(
        _stream_raw_stints(spark, folder), resolve_output_folder(spark, out)
    ).catch_up()


def _stream_raw_stints(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "raw_stints", c.RAW_STINT_TYPES)


def _stream_stint_updates(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "stint_updates", c.UPDATE_TYPES)

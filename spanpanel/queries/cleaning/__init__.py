"""The cleaning job and the intermediate output of each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.corrections import ALL_CORRECTIONS, NO_CORRECTIONS, Corrections
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning import details, job, screening, sequencing, stays
from spanpanel.queries.inputs import (
    load_cleaning_input,
    resolve_output_folder,
    raw_stints,
    materialize_clean_stints,
)

CLEAN_COLUMNS = (*c.STANDARD_COLUMNS, *job.ADDED_COLUMNS)

_PREPARED_COLUMNS = (
    *c.STANDARD_COLUMNS,
    *screening.DATE_SOURCES,
    c.STINT_ID,
    c.STAY_ID,
)
_NUMBERED_COLUMNS = (
    *_PREPARED_COLUMNS,
    c.STAY_NUMBER,
    "first_stay",
    "previously_removed",
    "total_num_stays",
)
_SEQUENCED_COLUMNS = (
    *_NUMBERED_COLUMNS,
    "rn",
    sequencing.NEXT_BOOK_IN,
    "next_book_in_date",
)


def prepared_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Convert blanks to null, truncate times to the minute, and add dates and hashed IDs."""
    return screening.prepare_raw_stints(raw_stints(spark, folder)).select(
        *_PREPARED_COLUMNS
    )


def screened_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate stints and drop null-key rows, conflicting stays and zero-length stints."""
    return details.unpack(_build_screened_stints(spark, folder).rows()).select(
        *_PREPARED_COLUMNS
    )


def numbered_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return screened stints with stay numbers, repaired reasons and prior-removal flags."""
    return details.unpack(_build_numbered_stays(spark, folder).rows()).select(
        *_NUMBERED_COLUMNS
    )


def merged_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbered stints after merging stays that ended in a transfer with the next stay."""
    return details.unpack(_build_merged_stays(spark, folder).rows()).select(
        *_NUMBERED_COLUMNS
    )


def sequenced_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Order and clip the stints of merged stays, dropping histories with unresolved conflicts."""
    return details.unpack(
        sequencing.sequence_stints(_build_merged_stays(spark, folder)).rows()
    ).select(*_SEQUENCED_COLUMNS)


def clean_stints(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Clean the raw bookings into consistent histories, and write them as a table."""
    clean_df = materialize_clean_stints(
        spark, folder, resolve_output_folder(spark, out), corrections
    )
    return clean_df.select(*CLEAN_COLUMNS)


def clean_stints_corrected(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the cleaning job with all corrections enabled."""
    return clean_stints(spark, folder, out, ALL_CORRECTIONS)


def _build_screened_stints(spark: SparkSession, folder: str) -> Timelines:
    return screening.screen_stints(
        job.build_raw_histories(load_cleaning_input(spark, folder, *c.STANDARD_COLUMNS))
    )


def _build_numbered_stays(spark: SparkSession, folder: str) -> Timelines:
    return stays.number(_build_screened_stints(spark, folder), NO_CORRECTIONS)


def _build_merged_stays(spark: SparkSession, folder: str) -> Timelines:
    return stays.merge(_build_numbered_stays(spark, folder), NO_CORRECTIONS)

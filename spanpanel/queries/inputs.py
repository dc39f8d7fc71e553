"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import NO_CORRECTIONS, Corrections
from spanpanel.operators.schema import to_wall_clock_time, select_columns
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning.job import clean_histories, clean_stints
from spanpanel.plans.ingest import facility_directory
from spanpanel.plans.panel import Period, observed_period
from spanpanel.sources.checkpoints import new_folder_path
from spanpanel.sources.tables import read_table, write_table

# Columns required to derive a clean stint's panel days and its next facility, respectively.
DAY_INPUT_COLUMNS = (
    c.PERSON,
    c.FACILITY,
    c.STINT_ID,
    c.BOOK_IN,
    c.BOOK_IN_DATE,
    c.BOOK_OUT_DATE,
)
NEXT_FACILITY_INPUT_COLUMNS = (
    c.STAY_ID,
    c.STAY_END_DATE,
    "city",
    "state",
    "latitude",
    "longitude",
)


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, otherwise a new folder path on shared storage."""
    return out or new_folder_path(spark, "output")


def raw_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Read the base extract, converting timezone-aware timestamps to UTC wall-clock time."""
    return to_wall_clock_time(read_table(spark, folder, "raw_stints"), "UTC")


def load_cleaning_input(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Load the base extract, pruning trailing columns that are not needed to clean ``columns``.

    No cleaning rule reads columns after ``birth_year``, and ties between versions of a booking are
    broken in column order, so unrequested trailing columns need not be read or shuffled.
    """
    last_column = [
        name for name in c.STANDARD_COLUMNS if name in ("birth_year", *columns)
    ][-1]
    raw_df = select_columns(
        raw_stints(spark, folder), c.raw_columns_through(last_column)
    )
    missing_columns = c.REQUIRED_COLUMNS[len(raw_df.columns) :]
    return raw_df.withColumns(
        {name: F.lit(None).cast(c.RAW_STINT_TYPES[name]) for name in missing_columns}
    )


def facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Read the facility list, deduplicated by facility code."""
    return facility_directory(read_table(spark, folder, "facility_list"))


def load_clean_stints(spark: SparkSession, folder: str, *columns: str) -> Timelines:
    """Return clean stints with the person ID and ``columns``, cleaning only what these require."""
    facilities_df = (
        facilities(spark, folder) if set(columns) & set(c.FACILITY_DETAILS) else None
    )
    stints = clean_histories(
        load_cleaning_input(spark, folder, *columns), facilities_df
    )
    return stints.select(*dict.fromkeys((c.PERSON, *columns)))


def load_stints_and_period(
    spark: SparkSession, folder: str, *columns: str
) -> tuple[Timelines, Period]:
    """Return clean stints with ``DAY_INPUT_COLUMNS`` and ``columns``, and their panel period."""
    stints = load_clean_stints(spark, folder, *DAY_INPUT_COLUMNS, *columns).checkpoint()
    return stints, observed_period(stints.rows())


def materialize_clean_stints(
    spark: SparkSession,
    folder: str,
    out: str,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Clean the extract, overwrite the ``clean_stints`` table in ``out`` and read it back."""
    clean_df = clean_stints(
        raw_stints(spark, folder), facilities(spark, folder), corrections
    )
    return write_table(clean_df, out, "clean_stints")

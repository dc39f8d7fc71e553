"""The daily panel, with one row per person per day in custody."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.corrections import ALL_CORRECTIONS, NO_CORRECTIONS, Corrections
from spanpanel.plans import end_to_end, panel
from spanpanel.queries import inputs
from spanpanel.queries.cleaning import CLEAN_COLUMNS
from spanpanel.sources.tables import read_table, write_table

PANEL_COLUMNS = (
    *(name for name in CLEAN_COLUMNS if name not in panel.DROPPED_COLUMNS),
    *panel.ADDED_COLUMNS,
)
STUDY_PERIOD = panel.Period(date(2023, 10, 1), date(2024, 9, 30))


def stint_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's panel day range, next facility and distance to that facility."""
    day_ranges = panel.build_day_ranges(
        *inputs.load_stints_and_period(
            spark, folder, *inputs.NEXT_FACILITY_INPUT_COLUMNS
        )
    )
    return day_ranges.rows().select(
        c.STINT_ID,
        c.PERSON,
        c.STAY_ID,
        c.FACILITY,
        c.FIRST_DAY,
        c.LAST_DAY,
        c.BOOK_OUT_DATE,
        "in_detention",
        panel.NEXT_FACILITY,
        "next_city",
        "next_state",
        "distance_km",
    )


def daily_panel(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Write the clean stints, then build and write the daily panel for the period they cover."""
    out = inputs.resolve_output_folder(spark, out)
    clean_df = inputs.materialize_clean_stints(spark, folder, out, corrections)
    panel_df = panel.daily_panel(clean_df, corrections=corrections)
    return write_table(panel_df, out, "daily_panel").select(*PANEL_COLUMNS)


def daily_panel_corrected(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the panel with all corrections, so its stay counter continues across transfers."""
    return daily_panel(spark, folder, out, ALL_CORRECTIONS)


def panel_for_period(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Write the panel for a fixed period, so outlier dates cannot shift its bounds."""
    out = inputs.resolve_output_folder(spark, out)
    clean_df = inputs.materialize_clean_stints(spark, folder, out)
    panel_df = panel.daily_panel(clean_df, panel.Period(start, end))
    return write_table(panel_df, out, f"panel_{start}_{end}").select(*PANEL_COLUMNS)


def workbooks_to_panel(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest and clean the source workbooks and build the panel in one restartable run."""
    panel_df = end_to_end.workbooks_to_panel(
        read_table(spark, folder, "stint_workbooks"),
        read_table(spark, folder, "facility_workbooks"),
        inputs.resolve_output_folder(spark, out),
    )
    return panel_df.select(*PANEL_COLUMNS)

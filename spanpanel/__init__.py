"""Spark pipelines that build clean histories and a person-day panel from raw custody bookings."""

from spanpanel.corrections import ALL_CORRECTIONS, Corrections
from spanpanel.plans.cleaning.job import clean_stints, consolidate_extracts
from spanpanel.plans.end_to_end import workbooks_to_panel
from spanpanel.plans.ingest import facility_directory, ingest_facilities, ingest_stints
from spanpanel.plans.panel import Period, daily_panel
from spanpanel.session import session_builder
from spanpanel.sources.workbooks import read_workbook_files

__all__ = [
    "ALL_CORRECTIONS",
    "Corrections",
    "Period",
    "clean_stints",
    "consolidate_extracts",
    "daily_panel",
    "facility_directory",
    "ingest_facilities",
    "ingest_stints",
    "read_workbook_files",
    "session_builder",
    "workbooks_to_panel",
]

"""Ingest source workbooks into the raw stints and facilities tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.operators.dedupe import dedupe_by_key
from spanpanel.operators.joins import lookup_join
from spanpanel.operators.schema import (
    normalize_names,
    rename_columns,
    select_columns,
    union_harmonized,
)
from spanpanel.sources.tables import table_path, write_table
from spanpanel.sources.workbooks import ACCEPTED, Layout, Workbooks

log = logging.getLogger(__name__)

# Column comment for declared raw stint columns that are missing from every workbook.
NOT_DELIVERED = "Not in any workbook"

# Booking workbook headers that are renamed in the raw stints table.
RENAMED_HEADERS = {
    "book_in_date_time": c.BOOK_IN,
    "most_serious_conviction_(msc)_charge_code": c.CONVICTION,
}
STINT_LAYOUT = Layout(
    c.RAW_STINT_TYPES,
    header_row=7,
    required=tuple(RENAMED_HEADERS),
    normalize_names=True,
    renames=RENAMED_HEADERS,
)
FACILITY_LAYOUT = Layout(
    c.FACILITY_TYPES, required=tuple(c.FACILITY_TYPES), max_sheets=1
)


def ingest_stints(files: DataFrame, out: str) -> DataFrame:
    """Write every sheet of the booking workbooks to the ``raw_stints`` table in ``out``.

    Undeclared columns follow the declared ones, with inferred types. A workbook that is
    unreadable, has inconsistent sheets or lacks a required header is skipped and recorded with
    the reason in ``rejected_stint_workbooks``.
    """
    workbooks = Workbooks.decode(files, STINT_LAYOUT)
    _write_rejection_report(
        get_rejected_workbooks(files, workbooks), out, "rejected_stint_workbooks"
    )
    stints = workbooks.table(workbooks.extra_types(), origin=())
    for name in set(c.RAW_STINT_COLUMNS) - set(workbooks.delivered_columns):
        stints = stints.withMetadata(name, {"comment": NOT_DELIVERED})
    return write_table(stints, out, "raw_stints")


def ingest_facilities(files: DataFrame, out: str) -> DataFrame:
    """Write the first sheet of each facility workbook to ``facility_list``, deduplicated by code.

    Rejected workbooks are recorded with the reason in ``rejected_facility_workbooks``.
    """
    workbooks = Workbooks.decode(files, FACILITY_LAYOUT)
    _write_rejection_report(
        get_rejected_workbooks(files, workbooks), out, "rejected_facility_workbooks"
    )
    return write_table(facility_directory(workbooks.table()), out, "facility_list")


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union named sheet DataFrames into raw stints, normalizing their source headers."""
    combined = normalize_names(union_harmonized(sheets, source="sheet"))
    return rename_columns(combined, RENAMED_HEADERS)


def facility_directory(facility_list: DataFrame) -> DataFrame:
    """Deduplicate facilities by code deterministically, so joins never duplicate stints."""
    return dedupe_by_key(select_columns(facility_list, c.FACILITY_TYPES), [c.FACILITY])


def get_rejected_workbooks(files: DataFrame, workbooks: Workbooks) -> DataFrame:
    """Return the ID, file name, status and rejection reason of each rejected workbook."""
    rejected = workbooks.verdicts().where(F.col("status") != ACCEPTED)
    with_file_names = rejected.join(
        files.select("workbook_id", "file_name"), "workbook_id"
    )
    return with_file_names.select("workbook_id", "file_name", "status", "reason")


def workbook_inventory(files: DataFrame) -> DataFrame:
    """Return each booking workbook's status and size; ``same_as`` links duplicates to originals."""
    hashed = files.select("workbook_id", F.sha2("content", 256).alias("digest"))
    originals = hashed.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    duplicate_links = lookup_join(hashed, originals, ["digest"]).select(
        "workbook_id", F.nullif("original", "workbook_id").alias("same_as")
    )
    validation_results = Workbooks.decode(files, STINT_LAYOUT).verdicts()
    return validation_results.drop("reason").join(duplicate_links, "workbook_id")


def _write_rejection_report(rejected: DataFrame, out: str, name: str) -> None:
    if count := write_table(rejected, out, name).count():
        log.warning(
            "Rejected %d workbooks; the reasons are in %s", count, table_path(out, name)
        )

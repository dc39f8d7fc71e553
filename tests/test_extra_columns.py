"""Tests that extra columns of any name or count propagate to every table, on synthetic workbooks."""

from datetime import date

import pytest

from spanpanel import columns as c
from spanpanel.plans.end_to_end import workbooks_to_panel
from spanpanel.plans.lineage import column_lineage
from spanpanel.sources.tables import read_table
from spanpanel.streaming.runner import stream_table
from spanpanel.streaming.workbooks import workbook_ingest
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    FACILITIES,
    add_file,
    make_arrow_table,
    make_dataframe,
    stint,
)
from tests.support.spreadsheets import (
    make_workbook_rows,
    facility_sheet,
    stint_sheet,
    workbook,
)

MANY_EXTRA_COLUMNS = {f"note_{number}": f"text {number}" for number in range(1001)}


def booking_workbook(person, extra_values, columns=c.RAW_STINT_COLUMNS):
    row = stint(person, "FA", "01-01", "01-02") | extra_values
    return workbook(stint_sheet([row], [*columns, *extra_values]))


@pytest.fixture
def facility_files(spark):
    return make_dataframe(
        spark,
        make_workbook_rows(workbook(facility_sheet(FACILITIES))),
        c.WORKBOOK_TYPES,
    )


@pytest.fixture
def wide_beside_plain(tmp_path):
    wide_workbook = booking_workbook(
        "wide", MANY_EXTRA_COLUMNS | {"sheet_number": "own"}
    )
    contents = wide_workbook, booking_workbook("plain", {})
    add_file(
        tmp_path,
        "stint_workbooks",
        make_arrow_table(make_workbook_rows(*contents), c.WORKBOOK_TYPES),
    )
    return str(tmp_path)


def test_wide_workbook_columns_propagate_to_panel(
    spark, wide_beside_plain, facility_files
):
    workbooks_df = read_table(spark, wide_beside_plain, "stint_workbooks")
    output_dir = f"{wide_beside_plain}/out"
    panel_df = workbooks_to_panel(workbooks_df, facility_files, output_dir)
    for df in (read_table(spark, output_dir, "raw_stints"), panel_df):
        assert set(MANY_EXTRA_COLUMNS) < set(df.columns)
        actual = collect_sorted_tuples(df, c.PERSON, "sheet_number", "note_1000")
        assert actual == [("plain", None, None), ("wide", "own", "text 1000")]


def test_streaming_ingest_handles_wide_workbook(spark, wide_beside_plain):
    workbooks_df = stream_table(
        spark, wide_beside_plain, "stint_workbooks", c.WORKBOOK_TYPES
    )
    ingested_df = workbook_ingest(workbooks_df, f"{wide_beside_plain}/out").catch_up()
    actual = collect_sorted_tuples(
        ingested_df, c.PERSON, "sheet_number", "sheet_number_raw", "note_1000"
    )
    assert actual == [("plain", 1, None, None), ("wide", 1, "own", "text 1000")]


def test_lineage_tracks_columns_through_name_collisions(
    spark, facility_files, tmp_path
):
    retained_columns = (
        "city",
        "city_raw",
        "date_id",
        "first_day",
        "no.",
        "owns_day",
        "release_date",
    )
    extra_values = dict.fromkeys(retained_columns, "mine") | {
        "bond_paid": 5,
        "secret": "(b)(6)",
    }
    contents = (
        booking_workbook(person, extra_values, c.STANDARD_COLUMNS) for person in "PQ"
    )
    metadata = {"update_id": 1, "release_date": date(2025, 1, 7), "withdrawn": False}
    updates_df = make_dataframe(
        spark, [stint("Q", "FA", "01-01", "01-04") | metadata], c.UPDATE_TYPES
    )
    workbooks_df = make_dataframe(
        spark, make_workbook_rows(*contents), c.WORKBOOK_TYPES
    )
    lineage_df = column_lineage(workbooks_df, facility_files, updates_df, str(tmp_path))
    report = {row[0]: row[1:] for row in collect_sorted_tuples(lineage_df)}

    assert report.keys() == {*c.STANDARD_COLUMNS, *extra_values}
    assert {report[name] for name in retained_columns} == {(True, "kept", 2, 2, 2, 1)}
    assert report[c.PERSON] == (False, "kept", 2, 2, 2, 4)
    assert report["religion"] == (False, "kept", 0, 0, 0, 0)
    assert report[c.BOOK_IN] == (False, "drop_panel", 2, 2, None, None)
    assert report["bond_paid"] == (True, "drop_name", 2, None, None, None)
    assert report["secret"] == (True, "drop_redacted", 2, None, None, None)
    panel_df = read_table(spark, str(tmp_path), "daily_panel")
    actual = set(
        collect_sorted_tuples(
            panel_df, "city", "city_raw_raw", "date_id", "date_id_raw", "first_day"
        )
    )
    assert actual == {("Aton", "mine", 20240102, "mine", "mine")}

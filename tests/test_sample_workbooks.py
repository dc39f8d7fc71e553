"""Validate workbook queries against a simple reference reader on realistic files."""

from datetime import datetime

import pytest

from spanpanel import columns as c
from spanpanel.plans.ingest import RENAMED_HEADERS
from spanpanel.queries import ingest, streams
from spanpanel.queries.definitions import render_definition
from spanpanel.sources.workbooks import ROW_KEY
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.plain_reader import read_sheets, sheet_to_records, try_cast
from tests.support.rows import add_file, make_arrow_table, load

CELL_TYPES = {str: "text", float: "number", datetime: "temporal"}


def status(sheets):
    if sheets is None:
        return "unreadable"
    if len({tuple(sheet[7].values()) for sheet in sheets}) > 1:
        return "sheets_differ"
    headers = {name.lower().replace(" ", "_") for name in sheets[0][7].values()}
    return "ok" if headers >= set(RENAMED_HEADERS) else "missing_header"


@pytest.fixture(scope="module")
def books(sample):
    files = load(sample, "stint_workbooks").sort_by("workbook_id").to_pylist()
    return {file["workbook_id"]: read_sheets(file["content"]) for file in files}


@pytest.fixture(scope="module")
def decoded(sample, books, tmp_path_factory):
    """Return a folder of tables parsed from the workbooks by the reference reader."""
    valid_sheets = [
        sheet for sheets in books.values() if status(sheets) == "ok" for sheet in sheets
    ]
    facility_workbooks = load(sample, "facility_workbooks")["content"].to_pylist()
    folder = tmp_path_factory.mktemp("decoded")
    for table, types, sheets, header_row in [
        ("raw_stints", c.RAW_STINT_TYPES, valid_sheets, 7),
        (
            "facility_list",
            c.FACILITY_TYPES,
            [read_sheets(content)[0] for content in facility_workbooks],
            1,
        ),
    ]:
        rows = [row for sheet in sheets for row in sheet_to_records(sheet, header_row)]
        rows = [
            {RENAMED_HEADERS.get(name, name): row[name] for name in row} for row in rows
        ]
        rows = [
            {name: try_cast(row.get(name), dtype) for name, dtype in types.items()}
            for row in rows
        ]
        add_file(folder, table, make_arrow_table(rows, types))
    return folder


def test_batch_and_streaming_stint_ingestion_match_reference(spark, sample, decoded):
    expected = load(decoded, "raw_stints")
    assert_same_rows(ingest.ingest_stints(spark, sample), expected)
    assert_same_rows(
        streams.stream_workbook_ingest(spark, sample).drop(*ROW_KEY), expected
    )


def test_facility_ingestion_matches_reference(spark, sample, decoded):
    expected = run_sql(decoded, render_definition("facility_directory"))
    assert_same_rows(ingest.ingest_facilities(spark, sample), expected)


def test_workbook_inventory_matches_reference(spark, sample, books):
    def count_sheets_and_rows(sheets):
        if sheets is None:
            return None, None
        return len(sheets), sum(len(sheet_to_records(sheet, 7)) for sheet in sheets)

    expected = [
        (workbook_id, status(sheets), *count_sheets_and_rows(sheets))
        for workbook_id, sheets in books.items()
    ]
    assert (
        collect_sorted_tuples(ingest.workbook_inventory(spark, sample).drop("same_as"))
        == expected
    )


def test_workbook_type_conflicts_match_reference(spark, sample, books):
    def infer_column_type(cells):
        cell_types = {CELL_TYPES[type(cell)] for cell in cells}
        return "text" if len(cell_types) > 1 else [*cell_types, "none"][0]

    expected = []
    for workbook_id, sheets in books.items():
        if status(sheets) not in ("ok", "missing_header"):
            continue
        tables = [sheet_to_records(sheet, 7) for sheet in sheets]
        for name in sorted({name for rows in tables for row in rows for name in row}):
            columns = [
                [row[name] for row in rows if row[name] is not None] for rows in tables
            ]
            types = [infer_column_type(cells) for cells in columns]
            failed_casts = sum(
                try_cast(cell, "date") is None for cells in columns for cell in cells
            )
            if len(set(types) - {"none"}) > 1:
                resolution = (
                    ("temporal", failed_casts) if "temporal" in types else ("text", 0)
                )
                expected.append((workbook_id, name, ",".join(types), *resolution))
    assert (
        collect_sorted_tuples(ingest.workbook_type_clashes(spark, sample)) == expected
    )

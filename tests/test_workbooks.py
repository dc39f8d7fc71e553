"""Test workbook ingestion using synthetic files, several of them intentionally malformed."""

from datetime import date

from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.plans import ingest
from spanpanel.sources.checkpoints import checkpoint
from spanpanel.sources.tables import read_table
from spanpanel.sources.workbooks import ROW_KEY, Layout, Workbooks, read_workbook_files
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plans import shuffle_keys
from tests.support.rows import FACILITIES, at, day, make_dataframe, load
from tests.support.spreadsheets import (
    MAIN_NAMESPACE,
    Cell,
    make_workbook_rows,
    facility_sheet,
    stint_sheet,
    workbook,
)

REQUIRED_COLUMNS = [c.PERSON, c.BOOK_IN, c.CONVICTION]
ERROR = Cell('t="e"', "<v>#N/A</v>")
SINGLE_ROW_SHEET = stint_sheet([{c.PERSON: "P"}], REQUIRED_COLUMNS)


def files(spark, *contents):
    return make_dataframe(spark, make_workbook_rows(*contents), c.WORKBOOK_TYPES)


def test_rows_round_trip_across_workbook_formats(spark, messy, tmp_path):
    raw_stints = load(messy, "raw_stints")
    rows = raw_stints.to_pylist()
    workbooks_df = files(
        spark,
        workbook(stint_sheet(rows[:500]), stint_sheet([]), stint_sheet(rows[500:900])),
        workbook(
            stint_sheet(rows[900:], c.RAW_STINT_COLUMNS[::-1]),
            date_1904=True,
            inline=True,
        ),
    )
    assert_same_rows(ingest.ingest_stints(workbooks_df, str(tmp_path)), raw_stints)


def test_large_sheet_is_parsed_in_parallel(spark, messy, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_stints = load(messy, "raw_stints")
    workbooks_df = files(spark, workbook(stint_sheet(raw_stints.to_pylist())))
    decoded = Workbooks.decode(workbooks_df, ingest.STINT_LAYOUT, block_bytes=10_000)
    partition_sizes = collect_sorted_tuples(
        decoded.rows.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (raw_stints.num_rows / 4,)
    sorted_df = decoded.table().orderBy("sheet_row").drop(*ROW_KEY)
    assert sorted_df.toArrow().to_pylist() == raw_stints.to_pylist()


def test_small_sheets_are_parsed_without_shuffle(spark, setting, monkeypatch, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "1m")
    for number in range(spark.sparkContext.defaultParallelism):
        (tmp_path / f"{number}.xlsx").write_bytes(workbook(SINGLE_ROW_SHEET))
    (tmp_path / "notes.txt").write_text("not a workbook")
    shuffles = []

    def spy_checkpoint(df):
        shuffles.append(shuffle_keys(df))
        return checkpoint(df)

    monkeypatch.setattr("spanpanel.sources.workbooks.checkpoint", spy_checkpoint)
    decoded = Workbooks.decode(
        read_workbook_files(spark, [str(tmp_path)]), ingest.STINT_LAYOUT
    )
    assert len(shuffles) == 2 and shuffles[0] == []
    assert collect_sorted_tuples(
        decoded.verdicts().where("status != 'ok'"), "status"
    ) == [("unreadable",)]


def test_cell_parsing_edge_cases(spark):
    text_runs = "<r><t>a_x000D_</t></r><r><t> b</t></r><rPh><t>c</t></rPh>"
    rich_text_cell = Cell('t="inlineStr"', f"<is>{text_runs}</is>")
    cases = [
        ("religion", rich_text_cell, "a\r b"),
        ("religion", Cell('t="str"', "<f>A1</f><v>result</v>"), "result"),
        ("religion", Cell('t="b"', "<v>1</v>"), None),
        ("religion", ERROR, None),
        (c.CONVICTION, Cell("", "<v>1.2E3</v>"), "1200"),
        (c.CONVICTION, 1.5, None),
        (c.CONVICTION, day("01-02"), None),
        (c.BOOK_OUT, "2024-03-10 02:30:01", at("03-10 02:30:01")),
        (
            c.BOOK_OUT,
            Cell('t="d"', "<v>2024-01-02T03:04:05Z</v>"),
            at("01-02 03:04:05"),
        ),
        (c.BOOK_OUT, "03/10/2024", None),
        (c.BOOK_OUT, 45000, None),
        (c.BOOK_OUT, Cell('s="2"'), None),
        ("final_order_date", at("01-02 23:59"), day("01-02")),
        ("eid_case", 2**53 + 1, 2**53 + 1),
        ("birth_year", "1980", None),
        ("birth_year", 1980.5, None),
    ]
    rows = [{c.PERSON: "P", name: cell} for name, cell, _ in cases]
    workbooks_df = files(spark, workbook(stint_sheet([*rows, {c.PERSON: ERROR}])))
    parsed_df = Workbooks.decode(workbooks_df, ingest.STINT_LAYOUT).table()
    parsed_rows = parsed_df.orderBy("sheet_row").toArrow().to_pylist()
    assert [row[case[0]] for row, case in zip(parsed_rows, cases, strict=True)] == [
        v for *_, v in cases
    ]


def test_parses_namespace_prefixed_xml_without_cell_references(spark):
    cells = ['<x:c t="str"><x:v>n</x:v></x:c>']
    cells += [f"<x:c><x:v>{n}</x:v></x:c>" for n in range(2, 40)]
    rows = "".join(f"<x:row><x:c/>{cell}</x:row>" for cell in cells)
    sheet = f'<x:worksheet xmlns:x="{MAIN_NAMESPACE}"><x:sheetData>{rows}</x:sheetData></x:worksheet>'
    decoded = Workbooks.decode(
        files(spark, workbook(sheet)), Layout({"n": "bigint"}), 200
    )
    assert collect_sorted_tuples(decoded.table(), "sheet_row", "n") == [
        (n, n) for n in range(2, 40)
    ]


def test_rejected_workbooks_are_skipped_and_reported(spark, tmp_path):
    workbooks_df = files(
        spark,
        workbook(SINGLE_ROW_SHEET, stint_sheet([], REQUIRED_COLUMNS)),
        workbook(SINGLE_ROW_SHEET)[:-40],
        workbook(SINGLE_ROW_SHEET, "<worksheet><sheetData>"),
        workbook(
            SINGLE_ROW_SHEET, stint_sheet([{c.PERSON: ""}], REQUIRED_COLUMNS[::-1])
        ),
        workbook(stint_sheet([{c.PERSON: "P"}], REQUIRED_COLUMNS[:2])),
        workbook([]),
        workbook(SINGLE_ROW_SHEET, stint_sheet([], REQUIRED_COLUMNS)),
    )
    assert collect_sorted_tuples(ingest.workbook_inventory(workbooks_df)) == [
        (1, "ok", 2, 1, None),
        (2, "unreadable", None, None, None),
        (3, "unreadable", None, None, None),
        (4, "sheets_differ", 2, 2, None),
        (5, "missing_header", 1, 1, None),
        (6, "missing_header", 1, 0, None),
        (7, "ok", 2, 1, 1),
    ]
    assert ingest.ingest_stints(workbooks_df, str(tmp_path)).count() == 2
    rejected_df = read_table(spark, str(tmp_path), "rejected_stint_workbooks")
    reasons = dict(collect_sorted_tuples(rejected_df, "file_name", "reason"))
    assert list(reasons) == [f"{number}.xlsx" for number in range(2, 7)]
    assert "BadZipFile" in reasons["2.xlsx"] and "(msc)" in reasons["5.xlsx"]


def test_infers_one_type_per_extra_column_across_sheets(spark, tmp_path):
    column_names = [*REQUIRED_COLUMNS, "seen", "code", "no.", "weight", "unused"]
    first_sheet_row = {"seen": day("01-02"), "code": 7.5, "no.": 1, "weight": 1}
    last_sheet_rows = [
        {"seen": "2024-01-03", "code": "x", "weight": 2.5},
        {"seen": "soon"},
        {"seen": 5},
    ]
    sheets = [
        stint_sheet(rows, column_names)
        for rows in ([first_sheet_row], [], last_sheet_rows)
    ]
    workbooks_df = files(spark, workbook(*sheets))
    extra_columns_df = ingest.ingest_stints(workbooks_df, str(tmp_path)).drop(
        *c.RAW_STINT_COLUMNS
    )
    assert dict(extra_columns_df.dtypes) == {
        "code": "string",
        "no.": "bigint",
        "seen": "date",
        "unused": "string",
        "weight": "double",
    }
    assert collect_sorted_tuples(extra_columns_df)[2:] == [
        ("7.5", 1, date(2024, 1, 2), None, 1.0),
        ("x", None, date(2024, 1, 3), None, 2.5),
    ]
    assert collect_sorted_tuples(
        Workbooks.decode(workbooks_df, ingest.STINT_LAYOUT).type_clashes()
    ) == [
        (1, "code", "number,none,text", "text", 0),
        (1, "seen", "temporal,none,text", "temporal", 2),
    ]


def test_ingest_facilities_reads_first_sheets_and_deduplicates_by_code(spark, tmp_path):
    updated_rows = [
        {**FACILITIES[0], "latitude": -1},
        {**FACILITIES[1], "latitude": "n/a"},
    ]
    workbooks_df = files(
        spark,
        workbook(facility_sheet(FACILITIES[:2]), facility_sheet(FACILITIES[2:])),
        workbook(
            facility_sheet(
                [*updated_rows, {c.FACILITY: ""}], ["note", *c.FACILITY_TYPES][::-1]
            )
        ),
        workbook(facility_sheet(FACILITIES, [c.FACILITY, "latitude"])),
    )
    facilities_df = ingest.ingest_facilities(workbooks_df, str(tmp_path))
    assert collect_sorted_tuples(facilities_df, c.FACILITY, "latitude") == [
        ("", None),
        ("FA", -1.0),
        ("FB", 0.0),
    ]
    rejected_df = read_table(spark, str(tmp_path), "rejected_facility_workbooks")
    assert collect_sorted_tuples(rejected_df, "workbook_id", "status") == [
        (3, "missing_header")
    ]


def test_union_sheets_accepts_dataframes(spark):
    header = SINGLE_ROW_SHEET[6]
    sheets = {
        "first": spark.sql("SELECT 'P', DATE '2024-01-02', 12").toDF(*header),
        "second": spark.sql("SELECT 'Q', 'soon', 'A1'").toDF(*header),
    }
    union_df = ingest.union_sheets(sheets)
    assert collect_sorted_tuples(union_df, *REQUIRED_COLUMNS) == [
        ("P", day("01-02"), "12"),
        ("Q", None, "A1"),
    ]

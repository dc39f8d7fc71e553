"""End-to-end pipeline and CLI tests, from synthetic xlsx files to the output panel."""

import pytest

from spanpanel import cli
from spanpanel import columns as c
from spanpanel.plans import end_to_end
from spanpanel.queries.panel import STUDY_PERIOD
from spanpanel.sources.tables import list_tables, read_table
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import FACILITIES, make_dataframe, load, stint
from tests.support.spreadsheets import (
    make_workbook_rows,
    facility_sheet,
    stint_sheet,
    workbook,
)


def fail(*_, **__):
    raise RuntimeError("stage failed")


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(person):
        sheets = stint_sheet([stint(person, "FA", "01-01", "01-02")]), facility_sheet(
            FACILITIES
        )
        workbook_dfs = (
            make_dataframe(spark, make_workbook_rows(workbook(sheet)), c.WORKBOOK_TYPES)
            for sheet in sheets
        )
        return collect_sorted_tuples(
            end_to_end.workbooks_to_panel(*workbook_dfs, str(tmp_path)),
            c.PERSON,
            "date_id",
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(end_to_end, "clean_stints", fail)
        run_pipeline("A")
    assert "daily_panel" not in list_tables(spark, str(tmp_path))

    partial_output_dir = tmp_path / "clean_stints.parquet"
    partial_output_dir.mkdir()
    (partial_output_dir / "part-0.parquet").write_bytes(b"PAR1")
    monkeypatch.setattr(end_to_end, "ingest_facilities", fail)
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "ingest_stints", fail)
        assert run_pipeline("A") == [("A", 20240102)]
        patch.setattr(end_to_end, "write_table", fail)
        assert run_pipeline("A") == [("A", 20240102)]
    assert run_pipeline("B") == [("B", 20240102)]


@pytest.fixture(scope="module")
def delivered(messy, tmp_path_factory):
    """Write the messy tables as xlsx files, including one duplicate, and return the CLI arguments."""
    input_dir = tmp_path_factory.mktemp("delivered")
    stint_rows = load(messy, "raw_stints").to_pylist()
    (input_dir / "stints").mkdir()
    for name, part in {
        "a": stint_rows[::2],
        "b": stint_rows[1::2],
        "a-again": stint_rows[::2],
    }.items():
        (input_dir / "stints" / f"{name}.xlsx").write_bytes(workbook(stint_sheet(part)))
    facility_rows = load(messy, "facility_list").to_pylist()
    (input_dir / "list.xlsx").write_bytes(workbook(facility_sheet(facility_rows)))
    return ["--stints", str(input_dir / "stints")], [
        "--facilities",
        str(input_dir / "list.xlsx"),
    ]


def test_list_command_describes_each_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["facility_daily_census"].startswith("How many people")

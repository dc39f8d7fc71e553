"""Command-line interface for the full pipeline, its individual stages and the built-in queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from spanpanel.corrections import ALL_CORRECTIONS, Corrections
from spanpanel.plans.cleaning.job import clean_stints
from spanpanel.plans.end_to_end import workbooks_to_panel
from spanpanel.plans.ingest import facility_directory, ingest_facilities, ingest_stints
from spanpanel.plans.panel import Period, daily_panel
from spanpanel.queries.catalog import all_queries
from spanpanel.session import session_builder
from spanpanel.sources.tables import read_table, write_table
from spanpanel.sources.workbooks import read_workbook_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spanpanel").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_pipeline(options: Namespace) -> None:
    """Build the panel from workbooks, reusing stages completed by a previous run."""
    stints = read_workbook_files(_get_spark(), options.stints)
    facilities = read_workbook_files(_get_spark(), options.facilities)
    workbooks_to_panel(stints, facilities, options.tables, _parse_corrections(options))


def _ingest_stints(options: Namespace) -> None:
    """Load booking workbooks into raw_stints."""
    ingest_stints(read_workbook_files(_get_spark(), options.stints), options.tables)


def _ingest_facilities(options: Namespace) -> None:
    """Load facility workbooks into facility_list."""
    ingest_facilities(
        read_workbook_files(_get_spark(), options.facilities), options.tables
    )


def _clean_stints(options: Namespace) -> None:
    """Clean raw_stints into clean_stints."""
    raw = read_table(_get_spark(), options.tables, "raw_stints")
    facilities = facility_directory(
        read_table(_get_spark(), options.tables, "facility_list")
    )
    clean = clean_stints(raw, facilities, _parse_corrections(options), options.zone)
    write_table(clean, options.tables, "clean_stints")


def _build_panel(options: Namespace) -> None:
    """Expand clean_stints into daily_panel."""
    clean = read_table(_get_spark(), options.tables, "clean_stints")
    period = Period(*options.period) if options.period else None
    panel = daily_panel(clean, period, _parse_corrections(options), options.partitions)
    write_table(panel, options.tables, "daily_panel")


def _run_query(options: Namespace) -> None:
    """Run a built-in query and write its result to OUT/NAME/result.parquet."""
    query = all_queries()[options.name]
    output_dir = f"{options.out}/{options.name}"
    query_kwargs = (
        {"out": output_dir} if "out" in inspect.signature(query).parameters else {}
    )
    write_table(
        query(_get_spark(), options.tables, **query_kwargs), output_dir, "result"
    )


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:26} {inspect.getdoc(query)}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _parse_corrections(options: Namespace) -> Corrections:
    return (
        ALL_CORRECTIONS if "all" in options.correct else Corrections.of(options.correct)
    )


def _build_parser() -> ArgumentParser:
    workbook_spec = {"nargs": "+", "required": True, "metavar": "PATH"}
    argument_specs = {
        "--tables": {"required": True, "help": "folder that holds the tables"},
        "--stints": {**workbook_spec, "help": "booking workbooks, or folders of them"},
        "--facilities": {
            **workbook_spec,
            "help": "facility workbooks, or folders of them",
        },
        "--correct": {
            "nargs": "+",
            "default": [],
            "choices": ["all", *Corrections.names()],
        },
        "--zone": {"default": "UTC", "help": "time zone in which to read instants"},
        "--period": {
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": ("START", "END"),
        },
        "--partitions": {"type": int, "help": "number of panel files"},
        "--out": {"required": True, "help": "folder for results"},
        "name": {"choices": all_queries(), "metavar": "NAME"},
    }
    parser = ArgumentParser(prog="spanpanel")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[Namespace], None], *flags: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])

    add_command(
        "run", _run_pipeline, "--stints", "--facilities", "--tables", "--correct"
    )
    add_command("ingest-stints", _ingest_stints, "--stints", "--tables")
    add_command("ingest-facilities", _ingest_facilities, "--facilities", "--tables")
    add_command("clean", _clean_stints, "--tables", "--correct", "--zone")
    add_command(
        "panel", _build_panel, "--tables", "--correct", "--period", "--partitions"
    )
    add_command("query", _run_query, "name", "--tables", "--out")
    add_command("list", _list_queries)
    return parser

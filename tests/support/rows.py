"""Helpers for building input rows. All persons, places and values in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spanpanel import columns as c
from spanpanel.functions.names import to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

FACILITIES = [
    dict(zip(c.FACILITY_TYPES, values))
    for values in [
        ("FA", 0.0, 0.0, "Aton", "North", "County Jail", "Jail"),
        ("FB", 0.0, 1.0, "Beton", "North", "Office", "Hold Room"),
        ("FC", 90.0, 0.0, "Ceton", "South", "Camp", "Center"),
    ]
]


def at(text: str | None) -> datetime | None:
    """Parse a string like ``01-31`` or ``01-31 10:00`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}") if text else None


def day(text: str) -> date:
    """Parse a string like ``01-31`` as a date in 2024."""
    return at(text).date()


def stint(
    person: str | None,
    facility: str | None,
    book_in: str | None,
    book_out: str | None,
    stay: tuple[str | None, str | None] | None = None,
    **overrides: object,
) -> dict:
    """Build a raw stint row. ``stay`` is a (start, end) pair that defaults to the stint's bounds."""
    start, end = stay or (book_in, book_out)
    return {
        c.PERSON: person,
        c.FACILITY: facility,
        c.BOOK_IN: at(book_in),
        c.BOOK_OUT: at(book_out),
        c.STAY_START: at(start),
        c.STAY_END: at(end),
        c.STAY_END_DATE: day(end) if end else None,
        c.STAY_REASON: "Released" if end else None,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], types: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the given column types. Missing values are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema=schema)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict],
    types: Mapping[str, str] = c.RAW_STINT_TYPES,
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given column types."""
    return spark.createDataFrame(make_arrow_table(rows, types), to_ddl(types))


def add_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append ``table`` as a new Parquet part file to ``table_name`` in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def load(data_dir: str | Path, table_name: str) -> pa.Table:
    """Read ``table_name`` from ``data_dir`` as an Arrow table."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")

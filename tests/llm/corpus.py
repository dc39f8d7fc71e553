"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_KEY_",
    "_found",
    "_fields",
    "_block",
    "_part",
    "count",
    "id",
    "a.b",
)

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ré",
    "sü",
    "ta",
    "vo",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def add_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect ``df``, asserting column names are unique and any ``CLASHING_COLUMNS`` are intact."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    if set(CLASHING_COLUMNS) & set(df.columns):
        assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words with few duplicates."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def random_sentence(rng: Random, word_count: int) -> str:
    """Generate a sentence of synthetic words ending in a full stop."""
    return " ".join(words(rng, word_count)) + "."


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

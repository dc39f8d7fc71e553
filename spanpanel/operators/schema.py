"""Schema validation, column renaming and type reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from spanpanel.functions.clock import floor_to_minute, parse_iso_time, to_local_time
from spanpanel.functions.names import column
from spanpanel.functions.text import blank_to_null

log = logging.getLogger(__name__)

TEMPORAL_TYPES = ("timestamp_ntz", "date")

# When two types conflict, the one listed first takes precedence.
TYPE_PRECEDENCE = (
    *TEMPORAL_TYPES,
    "string",
    "double",
    "bigint",
    "int",
    "smallint",
    "tinyint",
)


class SchemaError(ValueError):
    """Raised when a table does not have the schema that a job requires."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any columns in ``names`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"Required columns are missing: {', '.join(missing)}")


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``SchemaError`` listing any expected columns that are missing or mistyped."""
    require_columns(df, expected_types)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{n} is {actual_types[n]}, not {dtype}"
        for n, dtype in expected_types.items()
        if actual_types[n] != dtype
    ]
    if mismatches:
        raise SchemaError(f"Required columns are mistyped: {'; '.join(mismatches)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns, raising ``SchemaError`` if any are missing."""
    names = list(names)
    require_columns(df, names)
    return df.select(*map(column, names))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def rename_columns(df: DataFrame, name_map: Mapping[str, str]) -> DataFrame:
    """Like ``withColumnsRenamed``, but raise ``SchemaError`` if a column does not exist."""
    require_columns(df, name_map)
    return df.withColumnsRenamed(dict(name_map))


def normalize_value(value: Column, dtype: DataType) -> Column:
    """Convert blank strings to null and truncate ``timestamp_ntz`` values to the minute."""
    if isinstance(dtype, StringType):
        return blank_to_null(value)
    return floor_to_minute(value) if isinstance(dtype, TimestampNTZType) else value


def normalize_values(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Apply ``normalize_value`` to every column not in ``skip``."""
    fields = (field for field in df.schema if field.name not in skip)
    return df.withColumns(
        {f.name: normalize_value(column(f.name), f.dataType) for f in fields}
    )


def to_wall_clock_time(df: DataFrame, timezone: str) -> DataFrame:
    """Convert every ``timestamp`` column to wall-clock time in ``timezone``.

    ``timestamp_ntz``, date and string columns are never shifted.
    """
    conversions = {
        name: to_local_time(name, timezone)
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(conversions) if conversions else df


def cast_temporal_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast string, date and ``timestamp_ntz`` columns whose target type is temporal."""
    castable_types = (*TEMPORAL_TYPES, "string")
    return df.withColumns(
        {
            name: _recast(name, dtype, target_types[name])
            for name, dtype in df.dtypes
            if target_types.get(name) in TEMPORAL_TYPES and dtype in castable_types
        }
    )


def resolve_type_conflicts(dfs: Sequence[DataFrame]) -> dict[str, str]:
    """Return the common type for each column whose type differs across ``dfs``."""
    for df in dfs[1:]:
        if df.columns != dfs[0].columns:
            raise SchemaError(
                f"Column names or their order differ: {dfs[0].columns} and {df.columns}"
            )
    target_types = {}
    for fields in zip(*(df.dtypes for df in dfs)):
        name = fields[0][0]
        dtypes = {dtype for _, dtype in fields}
        if len(dtypes) > 1:
            target_types[name] = _resolve_common_type(name, dtypes)
    return target_types


def union_harmonized(
    dfs: Mapping[str, DataFrame], source: str = "source_table", timezone: str = "UTC"
) -> DataFrame:
    """Union named DataFrames with the same columns, casting conflicting types to a common type.

    Timestamps are converted to wall-clock time in ``timezone``. Values that cannot be cast become
    null. The ``source`` column holds the name of each row's input DataFrame, and the names of cast
    columns are logged.
    """
    dfs = {
        table_name: to_wall_clock_time(df, timezone) for table_name, df in dfs.items()
    }
    target_types = resolve_type_conflicts(list(dfs.values()))
    aligned_dfs = []
    for table_name, df in dfs.items():
        casts = {
            name: _recast(name, dtype, target_types[name])
            for name, dtype in df.dtypes
            if target_types.get(name, dtype) != dtype
        }
        if casts:
            log.warning(
                "Recast in %s: %s",
                table_name,
                ", ".join(f"{n} to {target_types[n]}" for n in casts),
            )
        aligned_dfs.append(
            df.withColumns(casts).select(F.lit(table_name).alias(source), "*")
        )
    return reduce(lambda left, right: left.union(right), aligned_dfs)


def _resolve_common_type(name: str, dtypes: set[str]) -> str:
    widened = {
        "double" if t == "float" or t.startswith("decimal") else t for t in dtypes
    }
    if "string" in widened:
        widened.discard("boolean")
    ranked = [dtype for dtype in TYPE_PRECEDENCE if dtype in widened]
    has_numeric = bool(widened - {*TEMPORAL_TYPES, "string"})
    if len(ranked) < len(widened) or (ranked[0] in TEMPORAL_TYPES and has_numeric):
        raise SchemaError(
            f"Column {name} has types that cannot be reconciled: {sorted(dtypes)}"
        )
    return ranked[0]


def _recast(name: str, source_type: str, target_type: str) -> Column:
    needs_parsing = source_type == "string" and target_type in TEMPORAL_TYPES
    return (parse_iso_time(name) if needs_parsing else column(name)).cast(target_type)

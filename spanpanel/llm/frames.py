"""Adding results to a caller's table without disturbing its rows or its other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column


def unique_column_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use in any letter case."""
    taken = {name.lower() for name in df.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def document_key(doc_id: str, text: str) -> Column:
    """A never-null identity that sorts by id, nulls last, and tells apart the texts of one id."""
    return F.struct(
        column(doc_id).isNull().alias("lacks_id"),
        column(doc_id).alias("id"),
        F.xxhash64(column(text)).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Evaluate the struct ``value`` once per row and add its fields as columns."""
    name = unique_column_name(df, "fields")
    packed = df.withColumn(name, value)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def join_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    results: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to ``rows`` from the one row of ``table`` whose column ``key`` equals ``key``.

    ``results`` gets that row as a struct, null where there is none, and names the new columns.
    ``table`` should be a checkpoint, so that its size is known and a hot key can be split.
    """
    on = unique_column_name(rows, "key")
    found = unique_column_name(rows, "found")
    values = F.struct(*table.drop("key").columns)
    packed = table.select(F.col("key").alias(on), values.alias(found))
    joined = rows.withColumn(on, key).join(packed, on, "left")
    return joined.withColumns(results(F.col(found))).drop(on, found)

"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spanpanel.functions.names import ColumnOrName, column


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows from
    each input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row per key that sorts first by its values: a deterministic ``dropDuplicates``."""
    return keep_first_per_key(df, keys, tiebreak_order(df, skip=keys) or keys)


def tiebreak_order(df: DataFrame, skip: Sequence[str] = ()) -> list[Column]:
    """Return a tie-breaking sort order over the columns of ``df``, ascending with nulls last."""
    fields = (field for field in df.schema if field.name not in skip)
    return [
        F.asc_nulls_last(to_sortable(column(field.name), field.dataType))
        for field in fields
    ]


def latest_end_order(df: DataFrame, end: str, skip: Sequence[str] = ()) -> list[Column]:
    """Return a sort order for interval versions: open first, then latest ``end``, then values."""
    return [F.desc_nulls_first(end), *tiebreak_order(df, skip=[end, *skip])]


def nulls_last_sort_key(*values: ColumnOrName) -> Column:
    """Build a composite sort key from ``values``, each ascending with nulls last."""
    parts = (part for value in map(column, values) for part in (value.isNull(), value))
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def count_distinct_with_null(value: ColumnOrName) -> Column:
    """Count distinct values, including null."""
    return F.count_distinct(F.struct(value))


def to_sortable(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to string if it contains a map or variant, which Spark cannot sort."""
    is_unorderable = any(
        marker in data_type.simpleString() for marker in ("map<", "variant")
    )
    return value.cast("string") if is_unorderable else value

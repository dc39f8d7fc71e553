"""Seeded row numbering for arbitrarily large groups, without sending a whole group to one task.

Rows are ordered by a 64-bit hash. Its high bits split each group into contiguous blocks of roughly
equal size. Blocks are counted with partial aggregation and numbered independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel.llm.frames import unique_column_name

_BLOCK_BITS = 12


def block_counts(df: DataFrame, group: Column, sort_hash: Column) -> DataFrame:
    """Return the row ``count`` for each ``group`` and ``block``."""
    return df.groupBy(group.alias("group"), _block(sort_hash).alias("block")).count()


def number_rows(
    df: DataFrame,
    group: Column,
    sort_hash: Column,
    blocks: DataFrame,
    build_columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from each row's contiguous, zero-based position within its group.

    ``blocks`` is the output of ``block_counts`` for ``df`` and may have extra columns.
    ``build_columns`` receives the row's position and the matching ``blocks`` row as a struct.
    ``df`` is shuffled once.
    """
    key_col, block_col, hash_col = (
        unique_column_name(df, stem) for stem in ("key", "block", "draw")
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("block"))
    offsets = blocks.withColumn("offset", running_count - F.col("count")).select(
        F.struct("group", "block").alias(key_col), F.struct("*").alias(block_col)
    )
    block_key = F.struct(group.alias("group"), _block(sort_hash).alias("block"))
    joined = df.withColumns({key_col: block_key, hash_col: sort_hash}).join(
        offsets, key_col
    )
    rank_in_block = F.row_number().over(Window.partitionBy(key_col).orderBy(hash_col))
    position = F.col(block_col)["offset"] + rank_in_block - 1
    return joined.withColumns(build_columns(position, F.col(block_col))).drop(
        key_col, block_col, hash_col
    )


def _block(sort_hash: Column) -> Column:
    return F.shiftright(sort_hash, 64 - _BLOCK_BITS)

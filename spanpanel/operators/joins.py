"""Joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanpanel.sources.checkpoints import checkpoint


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must be unique on the join keys.

    The lookup table is broadcast only if it fits ``spark.sql.autoBroadcastJoinThreshold``. If its
    estimated size exceeds that, it is checkpointed to get the actual size, so ``df`` is never
    shuffled for an aggregate that turns out to be small. A large lookup table uses a shuffle join,
    where adaptive query execution (AQE) splits skewed partitions. AQE could not do that if the
    join read directly from an unmaterialized aggregate.
    """
    if not _fits_broadcast(lookup_df):
        lookup_df = checkpoint(lookup_df)
    return df.join(
        F.broadcast(lookup_df) if _fits_broadcast(lookup_df) else lookup_df,
        list(on),
        how,
    )


def enrich(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left join ``lookup_df``, appending ``suffix`` to its conflicting non-key column names."""
    conflicting_cols = set(lookup_df.columns) & set(df.columns) - set(on)
    return lookup_join(
        df,
        lookup_df.withColumnsRenamed(
            {name: name + suffix for name in conflicting_cols}
        ),
        on,
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``keys_df``."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def exclude_groups(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys_df``. Rows with a null key are kept."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_anti")


def _fits_broadcast(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()

"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Groups are placed in descending order of size. Among the shards with enough free bytes, each group
goes to the one whose residual capacity has the highest dot product with its load (Panigrahy,
Talwar, Uyeda and Wieder, 2011).

The heuristic is sequential, so groups are hash-partitioned into *lanes*, and each lane fills its
own slice of every shard. The few groups that are too large for a slice are placed first, in a
separate lane. Both the number of lanes and their size grow with the square root of the number of
groups, and a task keeps only the capacities as state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanpanel.functions.names import column
from spanpanel.llm.expressions import text_or_empty, word_count
from spanpanel.llm.frames import join_lookup, unique_column_name
from spanpanel.llm.ranking import block_counts, number_rows
from spanpanel.operators.joins import exclude_groups
from spanpanel.sources.checkpoints import checkpoint

DIMENSIONS = ("bytes", "tokens", "rows")
ID_BYTES = 8

# A group is large if fewer than this many groups of its size fill a lane's slice of a shard.
_GROUPS_PER_SLICE = 4
_PARTS_PER_SHARD = 16
# A group still fits if it exceeds the byte capacity by at most this fraction.
_BALANCE_TOLERANCE = 0.003
_UNSPLIT_PART = -1


def with_shard_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns required by ``assign_shards``: ``size``, ``n_tokens`` and ``text_group``.

    Size is the text's UTF-8 byte length plus ``ID_BYTES``, and tokens are counted as words.
    Documents with identical text share a group. Null and empty texts form a single group.
    """
    body = text_or_empty(text)
    return docs.withColumns(
        {
            "size": F.octet_length(body).cast("long") + ID_BYTES,
            "n_tokens": word_count(text),
            "text_group": F.xxhash64(body),
        }
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: str = "text_group",
    size: str = "size",
    tokens: str = "n_tokens",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, in hash order.

    Bytes take priority when bytes, tokens and rows cannot all be balanced. A group stays in one
    shard unless it exceeds the byte capacity on its own, in which case it is split by id. Ties go
    to the lowest shard, and the result is independent of the input partitioning. ``docs`` is
    scanned several times, so materialize any columns that are expensive to compute.

    Null sizes and token counts are treated as 0, and null group keys form one group. Duplicate
    rows, and rows with null ids in the same group, get separate slots in the same shard. Some
    shards stay empty if there are too few rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    load_aggs = [
        F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)
        for name, amount in zip(DIMENSIONS, (column(size), column(tokens), F.lit(1)))
    ]
    group_key = _item_key(group, F.lit(_UNSPLIT_PART))
    row_hash = F.xxhash64(column(doc_id), column(group))
    groups = checkpoint(docs.groupBy(group_key.alias("key")).agg(*load_aggs))
    num_groups, *totals = groups.agg(F.count("*"), *map(F.sum, DIMENSIONS)).first()
    capacity = np.array([max(total or 0, 1) / num_shards for total in totals])

    part_col = unique_column_name(docs, "part")
    oversized = checkpoint(groups.where(F.col("bytes") > capacity[0]))
    salt = F.pmod(row_hash, F.lit(num_shards * _PARTS_PER_SHARD)).cast("int")
    salted = join_lookup(
        docs,
        group_key,
        oversized,
        lambda match: {part_col: F.nvl2(match, salt, F.lit(_UNSPLIT_PART))},
    )
    item_key = _item_key(group, F.col(part_col))
    items = groups
    if not oversized.isEmpty():
        parts = (
            salted.where(F.col(part_col) != _UNSPLIT_PART)
            .groupBy(item_key.alias("key"))
            .agg(*load_aggs)
        )
        items = checkpoint(
            exclude_groups(groups, oversized, ["key"]).unionByName(parts)
        )

    assignments = _pack(items, num_groups, num_shards, capacity)
    sharded = join_lookup(
        salted, item_key, assignments, lambda match: {"shard": match["shard"]}
    ).drop(part_col)
    shard = F.col("shard")
    blocks = checkpoint(block_counts(sharded, shard, row_hash))
    return number_rows(
        sharded, shard, row_hash, blocks, lambda position, _: {"slot": position}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous slot range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _item_key(group: str, part: Column) -> Column:
    return F.struct(column(group).alias("group"), part.alias("part"))


def _pack(
    items: DataFrame, num_groups: int, num_shards: int, capacity: np.ndarray
) -> DataFrame:
    """Return the ``shard`` assigned to each item ``key``.

    The total load in each dimension is ``num_shards`` times the capacity, which bounds the number
    of large items. The lane count is chosen so that this bound is about the size of a regular lane.
    """
    num_lanes = max(
        1, math.isqrt(num_groups // (len(DIMENSIONS) * num_shards * _GROUPS_PER_SLICE))
    )
    load_ratios = [
        F.col(name) / float(limit) for name, limit in zip(DIMENSIONS, capacity)
    ]
    is_large = F.greatest(*load_ratios) > 1 / (num_lanes * _GROUPS_PER_SLICE)
    lane_totals = F.array(
        *(F.sum(name).over(Window.partitionBy("lane")) for name in DIMENSIONS)
    )
    schema = items.select("key", *DIMENSIONS, F.lit(0).alias("shard")).schema

    def assign_items(
        condition: Column, lane: Column, residual: np.ndarray
    ) -> DataFrame:
        available = np.maximum(residual, capacity * 1e-9)
        pack_partition = partial(
            _pack_lanes, available / available.sum(axis=0), capacity
        )
        return checkpoint(
            items.where(condition)
            .withColumn("lane", lane)
            .withColumn("lane_totals", lane_totals)
            .sortWithinPartitions("lane", sum(load_ratios).desc(), "key")
            .mapInArrow(pack_partition, schema)
        )

    residual = np.tile(capacity, (num_shards, 1))
    large_items = assign_items(is_large, F.lit(0), residual)
    for shard, *used in (
        large_items.groupBy("shard").agg(*map(F.sum, DIMENSIONS)).collect()
    ):
        residual[shard] -= used
    small_items = assign_items(
        ~is_large, F.pmod(F.xxhash64("key"), F.lit(num_lanes)), residual
    )
    return large_items.union(small_items).select("key", "shard")


def _pack_lanes(
    portions: np.ndarray, capacity: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a stream of items to shards, one lane at a time.

    ``portions`` is the fraction of a lane's load allocated to each shard. An item's load is
    normalized by the lane's remaining load, so a dimension gains weight as fewer opportunities
    remain to balance it. An item that fits in no shard goes to the one with the most free bytes.
    """
    current_lane = residual = slack = remaining_load = None
    for batch in batches:
        loads = np.column_stack([batch[name].to_numpy() for name in DIMENSIONS]).astype(
            float
        )
        shard_ids = np.empty(len(loads), dtype=np.int32)
        for i, (lane, load) in enumerate(zip(batch["lane"].to_pylist(), loads)):
            if lane != current_lane:
                current_lane = lane
                remaining_load = np.array(batch["lane_totals"][i].as_py(), float)
                residual = portions * remaining_load
                slack = _BALANCE_TOLERANCE * residual[:, 0]
            fits = residual[:, 0] + slack >= load[0]
            scores = residual @ (load / (np.maximum(remaining_load, 1) * capacity))
            priorities = (
                np.where(fits, scores, -np.inf) if fits.any() else residual[:, 0]
            )
            shard_ids[i] = shard = priorities.argmax()
            residual[shard] -= load
            remaining_load -= load
        yield batch.select(["key", *DIMENSIONS]).append_column(
            "shard", pa.array(shard_ids)
        )

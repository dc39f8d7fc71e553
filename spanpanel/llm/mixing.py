"""Mix sources by target weight, matching each token budget as closely as whole documents allow.

Each source first contributes as many full passes as fit in its target. Filling the remainder is a
subset-sum problem, solved on a histogram of exact document lengths so that the problem size does
not scale with the document count. A seeded hash then selects the documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import column
from spanpanel.llm.frames import unique_column_name
from spanpanel.llm.knapsack import fill_token_budget
from spanpanel.llm.ranking import block_counts, number_rows
from spanpanel.operators.joins import lookup_join
from spanpanel.sources.checkpoints import checkpoint

_EXTRA_COUNTS_SCHEMA = "number long, length long, extra long"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    source: str = "source",
    size: str = "size",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each document's number of ``repeats`` in the mix, its ``source_size`` and ``target``.

    ``size`` is the token count column. ``weights`` has ``source`` and ``weight`` columns. The
    budget, ``budget_share`` times the total token count, is allocated to sources by weight. Each
    source is capped at ``max_repeats`` times its own size, and the excess is reallocated to the
    others by weight. Repeat counts within a source differ by at most one. ``docs`` is read twice.

    Null is treated as a regular source. Sources without a positive weight get no budget, and
    multiple weights for a source are summed. Documents with null or zero size are never sampled.
    The seed and ``identity`` columns break ties between documents of equal length, so results are
    deterministic regardless of partitioning. Duplicate rows count as separate documents, so some
    copies may be sampled and others not.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be at least 1."
        )
    length = F.greatest(column(size).cast("long"), F.lit(0))
    group_key = F.struct(_null_safe_source_key(column(source)), length.alias("length"))
    sample_hash = F.xxhash64(F.lit(seed), *map(column, identity))
    blocks = checkpoint(block_counts(docs, group_key, sample_hash)).select(
        "*", "group.*"
    )
    histogram = blocks.groupBy("origin", "length").agg(F.sum("count").alias("count"))
    targets = _source_targets(histogram, weights, budget_share, max_repeats)
    extra_counts = (
        lookup_join(histogram, targets, ["origin"])
        .where("length > 0")
        .select("number", "length", "count", "rest")
        .groupBy("number")
        .applyInArrow(
            lambda lengths: _extra_counts(lengths, seed), _EXTRA_COUNTS_SCHEMA
        )
    )
    plan = lookup_join(
        lookup_join(blocks, targets, ["origin"]), extra_counts, ["number", "length"]
    )

    def build_output_columns(position: Column, block: Column) -> dict[str, Column]:
        repeats = block["passes"] + (position < block["extra"]).cast("int")
        return {
            "source_size": block["source_size"],
            "target": block["target"],
            "repeats": F.coalesce(repeats, F.lit(0)),
        }

    return number_rows(
        docs,
        group_key,
        sample_hash,
        plan.drop("origin", "number", "length", "rest"),
        build_output_columns,
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Expand the mix by emitting each row ``repeats`` times."""
    tmp_col = unique_column_name(mixed, "copy")
    return mixed.withColumn(
        tmp_col, F.explode(F.array_repeat(F.lit(0), "repeats"))
    ).drop(tmp_col)


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("name")).alias("origin")


def _source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return each source's ID (``number``) and ``target``, split into ``passes`` and ``rest``."""
    size = F.col("source_size")
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(F.col("length") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_null_safe_source_key(F.col("source"))).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumns(
            {"ceiling": size * max_repeats, "number": F.monotonically_increasing_id()}
        )
    )
    target = F.least(
        F.col("weight") * _tokens_per_weight(sources, budget_share), "ceiling"
    )
    target_tokens = F.round(target).cast("long")
    divisor = F.greatest(size, F.lit(1))
    return sources.select(
        "origin",
        "number",
        "source_size",
        target.alias("target"),
        F.call_function("div", target_tokens, divisor).cast("int").alias("passes"),
        (target_tokens % divisor).alias("rest"),
    )


def _tokens_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Compute tokens per unit of weight, reallocating until no more sources reach their cap."""
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * rate >= F.col("ceiling")
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return rate
        rate = max(
            rate, (total_tokens * budget_share - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _extra_counts(histogram: pa.Table, seed: int) -> pa.Table:
    """Return how many documents of each length to sample to fill a source's remaining budget.

    A source with n tokens has fewer than sqrt(2n) distinct lengths.
    """
    histogram = histogram.sort_by([("length", "descending")])
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    budget = histogram["rest"][0].as_py()
    rng = np.random.default_rng(abs(seed))
    extra_counts = pa.array(fill_token_budget(lengths, counts, budget, rng))
    return histogram.select(["number", "length"]).append_column("extra", extra_counts)

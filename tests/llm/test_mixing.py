"""Test source mixing against hand-computed targets, and the knapsack solver against brute force."""

from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from spanpanel.llm.knapsack import closest_subset_sum, fill_token_budget
from spanpanel.llm.mixing import mix_sources, repeat_rows
from spanpanel.llm.queries import source_mix
from tests.llm.corpus import collect_checked_rows, split_words, add_clashing_columns
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import load

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_closest_subset_sum_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lengths = rng.choice(np.arange(1, 30), 4, replace=False) * rng.integers(1, 4)
        counts, target = rng.integers(0, 5, 4), int(rng.integers(0, 250))
        sums = {
            lengths @ choice
            for choice in product(*(range(count + 1) for count in counts))
        }
        selected_counts = closest_subset_sum(lengths, counts, target, rng)
        assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
        assert selected_counts @ lengths == min(
            sums, key=lambda total: (abs(total - target), total)
        )


def test_fills_trillion_scale_budget_exactly_and_evenly():
    lengths = np.arange(20_000, 0, -1)
    counts = np.full(20_000, 50_000)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fill_token_budget(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert selected_counts @ lengths == budget
    assert selected_counts[:10_000].sum() / selected_counts.sum() == pytest.approx(
        0.5, abs=1e-3
    )


def test_matches_hand_computed_targets_with_edge_cases(spark):
    """Source "a" is capped at 20 of 90 tokens. The other 70 are split 5:2 between "b" and null."""
    docs = [(1, "a", 4), (2, "a", 6), (3, "a", 0), (4, "a", None)]
    docs += [(5, "b", 13), (6, "b", 11), (7, "b", 9), (8, "b", 1)]
    docs += [(None, None, 4), (None, None, 4), (None, None, 4), (9, "unweighted", 4)]
    weights_df = spark.createDataFrame(
        [("a", 9.0), ("b", 5.0), (None, 2.0), ("absent", 7.0)], WEIGHTS
    )
    docs_df = add_clashing_columns(
        spark.createDataFrame(docs, SIZES), "target", "repeats", "weight"
    )
    mixed_df = mix_sources(docs_df, weights_df, budget_share=1.5, max_repeats=2)
    mixed_pdf = (
        pd.DataFrame(collect_checked_rows(mixed_df))
        .fillna({"source": "null"})
        .eval("taken = size * repeats")
    )
    totals = mixed_pdf.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    # After one full pass, "b" is 16 tokens short. The closest subset sum is 13 + 1.
    assert totals.values.tolist() == [
        [10, 20, 20],
        [34, 50, 48],
        [12, 20, 20],
        [4, 0, 0],
    ]
    ids = [
        doc_id for (doc_id,) in collect_sorted_tuples(repeat_rows(mixed_df), "doc_id")
    ]
    assert ids == [None] * 5 + [1, 1, 2, 2, 5, 5, 6, 7, 8, 8]


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    rng = Random(3)
    docs = [(doc_id, "a", rng.choice([7, 7, 10**6])) for doc_id in range(900)]
    docs_df = spark.createDataFrame(docs, SIZES)
    weights_df = spark.createDataFrame([("a", 1.0)], WEIGHTS)

    def sample_ids(df, seed):
        return collect_sorted_tuples(
            repeat_rows(mix_sources(df, weights_df, 0.5, seed=seed)), "doc_id"
        )

    assert (
        sample_ids(docs_df, 1)
        == sample_ids(docs_df.repartition(3), 1)
        != sample_ids(docs_df, 2)
    )


def test_handles_empty_input(spark):
    weights_df = spark.createDataFrame([], WEIGHTS)
    assert mix_sources(spark.createDataFrame([], SIZES), weights_df).count() == 0


def test_meets_source_targets_on_sample_corpus(spark, sample):
    docs_pdf = load(sample, "documents").to_pandas().set_index("doc_id")
    docs_pdf["size"] = docs_pdf["text"].map(lambda text: len(split_words(text)))
    sizes = docs_pdf.groupby("source")["size"].sum()
    weights = pd.Series([(5, 2, 1)[n % 3] for n in range(len(sizes))], sizes.index)
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := (targets - 2 * sizes).clip(lower=0)).any():
        targets -= excess
        uncapped_weights = weights * (targets < 2 * sizes)
        targets += excess.sum() * uncapped_weights / uncapped_weights.sum()

    mixed_pdf = (
        pd.DataFrame(collect_checked_rows(source_mix(spark, sample)))
        .set_index("doc_id")
        .sort_index()
    )
    assert (
        mixed_pdf["size"].equals(docs_pdf["size"])
        and (mixed_pdf["taken"] <= 2 * mixed_pdf["size"]).all()
    )
    totals = mixed_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert list(totals["target"]) == pytest.approx(list(targets))
    assert list(totals["taken"]) == pytest.approx(list(targets), abs=0.5001)

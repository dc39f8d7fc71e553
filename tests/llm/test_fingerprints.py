"""Test MinHash fingerprints against reference hash binning and exact Jaccard similarity."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanpanel.llm.expressions import evaluate_once
from spanpanel.llm.fingerprints import MinHasher, as_hex, with_fingerprints
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_tuples


def jaccard(left, right):
    left_set, right_set = (
        {tuple(doc[i : i + 5]) for i in range(len(doc) - 4)} for doc in (left, right)
    )
    return len(left_set & right_set) / len(left_set | right_set)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(
    "length", [12, 600], ids=["mostly empty bins", "mostly filled bins"]
)
def test_similarity_estimate_is_accurate_and_unbiased(spark, bits, length):
    rng = Random(length)
    hasher = MinHasher(bits=bits)
    pairs = []
    for _ in range(150):
        left = words(rng, length)
        prefix_length = rng.randint(2 * length // 3, length)
        right = left[:prefix_length] + words(rng, length - prefix_length)
        pairs.append((jaccard(left, right), " ".join(left), " ".join(right)))
    pairs_df = spark.createDataFrame(pairs, "truth double, one string, other string")
    estimate = hasher.likeness(hasher.fingerprint("one"), hasher.fingerprint("other"))
    errors = np.array(collect_sorted_tuples(pairs_df.select(estimate - F.col("truth"))))
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06


def test_bins_keep_minimum_hash_and_densify_consistently(spark):
    rng, hasher = Random(1), MinHasher(bins=64)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    hashes_df = spark.createDataFrame(
        [(hashes[:count],) for count in (1, 3, 40)], "hashes array<long>"
    )
    minima = hasher._bin_minima(F.col("hashes"))
    rows = hashes_df.select(
        "hashes", minima, evaluate_once(minima, hasher._densify)
    ).collect()
    for row_hashes, sparse, dense in rows:
        by_bin = (
            [value for value in row_hashes if value >> 58 == bin_id]
            for bin_id in range(-32, 32)
        )
        assert sparse == [min(values, default=None) for values in by_bin]
        assert set(dense) == set(sparse) - {None}
        assert all(value in (None, filled) for value, filled in zip(sparse, dense))
    # If a densified bin of the superset holds a subset hash, the subset's bin must hold it too.
    subset_bins = rows[1][2]
    superset_bins = rows[2][2]
    assert all(
        left == right
        for left, right in zip(subset_bins, superset_bins)
        if right in subset_bins
    )


def test_similarity_corrects_for_random_collisions(spark):
    hasher = MinHasher(bins=32, bits=2)
    zeros = F.array(F.lit(0).cast("long"))
    fingerprints = [0, int("01" * 6 + "10" * 6, 2), int("11" * 24, 2), -1]
    similarities = [
        hasher.likeness(zeros, F.array(F.lit(fp).cast("long"))) for fp in fingerprints
    ]
    assert tuple(spark.range(1).select(*similarities).first()) == (1, 0.5, 0, 0)


def test_handles_edge_cases(spark, only_jvm):
    long_text = random_sentence(Random(2), 100_000)
    texts = [
        None,
        "",
        " \n",
        "One  two",
        "one\ttwo",
        "two one",
        long_text,
        long_text,
        long_text[:400_000],
    ]
    docs_df = add_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    only_jvm.append(
        result_df := with_fingerprints(docs_df).withColumn("hex", as_hex("fingerprint"))
    )
    fingerprints = [row["hex"] for row in collect_checked_rows(result_df)]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
    ]
    assert {len(fp) for fp in fingerprints} == {256}
    assert (
        sum(left == right for left, right in zip(fingerprints[3], fingerprints[5])) < 32
    )
    assert with_fingerprints(docs_df.limit(0)).count() == 0

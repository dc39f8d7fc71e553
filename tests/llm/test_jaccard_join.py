"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from spanpanel.llm import jaccard_join
from spanpanel.llm.jaccard_join import JaccardJoin
from spanpanel.llm.prefix_signatures import SignatureScheme
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_tuples


def shingle_sets(texts, width=5):
    return [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in (text.encode().lower().split() for text in texts)
    ]


def brute_force(texts, threshold_pct, width):
    sets = shingle_sets(texts, width)
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 100 * len(sets[i] & sets[j]) >= threshold_pct * len(sets[i] | sets[j]) > 0:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(sets, labels))
    ]


def make_near_duplicate_texts(seed):
    """Generate texts with chained edits and shared passages, so many pairs are near the threshold."""
    rng = Random(seed)
    passages = [words(rng, 12) for _ in range(3)]
    texts = [words(rng, length) for length in (1, 3, 5, 7, 9, 20, 35, 68, 70, 130)]
    for _ in range(350):
        text = list(rng.choice(texts[: rng.choice([10, len(texts)])]))
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text[pos : pos + rng.randint(0, 2)] = rng.choice([[], words(rng, 1), *passages])
        texts.append(text)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(class_limits=(3, 20), chunk_bytes=8000, block_shingles=2500),
        JaccardJoin(threshold=0.5, shingle_words=2, class_limits=(1,)),
    ],
    ids=["defaults", "small blocks and triples", "pairs at a low threshold"],
)
def test_connected_components_match_brute_force(spark, join):
    texts = make_near_duplicate_texts(seed=join.block_shingles)
    components_df = join.components(documents(spark, enumerate(texts)))
    expected = brute_force(texts, round(100 * join.threshold), join.shingle_words)
    assert 1 < len({label for *_, label in expected}) < len(set(texts))
    assert (
        collect_sorted_tuples(components_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_links_lists_each_similar_pair_of_distinct_texts_once(spark):
    texts = make_near_duplicate_texts(seed=1)
    sets = {
        texts.index(text): shingles
        for text, shingles in zip(texts, shingle_sets(texts))
        if shingles
    }
    expected = [
        (i, j, similarity)
        for i, j in combinations(sets, 2)
        if (similarity := len(sets[i] & sets[j]) / len(sets[i] | sets[j])) >= 0.75
    ]
    join = JaccardJoin(class_limits=(3, 20), block_shingles=4000)
    assert (
        collect_sorted_tuples(join.links(documents(spark, enumerate(texts))))
        == expected
    )


@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 20), (1, 10, 25)])
def test_similar_sets_share_a_signature_within_both_size_bounds(class_limits):
    rng = Random(1)
    scheme = SignatureScheme(Fraction(3, 4), class_limits)
    for size in (1, 2, 4, 5, 9, 17, 36, 70):
        pool = [rng.getrandbits(64) for _ in range(size + size // 4)]
        sizes = (rng.randint(size * 3 // 4, size) or 1 for _ in range(40))
        sets = [set(rng.sample(pool, set_size)) for set_size in sizes]
        counts, signatures = Counter(token for tokens in sets for token in tokens), []
        for tokens in sets:
            shared = [token for token in tokens if counts[token] > 1]
            frequencies = np.array([counts[token] for token in shared])
            signatures.append(
                scheme.signatures(len(tokens), np.array(shared, np.uint64), frequencies)
            )
        for (left, left_sigs), (right, right_sigs) in combinations(
            zip(sets, signatures), 2
        ):
            if 4 * len(left & right) >= 3 * len(left | right):
                common = left_sigs.keys() & right_sigs.keys()
                assert any(
                    left_sigs[key] >= len(right) and right_sigs[key] >= len(left)
                    for key in common
                )


def test_large_near_duplicate_cluster_has_bounded_candidate_rows(spark, monkeypatch):
    rng = Random(2)
    base_words = words(Random(3), 150)
    texts = []
    for _ in range(1500):
        pos = rng.randrange(150)
        texts.append(
            " ".join([*base_words[:pos], *words(rng, 1), *base_words[pos + 1 :]])
        )
    tile_sizes = []
    original_verify = JaccardJoin._verify

    def spy_verify(join, candidates_df, sets):
        tile_sizes.extend(
            collect_sorted_tuples(
                candidates_df.groupBy("pivot", "row", "column").count(), "count"
            )
        )
        return original_verify(join, candidates_df, sets)

    monkeypatch.setattr(jaccard_join.JaccardJoin, "_verify", spy_verify)
    components_df = JaccardJoin(block_shingles=20_000).components(
        documents(spark, enumerate(texts))
    )
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 1500)
    ]
    assert max(tile_sizes) < (100,) and sum(count for (count,) in tile_sizes) < 5 * 1500


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_text = random_sentence(Random(4), 60_000)
    cases = [
        (None, "a b c d e f g", 3, 1, False),
        (1, "A B C D E F G H", 4, 1, True),
        (2, "k l m n o p", 2, 2, True),
        (3, "k l m n o p q", 3, 3, True),
        (3, "x  Y", 1, 3, True),
        (3, "x  Y", 1, 3, False),
        (4, "x\ny", 1, 3, False),
        (5, "É", 1, 5, True),
        (6, "é", 1, 6, True),
        (None, "alone", 1, None, True),
        (7, None, 0, 7, True),
        (8, None, 0, 8, True),
        (9, " ", 0, 9, True),
        (10, long_text, 59_996, 10, True),
        (11, f"{long_text} and more", 59_998, 10, False),
    ]
    docs_df = add_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "component_id", "size"
    )
    columns = ("doc_id", "text", "n_shingles", "component_id")
    actual = [
        tuple(map(row.get, columns))
        for row in collect_checked_rows(JaccardJoin().components(docs_df))
    ]
    assert Counter(actual) == Counter(case[:4] for case in cases)
    deduplicated = [
        (row["doc_id"], row["text"])
        for row in collect_checked_rows(JaccardJoin().deduplicate(docs_df))
    ]
    assert Counter(deduplicated) == Counter(case[:2] for case in cases if case[4])


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0

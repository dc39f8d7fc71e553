"""Bounded knapsack solver that selects item counts per length to fill a token budget."""

from __future__ import annotations

import numpy as np

# Number of budget tokens reserved for dynamic programming. Very long items increase the reserve.
EXACT_TOKENS = 1 << 16


def fill_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts[i]`` items of each length to select to fill ``budget``.

    ``lengths`` must be positive and in descending order. The bulk of the budget is allocated
    proportionally to preserve the length distribution. The remainder is solved exactly as a bounded
    knapsack over the unselected items.
    """
    bulk_budget = max(0, budget - max(EXACT_TOKENS, 4 * int(lengths.max())))
    selected = _allocate_proportionally(lengths.tolist(), counts.tolist(), bulk_budget)
    return selected + closest_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item counts whose total length is closest to ``target``, preferring lower on ties.

    Each count is split into bundles of 1, 2, 4 and so on (binary splitting), which can sum to any
    smaller count. Bundles are shuffled to avoid bias towards any length. The DP table records the
    first bundle to reach each total, which is enough to backtrack to the solution.
    """
    max_total = target + min(target, int(lengths.max()))
    bundles = _binary_split_counts(np.minimum(counts, max_total // lengths).tolist())
    rng.shuffle(bundles)
    reachable = np.zeros(max_total + 1, dtype=bool)
    reachable[0] = True
    backpointers = np.zeros(max_total + 1, dtype=np.int32)
    length_gcd = int(np.gcd.reduce(lengths))
    best_possible = min(
        max_total, (target + (length_gcd - 1) // 2) // length_gcd * length_gcd
    )
    for bundle_index, (length_index, count) in enumerate(bundles):
        if reachable[best_possible]:
            break
        weight = count * int(lengths[length_index])
        new_totals = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - target))]
    selected = np.zeros_like(counts)
    while total:
        length_index, count = bundles[backpointers[total]]
        selected[length_index] += count
        total -= count * lengths[length_index]
    return selected


def _allocate_proportionally(
    lengths: list[int], counts: list[int], budget: int
) -> np.ndarray:
    """Round each length's budget share down and carry the remainder to the next shorter length."""
    total_tokens = sum(length * count for length, count in zip(lengths, counts))
    selected, cumulative, allocated = [], 0, 0
    for length, count in zip(lengths, counts):
        cumulative += length * count
        selected.append(
            min(count, (budget * cumulative // total_tokens - allocated) // length)
        )
        allocated += selected[-1] * length
    return np.array(selected, dtype=np.int64)


def _binary_split_counts(counts: list[int]) -> list[tuple[int, int]]:
    bundles = []
    for index, remaining in enumerate(counts):
        size = 1
        while remaining > 0:
            bundles.append((index, min(size, remaining)))
            remaining, size = remaining - size, 2 * size
    return bundles

"""Prefix-filter signatures from token combinations. Any two similar sets share at least one.

A set's shingles are sorted rarest first and grouped into frequency classes. Class k is indexed by
combinations of k shingles: single shingles for the rarest class, pairs for the next, and so on
(Wang et al., "Local Similarity Search for Unstructured Text", 2016). To limit the number of
combinations, each class is hash-partitioned into cells and combined only within a cell.

Two sets with no common signature so far share fewer than k shingles in each cell of class k. Each
shingle after the first k - 1 in a cell therefore implies one that is missing from the other set.
The prefix is extended until the missing count exceeds what the threshold allows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

_SIGNATURE_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class SignatureScheme:
    """A Jaccard ``threshold`` and the maximum frequency of each class except the last."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def may_link(self, size: int, n_shared: int) -> bool:
        """Return whether a set with ``n_shared`` shingles in other sets can meet the threshold."""
        return (
            size > 0
            and n_shared * self.threshold.denominator >= size * self.threshold.numerator
        )

    def signatures(
        self, size: int, shingles: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each signature to its maximum match size, given the shingles shared with other sets.

        The maximum match size is the size of the largest set that can be similar to this one when
        that signature is the first they share.
        """
        order = np.lexsort((shingles, frequencies))
        classes = 1 + np.searchsorted(self.class_limits, frequencies[order])
        sorted_shingles = list(zip(shingles[order].tolist(), classes.tolist()))
        min_overlap = math.ceil(self.threshold * size)
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_sizes: dict[int, int] = {}
        for cell_count in self._cell_counts(min_overlap, size):
            cells = defaultdict(list)
            n_missing = size - len(shingles)
            for shingle, arity in sorted_shingles:
                if size - n_missing < min_overlap:
                    break
                if arity == 1 or not cell_count:
                    partial_combinations = [()]
                else:
                    cell = cells[arity, shingle % cell_count]
                    partial_combinations = list(combinations(cell, arity - 1))
                    cell.append(shingle)
                max_size = (size - n_missing) * (
                    numerator + denominator
                ) // numerator - size
                for combination in partial_combinations:
                    signature = sum(combination, shingle) & _SIGNATURE_MASK
                    max_match_sizes[signature] = max(
                        max_size, max_match_sizes.get(signature, 0)
                    )
                n_missing += bool(partial_combinations)
        return max_match_sizes

    def _cell_counts(self, min_match_size: int, size: int) -> set[int]:
        """Return the per-class cell counts to index this set with; 0 means single shingles only.

        A pair of sets derives its cell count from the smaller size, rounded down to a power of two.
        It uses the most cells for which the minimum overlap still guarantees a shared combination.
        """
        slack_per_cell = max(1, sum(range(len(self.class_limits) + 1)))
        exponents = range(min_match_size.bit_length() - 1, size.bit_length())
        return {
            (math.ceil(self.threshold * 2**power) - 1) // slack_per_cell
            for power in exponents
        }

"""Verify Jaccard candidate pairs within a tile of bounded size.

Rows flagged ``probe`` are compared with rows flagged ``answer`` by exact set intersection. A pair
is skipped if either set's size exceeds the other's ``reach`` (the largest size it can match), or if
both have the same ``label``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanpanel.llm.batches import run_starts

MERGE_SCHEMA = "label long, into long"
LINK_SCHEMA = "one long, other long, similarity double"


def merge_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the labels of similar sets and map each changed label to its component's minimum.

    Labels are merged as soon as a match is found, so a near-duplicate cluster needs one comparison
    per member and the output has at most one row per input row.
    """
    original_labels = tile["label"].to_numpy()
    labels = original_labels.copy()
    for row, matches, _ in _similar_rows(tile, labels, threshold):
        in_component = np.isin(labels, labels[[row, *matches]])
        labels[in_component] = labels[in_component].min()
    changed = labels != original_labels
    return pa.table({"label": original_labels[changed], "into": labels[changed]})


def find_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the labels and similarity of each similar pair in a tile, smaller label first."""
    labels = tile["label"].to_numpy()
    batches = [(labels[:0], labels[:0], np.zeros(0))]
    for row, matches, similarities in _similar_rows(tile, labels, threshold):
        pair_labels = labels[row], labels[matches]
        batches.append(
            (np.minimum(*pair_labels), np.maximum(*pair_labels), similarities)
        )
    return pa.table(
        list(map(np.concatenate, zip(*batches))), ["one", "other", "similarity"]
    )


def _similar_rows(
    tile: pa.Table, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (probe row, matching rows, similarities), reporting each pair once."""
    sizes = tile["size"].to_numpy()
    max_match_sizes = tile["reach"].to_numpy()
    is_candidate = tile["answer"].to_numpy().copy()
    bitsets = None
    for row in np.flatnonzero(tile["probe"].to_numpy()):
        is_candidate[row] = False
        in_size_range = (sizes <= max_match_sizes[row]) & (
            max_match_sizes >= sizes[row]
        )
        candidates = np.flatnonzero(
            is_candidate & in_size_range & (labels != labels[row])
        )
        if not len(candidates):
            continue
        bitsets = _to_bitsets(tile["shared"]) if bitsets is None else bitsets
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        union_sizes = sizes[candidates] + sizes[row] - overlaps
        is_similar = (
            threshold.denominator * overlaps >= threshold.numerator * union_sizes
        )
        if is_similar.any():
            yield row, candidates[is_similar], (overlaps / union_sizes)[is_similar]


def _to_bitsets(sets: pa.ChunkedArray) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in more than one set."""
    shingles = pc.list_flatten(sets).to_numpy()
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    rows = rows[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bit_indices = np.repeat(np.arange(len(doc_freqs), dtype=np.uint64), doc_freqs)
    bitsets = np.zeros((len(sets), len(doc_freqs) // 64 + 1), dtype=np.uint64)
    flat_indices = rows * bitsets.shape[1] + (bit_indices // 64).astype(np.int64)
    np.add.at(bitsets.reshape(-1), flat_indices, np.uint64(1) << bit_indices % 64)
    return bitsets

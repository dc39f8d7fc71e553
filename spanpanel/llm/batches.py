"""Vectorized NumPy word hashing for Arrow batches that avoids a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanpanel.llm.expressions import SPACES

# Intermediate arrays are about 20x the size of the input text, so process batches in slices.
SLICE_BYTES = 1 << 19

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """Flattened per-word arrays for a batch of texts, with each text's word count in ``counts``."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most 8."""
        return mix64(mix64(self.heads & _BYTE_MASKS[size]))


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts in order, in slices of about ``SLICE_BYTES``, treating nulls as empty."""
    for texts in batches:
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *boundaries, len(texts)]):
            yield texts[start:stop].fill_null("")


def split_words(texts: pa.Array, separators: bytes = SPACES.encode()) -> Words:
    """Split texts on spaces and the given ASCII ``separators``, and hash each word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    heads = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    long_word_idx = np.flatnonzero(lengths > 8)
    run_idx, chunk_idx = expand_run_lengths((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[run_idx]
    offsets = 8 * (chunk_idx + 1)
    chunk_sizes = np.minimum(lengths[word_idx] - offsets, 8)
    chunks = uint64_view[starts[word_idx] + offsets] & _BYTE_MASKS[chunk_sizes]
    np.add.at(hashes, word_idx, mix64(chunks + mix64(offsets.astype(np.uint64))))
    return Words(hashes, heads, lengths, np.diff(np.searchsorted(starts, text_starts)))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))

"""Compute shingle document frequencies by exchanging messages of packed arrays.

Texts are hashed into chunks, and shingles into the same number of buckets. Each chunk sends
pre-aggregated counts to the buckets, so even a very common shingle costs only one entry per chunk.
Each bucket sums the counts and replies with only the few totals greater than one.

Messages identify a shingle by a key made of its bucket and the low 32 bits of its hash (the
``names`` column). Shingles with colliding keys share a count. This affects only their ordering,
which stays consistent across all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanpanel.llm.batches import (
    run_starts,
    split_words,
    value_counts,
    text_slices,
    window_hashes,
)

MESSAGE_SCHEMA = "chunk long, bucket long, names binary, counts binary"

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
    for batch in text_slices(texts.chunks):
        words = split_words(pc.ascii_lower(batch))
        # Zero padding stops windows from spanning two texts and fills out a short text's window.
        pad_offsets = np.arange(len(batch)) * (width - 1)
        padded = np.zeros(len(words.hashes) + len(batch) * (width - 1), dtype=np.uint64)
        padded[np.arange(len(words.hashes)) + np.repeat(pad_offsets, words.counts)] = (
            words.hashes
        )
        windows = window_hashes(padded, width)
        starts = np.cumsum(words.counts) - words.counts + pad_offsets
        for start, count in zip(starts.tolist(), words.counts.tolist()):
            shingles = np.sort(
                windows[start : start + max(count - width + 1, min(count, 1))]
            )
            yield shingles[run_starts(shingles)]


def count_chunk(chunk: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Return a chunk's partial shingle counts, as one message per destination bucket."""
    keys, counts = value_counts(
        np.concatenate(
            [
                _names(shingles, num_buckets)
                for shingles in shingle_sets(chunk["text"], width)
            ]
        )
    )
    starts = run_starts(keys >> _HALF_BITS)
    bucket_ids = keys[starts] >> _HALF_BITS
    chunk_ids = np.full(len(starts), chunk["chunk"][0].as_py())
    return _pack_messages(chunk_ids, bucket_ids, starts, keys, counts)


def total_bucket(messages: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return per-chunk replies with the totals above one."""
    message_indices, keys, counts = _unpack_messages(messages)
    by_key = np.sort(keys << _HALF_BITS | np.arange(len(keys), dtype=np.uint64))
    order = (by_key & _LOW_HALF_MASK).astype(np.int64)
    starts = run_starts(by_key >> _HALF_BITS)
    totals = np.empty_like(counts)
    sums = np.minimum(np.add.reduceat(counts[order], starts), _LOW_HALF_MASK)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    shared = np.flatnonzero(totals > 1)
    starts = run_starts(message_indices[shared])
    reply_headers = messages.select(["chunk", "bucket"]).take(
        message_indices[shared][starts]
    )
    return _pack_messages(*reply_headers.columns, starts, keys[shared], totals[shared])


class ShingleFrequencies:
    """Document frequency lookup built from the replies to one chunk."""

    def __init__(self, replies: pa.Table, num_buckets: int) -> None:
        replies = replies.sort_by("bucket")
        message_indices, keys, counts = _unpack_messages(replies)
        keys |= (
            replies["bucket"].to_numpy().astype(np.uint64)[message_indices]
            << _HALF_BITS
        )
        self._names = np.append(keys, np.iinfo(np.uint64).max)
        self._counts = np.append(counts.astype(np.int64), 1)
        self._buckets = num_buckets

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the number of texts that contain each shingle."""
        keys = _names(shingles, self._buckets)
        indices = np.searchsorted(self._names, keys)
        return np.where(self._names[indices] == keys, self._counts[indices], 1)


def _names(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return (shingles >> _HALF_BITS) * np.uint64(
        num_buckets
    ) & ~_LOW_HALF_MASK | shingles & _LOW_HALF_MASK


def _pack_messages(
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    starts: np.ndarray,
    *payloads: np.ndarray,
) -> pa.Table:
    headers = [
        pa.array(np.asarray(ids, dtype=np.int64)) for ids in (chunk_ids, bucket_ids)
    ]
    packed = [
        pa.array([part.astype("<u4").tobytes() for part in parts], pa.binary())
        for parts in (np.split(values, starts)[1:] for values in payloads)
    ]
    return pa.table([*headers, *packed], ["chunk", "bucket", "names", "counts"])


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the message index, 32-bit shingle key and count of every entry."""
    keys, counts = (
        np.frombuffer(b"".join(messages[name].to_pylist()), "<u4").astype(np.uint64)
        for name in ("names", "counts")
    )
    lengths = pc.binary_length(messages["names"]).to_numpy() // 4
    return np.repeat(np.arange(len(messages)), lengths), keys, counts

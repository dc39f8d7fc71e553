"""Byte-level BPE encoding and decoding as column expressions. Neither needs a shuffle."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.llm.batches import text_slices
from spanpanel.llm.bpe_prefixes import PrefixTable, Vocabulary

# Matches pre-tokens, each encoded separately: contractions, words, numbers, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# A SPLIT_PATTERN match never crosses the end of a word or depends on the text beyond it.
_NEXT_WORD_END = regex.compile(r"\S\s")
_LAST_WORD_END = regex.compile(r"\S\s", regex.REVERSE)

_MAX_CACHE_BYTES = 64 << 20
_MAX_CACHED_TRANSITIONS = 600_000
_CACHE_ENTRY_BYTES = 140


def read_ranks(path: str | Path | None = None) -> list[bytes]:
    """Read tokens in rank order from ``path`` (default: ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``)."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError("Ranks must count up from 0 without gaps.")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


class BytePairCodec:
    """Converts between text and token ids using a list of tokens in rank order.

    Special tokens are treated as ordinary text. Null or empty text encodes to an empty array, and
    a null or empty array decodes to empty bytes. Rows are encoded independently, so identical texts
    get identical ids. Only the vocabulary is broadcast, and its size does not depend on the data.
    """

    def __init__(
        self, spark: SparkSession, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.tokens = spark.sparkContext.broadcast(list(tokens))
        self.pattern = pattern

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as an array of integer token ids."""
        tokens, pattern = self.tokens, self.pattern

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                TextEncoder(Vocabulary(tokens.value), pattern).encode,
                text_slices(batches),
            )

        return encode_texts(column(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(TextDecoder(tokens.value).decode, batches)

        return decode_ids(column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode the text and return a struct of ``token_ids``, ``n_tokens`` and ``round_trips``
        (whether the ids decode to exactly the original bytes).

        This uses one Python worker per task, whereas selecting the results of both ``encode`` and
        ``decode`` would use two.
        """
        tokens, pattern = self.tokens, self.pattern

        @F.arrow_udf("token_ids array<int>, n_tokens long, round_trips boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = TextEncoder(Vocabulary(tokens.value), pattern)
            decoder = TextDecoder(tokens.value)
            for texts in text_slices(batches):
                ids = encoder.encode(texts)
                fields = {
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trips": pc.equal(
                        decoder.decode(ids), texts.cast(pa.binary())
                    ),
                }
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

        return encode_and_decode(column(text))

    def append(self, ids: ColumnOrName, suffix: ColumnOrName) -> Column:
        """Append ``suffix`` to an encoded text, giving the same ids as a full re-encode."""
        end = F.lit(None).cast("long")
        return self.replace(ids, end, end, suffix)

    def replace(
        self,
        ids: ColumnOrName,
        start: ColumnOrName,
        stop: ColumnOrName,
        replacement: ColumnOrName,
    ) -> Column:
        """Replace the zero-based code point range ``[start, stop)`` of an encoded text with
        ``replacement`` and return the updated ids. ``ids`` must come from this codec.

        The result is identical to encoding the edited text. With ``SPLIT_PATTERN``, only the words
        around the edit are re-encoded; any other pattern requires a full re-encode.

        Out-of-range positions are clamped, and a null position means the end of the text. Nothing
        is removed if ``stop < start``. Null ``ids`` or ``replacement`` is treated as empty text.
        """
        tokens, pattern = self.tokens, self.pattern

        @F.arrow_udf("array<int>")
        def edit_ids(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            editor = TextEditor(tokens.value, pattern)
            for batch in batches:
                edits = ([value.as_py() for value in row] for row in zip(*batch))
                yield pa.array(
                    list(starmap(editor.replace, edits)), pa.list_(pa.int32())
                )

        return edit_ids(*map(column, (ids, start, stop, replacement)))


class TextDecoder:
    """Per-task decoder from token ids to bytes."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._spellings = pa.array(tokens, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            _to_list_array(counts, self._spellings.take(ids.flatten())), b""
        )


class TextEncoder(dict):
    """Per-task encoder that caches the packed ids of each pre-token within a memory budget."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self._split = regex.compile(pattern).findall
        self._table = PrefixTable(vocabulary)
        self._held_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = list(map(self.packed_ids, texts.to_pylist()))
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        return _to_list_array(
            [len(ids) // flat_ids.itemsize for ids in packed], pa.array(flat_ids)
        )

    def packed_ids(self, text: str) -> bytes:
        """Return the token ids of one text, packed as 32-bit integers."""
        return b"".join(map(self.__getitem__, self._split(text)))

    def __missing__(self, pretoken: str) -> bytes:
        if self._held_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._held_bytes = 0
        if len(self._table.steps) > _MAX_CACHED_TRANSITIONS:
            self._table = PrefixTable(self._table.steps.vocabulary)
        self._table.replace(0, len(self._table.data), pretoken.encode())
        self[pretoken] = ids = array("i", self._table.tokens()).tobytes()
        self._held_bytes += _CACHE_ENTRY_BYTES + len(pretoken) + len(ids)
        return ids


class TextEditor:
    """Per-task editor that applies text edits to token id sequences."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self._tokens = tokens
        self._encoder = TextEncoder(Vocabulary(tokens), pattern)
        self._cuts_at_words = pattern == SPLIT_PATTERN

    def replace(
        self,
        ids: list[int] | None,
        start: int | None,
        stop: int | None,
        replacement: str | None,
    ) -> np.ndarray:
        """Apply ``BytePairCodec.replace`` to a single row."""
        old_ids = np.array(ids or [], np.int32)
        token_bytes = [self._tokens[token_id] for token_id in ids or []]
        text = b"".join(token_bytes).decode()
        start = len(text) if start is None else min(max(start, 0), len(text))
        stop = len(text) if stop is None else min(max(stop, start), len(text))
        left, right = self._stretch_around(text, start, stop)
        packed = self._encoder.packed_ids(
            text[left:start] + (replacement or "") + text[stop:right]
        )
        offsets = np.cumsum([0, *map(len, token_bytes)])
        first, last = np.searchsorted(
            offsets, [len(text[:pos].encode()) for pos in (left, right)]
        )
        return np.concatenate(
            [old_ids[:first], np.frombuffer(packed, np.int32), old_ids[last:]]
        )

    def _stretch_around(self, text: str, start: int, stop: int) -> tuple[int, int]:
        """Expand ``[start, stop)`` to the nearest pre-token boundaries an edit cannot affect."""
        if not self._cuts_at_words:
            return 0, len(text)
        before = _LAST_WORD_END.search(text, 0, start)
        after = _NEXT_WORD_END.search(text, stop)
        return before.start() + 1 if before else 0, (
            after.start() + 1 if after else len(text)
        )


def _to_list_array(counts: Sequence[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), values)

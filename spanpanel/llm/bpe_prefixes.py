"""Byte-pair encoding as dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last token: the one
compatible with the last token of the preceding bytes. A table of last tokens represents the
encoding of every prefix, grows by one entry per appended byte, and changes only locally on edits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

BYTE_TOKENS = 256

_MAX_CACHED_PAIRS = 1 << 17


class Vocabulary:
    """Tokens in rank order, starting with the 256 single bytes, and their inferred merge rules."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if sorted(tokens[:BYTE_TOKENS]) != [
            bytes([value]) for value in range(BYTE_TOKENS)
        ]:
            raise ValueError("The first 256 ranks must be the single bytes.")
        self.lengths = [len(token) for token in tokens]
        self.ids = {token: rank for rank, token in enumerate(tokens)}
        self.beginnings = {token[:end] for token in tokens for end in range(len(token))}
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for rank in range(BYTE_TOKENS, len(tokens)):
            self._add_merge(tokens[rank], rank)

    def _add_merge(self, token: bytes, rank: int) -> None:
        """Register the pair of tokens that ``token`` encodes to under the lower-ranked merges."""
        for split in range(1, len(token)):
            pair = self.ids.get(token[:split], rank), self.ids.get(token[split:], rank)
            if max(pair) < rank and self.may_follow(*pair):
                self._merges[pair], self._parts[rank] = rank, pair
                return
        raise ValueError(f"Rank {rank} is not a merge of two earlier tokens.")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent without any merge crossing their boundary.

        Undo their merges in reverse rank order, checking at each step that the boundary pair has
        no merge that would have been applied first. Ties in rank are resolved left to right.
        """
        rank_limit = len(self.lengths)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < BYTE_TOKENS and right < BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class TransitionCache(dict):
    """Memoized state transitions of the dynamic program, keyed by ``state + byte``.

    A prefix's state captures everything later entries depend on: its longest suffix that is a
    proper prefix of a token, and the last token at each position of that suffix. State ids are
    multiples of 256, and state 0 is the empty prefix.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.last_tokens: list[int | None] = [None]
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(vocabulary.may_follow)
        self._contexts = [(b"", (None,))]
        self._states: dict[tuple[bytes, tuple[int | None, ...]], int] = {}

    def __missing__(self, key: int) -> int:
        vocabulary, (state_idx, byte) = self.vocabulary, divmod(key, BYTE_TOKENS)
        suffix, prev_tokens = self._contexts[state_idx]
        suffix += bytes([byte])
        for start, prev_token in enumerate(prev_tokens):
            token = vocabulary.ids.get(suffix[start:])
            if token is not None and (
                prev_token is None or self._may_follow(prev_token, token)
            ):
                break
        start = 0
        while suffix[start:] not in vocabulary.beginnings:
            start += 1
        context = suffix[start:], (*prev_tokens, token)[start:]
        new_state = len(self._contexts) * BYTE_TOKENS
        self[key] = state = self._states.setdefault(context, new_state)
        if state == new_state:
            self._contexts.append(context)
            self.last_tokens.append(token)
        return state


class PrefixTable:
    """A byte string with one state per prefix, identifying that prefix's last token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.steps = TransitionCache(vocabulary)
        self.data = b""
        self._states = [0]

    def append(self, suffix: bytes) -> None:
        """Append bytes without changing any existing entry."""
        self.replace(len(self.data), len(self.data), suffix)

    def replace(self, start: int, stop: int, replacement: bytes) -> int:
        """Replace ``data[start:stop]`` and return the number of entries computed.

        Stops at the first unchanged state after the edit, since all later ones are unchanged too.
        """
        transitions = self.steps
        states = self._states
        old_data = self.data
        state = states[start]
        new_states = [state := transitions[state + byte] for byte in replacement]
        self.data = old_data[:start] + replacement + old_data[stop:]
        while stop < len(old_data) and state != states[stop]:
            new_states.append(state := transitions[state + old_data[stop]])
            stop += 1
        states[start + 1 : stop + 1] = new_states
        return len(new_states)

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes (default: all bytes)."""
        states = self._states
        last = self.steps.last_tokens
        lengths = self.steps.vocabulary.lengths
        end = len(self.data) if length is None else length
        token_ids = []
        while end:
            token_ids.append(token := last[states[end] // BYTE_TOKENS])
            end -= lengths[token]
        token_ids.reverse()
        return token_ids

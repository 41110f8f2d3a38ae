"""Compile a list of BPE merges into a deterministic transducer from bytes to token counts.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). A token
sequence is a valid BPE encoding if and only if every adjacent pair is. A state therefore holds the
last token of the encoding so far and the partial tokens that could still replace its suffix. Each
byte completes exactly one of them, and the transition emits the change in token count, which is
zero or negative when a longer token replaces earlier ones.

The state space is finite, but real text visits only a small part of it, so transitions are compiled
lazily and cached in a lookup table.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from shoplake.llm.state_maps import START

# Added to the first byte of a piece. Tokens never cross piece boundaries.
NEW_PIECE = 256

# Above this limit, the transition cache is cleared and transitions are recompiled on demand.
_MAX_TRANSITIONS = 500_000
_TABLE_BITS = 22
_SLOT_MULTIPLIER = 0x9E3779B1
# A table entry packs the transition key, target state and count, from high bits to low.
_TARGET_BITS, _COUNT_BITS = 23, 9
_COUNT_BIAS = 1 << (_COUNT_BITS - 1)


class _PartialToken(NamedTuple):
    """A partial token: the bytes `read` so far and the token count `emitted` since it started.

    Bit `i` of `candidates` is set if it can still become the token with ID `first + i`.
    """

    read: bytes
    first: int
    candidates: int
    emitted: int


class _State(NamedTuple):
    last_token: bytes
    openings: tuple[_PartialToken, ...]


class _Vocabulary:
    """Tokens sorted in byte order, so that tokens sharing a prefix have consecutive IDs."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._origins = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        self.tokens = sorted([*(bytes([byte]) for byte in range(256)), *self._origins])
        self._merges_of = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            self._merges_of[left].append((rank, right))
        self._still_whole = cache(self._still_whole)
        self.followers = lru_cache(_MAX_TRANSITIONS // 4)(self.followers)

    def numbers(self, prefix: bytes) -> range:
        """Return the ID range of the tokens that start with `prefix`."""
        first_id = bisect_left(self.tokens, prefix)
        return range(first_id, bisect_left(self.tokens, prefix + b"\xff", first_id))

    def followers(self, token: bytes, byte: bytes) -> int:
        """Return a bitmask of the tokens starting with `byte` that can follow `token`.

        A pair is invalid if a merge would join the first token's suffix to the second's prefix
        before the tokens' own merges consume them.
        """
        first_id = self.numbers(byte).start
        invalid_mask = 0
        suffix = token
        consumed_rank = math.inf
        while suffix:
            for rank, prefix in self._merges_of.get(suffix, ()):
                if rank < consumed_rank and prefix.startswith(byte):
                    invalid_mask |= self._still_whole(prefix, rank) << (
                        self.numbers(prefix).start - first_id
                    )
            consumed_rank, suffix = self._origins.get(suffix, (0, b""))
        return ~invalid_mask

    def _still_whole(self, start: bytes, rank: int) -> int:
        """Return a bitmask of tokens whose first subtoken at `rank` is `start`, with `start` at bit 0."""
        mask, first_id = 1, self.numbers(start).start
        for merge_rank, right in self._merges_of.get(start, ()):
            if merge_rank >= rank:
                merged = start + right
                mask |= self._still_whole(merged, 0) << (
                    bisect_left(self.tokens, merged) - first_id
                )
        return mask


class MergeTransducer:
    """Transducer from bytes, with `NEW_PIECE` added at piece starts, to token count deltas."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._vocabulary = _Vocabulary(merges)
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and token count delta for each (state, symbol) pair."""
        keys = np.where(symbols < NEW_PIECE, states << 8 | symbols, symbols - NEW_PIECE)
        slots = (keys * _SLOT_MULTIPLIER >> (32 - _TABLE_BITS)) & (len(self._table) - 1)
        entries = self._table.take(slots)
        cache_misses = np.flatnonzero(entries >> (_TARGET_BITS + _COUNT_BITS) != keys)
        if len(cache_misses):
            entries[cache_misses] = [
                self._transition(key) for key in keys[cache_misses].tolist()
            ]
            self._table[slots[cache_misses]] = entries[cache_misses]
        targets = (entries >> _COUNT_BITS) & ((1 << _TARGET_BITS) - 1)
        return targets, (entries & ((1 << _COUNT_BITS) - 1)) - _COUNT_BIAS

    def keep_only(self, state_id: int) -> int:
        """Evict all other states if the cache is over its limit, and return this state's current ID."""
        state = self._states[state_id]
        if len(self._compiled) > _MAX_TRANSITIONS:
            self._forget()
        return self._number(state)

    def _forget(self) -> None:
        self._states = [_State(b"", ())]
        self._numbers = {self._states[START]: START}
        self._compiled: dict[int, int] = {}
        self._table = np.full(1 << _TABLE_BITS, -1)

    def _number(self, state: _State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _transition(self, key: int) -> int:
        if key not in self._compiled:
            target, delta = self._successor(self._states[key >> 8], bytes([key & 255]))
            entry = key << _TARGET_BITS | self._number(target)
            self._compiled[key] = entry << _COUNT_BITS | delta + _COUNT_BIAS
        return self._compiled[key]

    def _successor(self, state: _State, byte: bytes) -> tuple[_State, int]:
        vocabulary = self._vocabulary
        allowed_mask = vocabulary.followers(state.last_token, byte)
        new_partial = _PartialToken(
            b"", vocabulary.numbers(byte).start, allowed_mask, 0
        )
        extended = []
        for prefix, first_id, candidates, emitted in (*state.openings, new_partial):
            token_ids = vocabulary.numbers(prefix + byte)
            candidates = candidates >> (token_ids.start - first_id) & (
                (1 << len(token_ids)) - 1
            )
            if candidates & 1 and vocabulary.tokens[token_ids.start] == prefix + byte:
                last_token, delta = vocabulary.tokens[token_ids.start], 1 - emitted
                candidates -= 1
            if candidates:
                extended.append((prefix + byte, token_ids.start, candidates, emitted))
        partial_tokens = tuple(
            _PartialToken(*fields, emitted + delta) for *fields, emitted in extended
        )
        return _State(last_token, partial_tokens), delta

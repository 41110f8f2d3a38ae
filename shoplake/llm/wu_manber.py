"""Wu-Manber search for multiple equal-length patterns in a sequence of symbols.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The block of symbols
ending at a cursor is hashed into the shift table, which gives how far the cursor can advance without
skipping a match. When the shift is zero, the patterns with that suffix block are filtered by prefix
hash and then compared symbol by symbol.

The sequence is split into chunks with one cursor each, and all cursors advance in one vectorized step.
"""

from collections.abc import Iterator

import numpy as np

from shoplake.llm.arrays import hash_rows, concat_ranges

_BLOCK_SYMBOLS = 3
_CHUNK_SYMBOLS = 128
_SLOTS_PER_PATTERN = 16
_MIN_TABLE_BITS, _MAX_TABLE_BITS = 12, 26


class PatternSearch:
    """Wu-Manber search tables for `patterns`, a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SYMBOLS, (self.length + 1) // 2)
        bits = (len(patterns) * _SLOTS_PER_PATTERN).bit_length()
        self._table_bits = min(max(bits, _MIN_TABLE_BITS), _MAX_TABLE_BITS)

        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and pattern index of every match, including overlapping matches."""
        matches = [np.empty((2, 0), np.int64)]
        matches += [
            self._confirm(symbols, ends - self.length) for ends in self._stops(symbols)
        ]
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _stops(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the exclusive end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length, len(symbols) + 1, _CHUNK_SYMBOLS)
        limits = np.minimum(cursors + _CHUNK_SYMBOLS, len(symbols) + 1)
        while len(cursors):
            blocks = symbols[cursors[:, None] + np.arange(-self._block, 0)]
            shifts = self._shifts[self._slots(blocks)]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]

    def _confirm(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = symbols[starts[:, None] + np.arange(self.length)]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self._sorted_keys, keys)
        bucket_sizes = (
            np.searchsorted(self._sorted_keys, keys, side="right") - bucket_starts
        )
        candidate_ids = self._by_bucket[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (
            self._patterns[candidate_ids] == np.repeat(windows, bucket_sizes, axis=0)
        ).all(axis=1)
        return np.stack([np.repeat(starts, bucket_sizes), candidate_ids])[:, is_match]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(*blocks.T) >> (64 - self._table_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the suffix block's slot into the high bits and the prefix hash into the low bits."""
        suffix_slots = self._slots(windows[:, -self._block :])
        prefix_hashes = hash_rows(*windows[:, : self.length - self._block + 1].T)
        return (suffix_slots << (64 - self._table_bits)) | (
            prefix_hashes >> self._table_bits
        )

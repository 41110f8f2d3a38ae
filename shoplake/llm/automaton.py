"""N-gram indexing and a weighted backoff automaton for scoring a block of texts.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003). Each state represents an n-gram history. It has an arc for each word that followed it in
training, and a failure arc to the history without its first word, taken only when no other arc
matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shoplake.llm.arrays import (
    lengths_to_bounds,
    group_by_key,
    hash_rows,
    stable_argsort,
)

END = 0

_ROOT = 0
_INDEX = np.int32
_CHUNK_TOKENS = 128


@dataclass(frozen=True)
class NGramLevel:
    """The distinct n-grams of one length, sorted by `context` and last `token`.

    `context` and `suffix` index into the previous level, identifying the n-gram without its last
    and first token respectively. `keys` are hashes that are consistent across blocks. `at` maps
    each position in the block to the n-gram ending there, or -1 if the history is too short.
    """

    context: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    at: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at positions selected by `mask`."""
        return np.bincount(self.at[mask & (self.at >= 0)], minlength=len(self.keys))


class NGrams:
    """The n-grams of a block of texts, stored as `levels` from unigrams up to `order`.

    `tokens` are indices into `keys`, the token hashes. Each text ends with `END`, which also
    serves as the initial history of every text.
    """

    def __init__(self, tokens: np.ndarray, keys: np.ndarray, order: int):
        self.tokens = tokens.astype(_INDEX)
        self.bounds = np.append(0, np.flatnonzero(tokens == END) + 1)
        self.token_bits = len(keys).bit_length()
        root = np.full(len(keys), _ROOT, _INDEX)
        self.levels = [
            NGramLevel(
                root, np.arange(len(keys), dtype=_INDEX), root, keys, self.tokens
            )
        ]
        while len(self.levels) < order:
            self.levels.append(self._extend(self.levels[-1]))

    def _extend(self, prev_level: NGramLevel) -> NGramLevel:
        unigrams = self.levels[0]
        histories = np.roll(prev_level.at, 1).astype(np.int64)
        histories[self.bounds[:-1]] = END if prev_level is unigrams else -1
        # Positions without a history get a sentinel code that sorts last; that group is dropped.
        codes = histories << self.token_bits | self.tokens
        no_history = np.flatnonzero(histories < 0)
        codes[no_history] = len(prev_level.keys) << self.token_bits
        codes, first, ngram_ids = group_by_key(codes)
        ngram_ids[no_history] = -1
        count = len(codes) - bool(len(no_history))
        context = (codes[:count] >> self.token_bits).astype(_INDEX)
        token = (codes[:count] & (1 << self.token_bits) - 1).astype(_INDEX)
        keys = hash_rows(prev_level.keys[context], unigrams.keys[token])
        return NGramLevel(
            context, token, prev_level.at[first[:count]], keys, ngram_ids.astype(_INDEX)
        )


@dataclass(frozen=True)
class LevelWeights:
    """Weights for one level of a smoothed model.

    For each n-gram: whether it `has_arc`, the `probability` of its last token given its context,
    and the `backoff` weight applied when backing off from it as a history.
    """

    has_arc: np.ndarray
    probability: np.ndarray
    backoff: np.ndarray


class BackoffAutomaton:
    """The subset of a model's automaton reachable from the texts in one block."""

    def __init__(self, ngrams: NGrams, weights: Sequence[LevelWeights]):
        self._order = len(ngrams.levels)
        self._label_bits = ngrams.token_bits
        # Number the root first, followed by the states of every level except the highest.
        state_offsets = lengths_to_bounds(
            [1, *(len(level.keys) for level in ngrams.levels)]
        ).tolist()
        arc_offsets = lengths_to_bounds(
            [np.count_nonzero(weight.has_arc) for weight in weights]
        )
        n_states = state_offsets[self._order]
        n_arcs = arc_offsets[-1]
        self._start = state_offsets[1] + END if self._order > 1 else _ROOT
        self._fallbacks = np.zeros(n_states, _INDEX)
        self._penalties = np.ones(n_states)
        self._targets = np.empty(n_arcs, _INDEX)
        self._weights = np.empty(n_arcs)
        # Arcs are keyed and sorted by (source state, label).
        self._arcs = np.empty(n_arcs, np.int64)

        for length, (level, weight) in enumerate(
            zip(ngrams.levels, weights, strict=True), start=1
        ):
            targets = state_offsets[length - 1] + level.suffix
            if length < self._order:
                level_slice = slice(state_offsets[length], state_offsets[length + 1])
                self._fallbacks[level_slice], self._penalties[level_slice] = (
                    targets,
                    weight.backoff,
                )
                targets = np.arange(level_slice.start, level_slice.stop, dtype=_INDEX)
            targets[level.token == END] = self._start
            has_arc = weight.has_arc
            level_slice = slice(arc_offsets[length - 1], arc_offsets[length])
            sources = state_offsets[length - 1] + level.context[has_arc].astype(
                np.int64
            )
            self._arcs[level_slice] = sources << self._label_bits | level.token[has_arc]
            self._targets[level_slice], self._weights[level_slice] = (
                targets[has_arc],
                weight.probability[has_arc],
            )
        self._first_arc = lengths_to_bounds(
            np.bincount(self._arcs >> self._label_bits, minlength=n_states)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability in a single left-to-right pass.

        The state depends only on the last `order - 1` tokens, so the input is split into chunks
        that overlap by that many, and each step is vectorized across all chunks.
        """
        overlap = self._order - 1
        padding = (overlap, -len(tokens) % _CHUNK_TOKENS)
        padded = np.pad(tokens, padding, constant_values=END)
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _CHUNK_TOKENS
        )
        chunks = windows[::_CHUNK_TOKENS]
        states = np.full(len(chunks), self._start)
        weights = [
            self._advance(states, labels) for labels in np.ascontiguousarray(chunks.T)
        ]
        return np.log10(np.stack(weights[overlap:]).T.ravel()[: len(tokens)])

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Transition each state on its label in place and return the weights, including backoff."""
        arc_keys = states.astype(np.int64) << self._label_bits | labels
        # The root has an arc for every label, and most other states have at most one.
        arcs = self._first_arc[states]
        is_root = states == _ROOT
        multi_arc = np.flatnonzero((self._first_arc[states + 1] - arcs > 1) & ~is_root)
        multi_arc = multi_arc[stable_argsort(arc_keys[multi_arc])]
        arcs[multi_arc] = np.searchsorted(self._arcs, arc_keys[multi_arc])
        arcs = np.minimum(arcs + labels * is_root, len(self._arcs) - 1)

        unmatched = np.flatnonzero(self._arcs[arcs] != arc_keys)
        backoff_states = self._fallbacks[states[unmatched]]
        backoff_weights = self._penalties[states[unmatched]]
        states[:], weights = self._targets[arcs], self._weights[arcs]
        if len(unmatched):
            weights[unmatched] = backoff_weights * self._advance(
                backoff_states, labels[unmatched]
            )
            states[unmatched] = backoff_states
        return weights

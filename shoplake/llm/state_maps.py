"""Data-parallel execution of a deterministic counting transducer over chunks of its input.

See Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines" (2014). A chunk's start
state is not known in advance, so the chunk is summarized as a map from each candidate start state
to its end state and emitted count. These maps compose associatively, so a prefix scan finds every
chunk's actual start state and count offset in a logarithmic number of steps.
"""

from typing import Protocol

import numpy as np

from shoplake.llm.arrays import (
    lengths_to_bounds,
    group_by_key,
    hash_rows,
    concat_ranges,
    stable_argsort,
)

START = 0

_CHUNK_SYMBOLS = 256
_CHUNKS_AT_ONCE = 10_000
_LOOKBACK_SYMBOLS = 24
_STATE_BITS = 32


class Transducer(Protocol):
    """A deterministic state machine whose transitions emit counts. The initial state is `START`."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted count for each (state, symbol) pair."""

    def keep_only(self, state: int) -> int:
        """Mark all other state ids as unused and return the id to use for `state` from now on."""


def running_counts(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Return the cumulative count up to and including each symbol, modulo 2**32."""
    counts = np.empty(len(symbols), np.uint32)
    state = START
    count_offset = 0
    batch_size = _CHUNKS_AT_ONCE * _CHUNK_SYMBOLS
    for start in range(0, len(symbols), batch_size):
        batch = symbols[start : start + batch_size]
        chunks = np.pad(batch, (0, -len(batch) % _CHUNK_SYMBOLS)).reshape(
            -1, _CHUNK_SYMBOLS
        )
        batch_counts, state = _run_chunks(
            transducer, chunks, transducer.keep_only(state)
        )
        counts[start : start + batch_size] = (
            count_offset + batch_counts.ravel()[: len(batch)]
        )
        count_offset += batch_counts[-1, -1]
    return counts


def compose_prefixes(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix-scan state maps stored one per row: output row `i` composes maps 0 through `i`."""
    targets, counts = targets.copy(), counts.copy()
    stride = 1
    while stride < len(targets):
        mid_states = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], mid_states, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], mid_states, axis=1)
        stride *= 2
    return targets, counts


def _run_chunks(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, int]:
    """Return the cumulative counts, shaped like `chunks`, and the final state."""
    entries, end_states, counts = _map_chunks(transducer, chunks, state)
    chunk_ids = entries >> _STATE_BITS
    # Within a map, a state is identified by its index among the chunk's candidate start states.
    chunk_bounds = np.searchsorted(chunk_ids, np.arange(len(chunks) + 1))
    local_indices = np.arange(len(entries)) - chunk_bounds[chunk_ids]
    targets, emitted = np.zeros((2, len(chunks), local_indices.max() + 1), np.int64)
    next_indices = np.searchsorted(entries, _entry(chunk_ids + 1, end_states))
    targets[chunk_ids, local_indices] = next_indices - chunk_bounds[chunk_ids + 1]
    emitted[chunk_ids, local_indices] = counts[:, -1]

    targets, emitted = compose_prefixes(targets, emitted)
    start_idx = np.searchsorted(entries, state)
    path = chunk_bounds[:-1] + np.append(start_idx, targets[:-1, start_idx])
    return np.append(0, emitted[:-1, start_idx])[:, None] + counts[path], int(
        end_states[path[-1]]
    )


def _map_chunks(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> list[np.ndarray]:
    """Return sorted (chunk, start state) candidates with their end states and cumulative counts.

    Each chunk first runs speculatively from the state predicted by its lookback symbols. When a
    chunk ends in a state that the next has not tried, all chunks with the same lookback try it.
    This resolves long periodic runs, where the state depends on where the run began, all at once.
    """
    lookbacks = np.roll(chunks[:, -_LOOKBACK_SYMBOLS:], 1, axis=0)
    predicted_states, _ = _run_transitions(
        transducer, np.full(len(chunks), START), lookbacks
    )
    predicted_states[0] = state
    group_ids = group_by_key(hash_rows(*lookbacks.T) >> 32).index
    by_group = stable_argsort(group_ids)
    group_bounds = lengths_to_bounds(np.bincount(group_ids))

    results = []
    entries = _entry(np.arange(len(chunks)), predicted_states)
    while len(entries):
        chunk_ids, states = np.divmod(entries, 1 << _STATE_BITS)
        end_states, counts = _run_transitions(transducer, states, chunks[chunk_ids])
        results.append((entries, end_states, counts))
        seen = np.concatenate([result[0] for result in results])
        unseen = np.setdiff1d(
            _entry(chunk_ids + 1, end_states)[chunk_ids + 1 < len(chunks)], seen
        )
        chunk_ids, states = np.divmod(unseen, 1 << _STATE_BITS)
        groups, states = np.divmod(
            np.unique(_entry(group_ids[chunk_ids], states)), 1 << _STATE_BITS
        )
        sizes = np.diff(group_bounds)[groups]
        matching_chunks = by_group[concat_ranges(group_bounds[groups], sizes)]
        entries = np.setdiff1d(_entry(matching_chunks, np.repeat(states, sizes)), seen)
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _entry(chunk_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Pack each (chunk id, start state) pair into one sortable integer."""
    return chunk_ids << _STATE_BITS | states


def _run_transitions(
    transducer: Transducer, states: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emitted = np.empty(rows.shape[::-1], np.int16)
    for position, symbols in enumerate(np.ascontiguousarray(rows.T)):
        states, emitted[position] = transducer.step(states, symbols)
    return states, np.cumsum(emitted, axis=0, dtype=np.int16).T

"""Helpers for ragged arrays: many short segments concatenated into one flat NumPy array.

Segment `i` is the slice from `bounds[i]` to `bounds[i + 1]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd-valued constants from the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Groups(NamedTuple):
    """Sorted distinct `keys`, each key's `first` position, and each element's group `index`."""

    keys: np.ndarray
    first: np.ndarray
    index: np.ndarray


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def segment_reduce(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with `ufunc` (sum by default). Empty segments yield zero."""
    is_nonempty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *reduced.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the keys, which must be non-negative."""
    order, is_exact = _argsort_by_high_bits(keys)
    return order if is_exact else order[np.argsort(keys[order], kind="stable")]


def _argsort_by_high_bits(keys: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return a stable sort order by the keys' high bits, and whether all key bits were used.

    A plain `argsort` is only fast for 16-bit or nearly sorted keys. Wider keys are sorted with
    their positions packed into the low bits, dropping the lowest key bits if both do not fit.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    position_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable"), True
    dropped_bits = max(0, key_bits + position_bits - 63)
    order = np.right_shift(
        keys, dropped_bits, out=np.empty(len(keys), np.int64), casting="unsafe"
    )
    order <<= position_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << position_bits) - 1
    return order, not dropped_bits


def group_by_key(keys: np.ndarray) -> Groups:
    """Group equal keys. Keys must be non-negative."""
    order, is_exact = _argsort_by_high_bits(keys)
    sorted_keys = keys[order]
    if not is_exact and (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_first = run_start_mask(sorted_keys)
    group_ids = is_first.astype(np.int64)
    group_ids[:1] = 0
    index = np.empty(len(keys), np.int64)
    group_starts = np.flatnonzero(is_first)
    index[order] = group_ids.cumsum(out=group_ids)
    return Groups(sorted_keys[group_starts], order[group_starts], index)


def repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return each non-negative key's distance to its previous occurrence, or zero if none."""
    order = stable_argsort(keys)
    distances = np.zeros(len(keys), np.int64)
    repeats = np.flatnonzero(~run_start_mask(keys[order]))
    distances[order[repeats]] = order[repeats] - order[repeats - 1]
    return distances


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the integer columns. Column order affects the hash."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _STEP
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Wrap the bytes in a zero-copy Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_sequences(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one binary value."""
    return to_binary_array(values.view(np.uint8), bounds * values.itemsize).cast(
        pa.binary()
    )


def concat_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the values of a binary column into one byte array."""
    values = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[len(values)]]


def to_struct_lists(
    parent_indices: np.ndarray, n_lists: int, **fields: np.ndarray
) -> pa.Array:
    """Group field rows into `n_lists` lists of structs by non-decreasing `parent_indices`."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    bounds = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)

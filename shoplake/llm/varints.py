"""Unsigned varint (LEB128) encoding, 7 bits per byte. Most counts and codes take 1 or 2 bytes."""

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import to_binary_array, lengths_to_bounds, concat_bytes

_DIGIT_BITS = 7
_CONTINUATION_BIT = 1 << _DIGIT_BITS


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode `values` as varints, returning one binary value per segment delimited by `bounds`."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(
        _DIGIT_BITS, int(values.max(initial=0)).bit_length(), _DIGIT_BITS
    ):
        widths += values >= 1 << bits
    offsets = lengths_to_bounds(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> _DIGIT_BITS
        positions = positions[remaining] + 1
    return to_binary_array(data, offsets[bounds])


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varints in a binary column into one flat integer array."""
    data = concat_bytes(column)
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(np.diff(positions, prepend=-1) > 1)
    positions = positions[pending] - 1
    while len(positions):
        values[pending] = (
            values[pending] << _DIGIT_BITS | data[positions] - _CONTINUATION_BIT
        )
        remaining = np.flatnonzero(data[positions - 1] >= _CONTINUATION_BIT)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values

"""Pretty-print arbitrary JSON, which Spark only supports for values with a known schema.

The strings in an Arrow batch are formatted with vectorized byte operations. Nothing is decoded, so
only whitespace changes: numbers, escape sequences and duplicate keys are preserved.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INDENT = 2
# Small enough for the intermediate arrays to fit in the CPU cache.
_BATCH_SIZE = 128
# A control character, which valid JSON cannot contain.
_SEPARATOR = b"\x00"


def indent_json(text: Column | str) -> Column:
    """Pretty-print valid JSON with one member per line and a two-space indent, preserving nulls."""
    return arrow_udf(_indent_batch, "string")(text)


def _indent_batch(texts: pa.Array) -> pa.Array:
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    indented = []
    for start in range(0, len(values), _BATCH_SIZE):
        joined = _SEPARATOR.join(values[start : start + _BATCH_SIZE])
        indented += _indent(joined).split(_SEPARATOR)
    return pa.array([value or None for value in indented], pa.string())


def _indent(json_bytes: bytes) -> bytes:
    data, syntax = _strip_whitespace(json_bytes)
    is_opening = (syntax == ord("{")) | (syntax == ord("["))
    next_is_closing = np.roll((syntax == ord("}")) | (syntax == ord("]")), -1)
    depth = np.cumsum(is_opening.astype(np.int8) - next_is_closing, dtype=np.int32)
    # Skip the line break in empty objects and arrays, so {} and [] stay on one line.
    ends_line = (is_opening != next_is_closing) | (syntax == ord(","))
    # Each byte's output width includes the whitespace inserted after it.
    widths = 1 + ends_line * (1 + _INDENT * depth) + (syntax == ord(":"))
    offsets = np.cumsum(widths) - widths
    output = np.full(widths.sum(), ord(" "), np.uint8)
    output[offsets] = data
    output[offsets[ends_line] + 1] = ord("\n")
    return output.tobytes()


def _strip_whitespace(json_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the minified JSON bytes and a copy with string contents zeroed out."""
    data = np.frombuffer(json_bytes, np.uint8)
    escapes_masked = json_bytes.replace(rb"\\", b"__").replace(rb"\"", b"__")
    in_string = np.logical_xor.accumulate(
        np.frombuffer(escapes_masked, np.uint8) == ord('"')
    )
    syntax = data * ~in_string
    keep_mask = (syntax > ord(" ")) | (syntax == 0)
    return data[keep_mask], syntax[keep_mask]

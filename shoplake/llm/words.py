"""Tokenize a batch of UTF-8 texts into words without creating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    concat_bytes,
    hash_rows,
    segment_ids,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

_LOWERCASE_TABLE = bytes(range(256)).lower()
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts, dictionary-encoded as `codes` into `vocabulary`.

    Anything that depends only on a word's spelling can be computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return hash_words(self.vocabulary)[self.codes]


class HashedWords(NamedTuple):
    """The concatenated words of several texts, represented only by their `hashes`."""

    hashes: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on the `separators` bytes, which must include space. `lower` maps A-Z to a-z."""
    data = b" ".join([b"", *texts, b""])
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_bytes = data.translate(_LOWERCASE_TABLE if lower else None, separators)
    encoded = to_binary_array(
        word_bytes, lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
    codes = encoded.indices.to_numpy().astype(np.int64)
    return Words(encoded.dictionary, codes, np.searchsorted(starts, text_starts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word in 8-byte chunks. Hashes are stable across processes."""
    lengths = pc.binary_length(words).to_numpy()
    chunk_bounds = lengths_to_bounds(lengths // 8 + 1)
    byte_bounds = lengths_to_bounds(lengths)
    word_idx = segment_ids(chunk_bounds)
    bytes_left = lengths[word_idx] - 8 * (
        np.arange(len(word_idx)) - chunk_bounds[word_idx]
    )
    data = np.pad(concat_bytes(words), (0, 8))
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = sliding_view[byte_bounds[1:][word_idx] - bytes_left]
    chunks &= _PREFIX_BYTE_MASKS.take(bytes_left, mode="clip")
    return np.diff(
        np.cumsum(hash_rows(bytes_left, chunks))[chunk_bounds[1:] - 1],
        prepend=np.uint64(0),
    )


def split_and_hash(texts: Sequence[bytes]) -> HashedWords:
    """Return the hashes and bounds of `split_words(texts)` without building a vocabulary."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_view = np.frombuffer(data, np.uint8)
    in_word = (byte_view != ord(" ")) & (
        (byte_view < ord("\t")) | (byte_view > ord("\r"))
    )
    separator_pos, last_byte_pos = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    )
    starts = separator_pos + 1
    lengths = last_byte_pos - separator_pos
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return hash_rows(
            bytes_left,
            sliding_view[offsets] & _PREFIX_BYTE_MASKS.take(bytes_left, mode="clip"),
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths >= 8)
    n_extra_chunks = lengths[long_word_idx] // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return HashedWords(
        hashes,
        starts.searchsorted(lengths_to_bounds([len(text) + 1 for text in texts])),
    )

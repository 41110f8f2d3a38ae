"""Batch encoding of texts to token ids using a `tokenizers` file."""

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoplake.llm.arrays import lengths_to_bounds, group_by_key, concat_ranges
from shoplake.llm.words import hash_words, split_words
from shoplake.sources import storage

ID_TYPE = np.dtype("<u4")
# The concatenated token ids of several texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]

# Each cached word takes about 40 bytes. The cache is cleared once it exceeds this many words.
_MAX_WORDS = 2_500_000
_WORD_BATCH_SIZE = 200
_CLOSING_PUNCTUATION = r"([a-z])([.,;:!?]+)$"
_SET_OFF = r"\1 \2"
_PROBE_TEXT = "One two,  three:\n\nfour\t5. six. seven?!"


def read_tokenizer(spark: SparkSession, file: str) -> str:
    """Read a tokenizer file. A bare file name is resolved relative to `$TOKENIZER_DIR`."""
    if "/" in file:
        return storage.read_text(spark, file)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts with `tokenizers`, without truncating, padding or adding special tokens.

    A tokenizer that drops whitespace and splits off punctuation encodes each word independently.
    In that case words are cached and the library is only called on cache misses, which is several
    times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> Encoded:
        """Encode UTF-8 texts to token ids."""
        if not self._goes_by_word:
            return self._ask_library([text.decode() for text in texts])
        if len(self._hashes) > _MAX_WORDS:
            self._forget()
        return self._encode_by_word(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        words = (
            re.sub(_CLOSING_PUNCTUATION, _SET_OFF, word) for word in _PROBE_TEXT.split()
        )
        ids, bounds = self._ask_library([_PROBE_TEXT, *" ".join(words).split()])
        return np.array_equal(*np.split(ids, [bounds[1]]))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """A mask, indexed by token id, of the tokens that have the model's end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        return ends_word

    def _forget(self) -> None:
        """Reset the word cache.

        Words get slots in insertion order and are looked up by binary search on 64-bit hashes.
        Slot 0 is an empty sentinel word with the maximum hash, which keeps every search in bounds.
        """
        self._hashes, self._numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._ids, self._bounds = np.zeros(0, ID_TYPE), lengths_to_bounds([0])

    def _encode_by_word(self, texts: Sequence[bytes]) -> Encoded:
        words = split_words(texts, lower=False)
        hashes, first, inverse = group_by_key(hash_words(words.vocabulary))
        is_new = self._hashes[np.searchsorted(self._hashes, hashes)] != hashes
        if is_new.any():
            self._learn(
                hashes[is_new], words.vocabulary.take(first[is_new]).cast(pa.string())
            )
        slots = self._numbers[np.searchsorted(self._hashes, hashes)][inverse]
        starts = self._bounds[slots]
        lengths = (self._bounds[slots + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Encode new words and cache their token ids.

        Trailing punctuation is split off first, since either part may already be cached.
        """
        spaced = pc.replace_substring_regex(words, _CLOSING_PUNCTUATION, _SET_OFF)
        is_split, is_alpha = map(
            np.asarray, (pc.not_equal(spaced, words), pc.utf8_is_alpha(words))
        )
        parts = [
            self._encode_by_word(spaced.filter(is_split).cast(pa.binary()).to_pylist())
        ]
        groups = [
            np.flatnonzero(mask) for mask in (is_split, is_alpha, ~is_split & ~is_alpha)
        ]
        for indices, encode in (
            (groups[1], self._ask_as_one_text),
            (groups[2], self._ask_library),
        ):
            texts = words.take(indices).to_numpy(zero_copy_only=False).tolist()
            starts = range(0, len(texts), _WORD_BATCH_SIZE)
            parts += [
                encode(texts[start : start + _WORD_BATCH_SIZE]) for start in starts
            ]

        slots = len(self._hashes) + np.argsort(np.concatenate(groups))
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._numbers = np.insert(self._numbers, insert_positions, slots)
        lengths = np.concatenate([np.diff(bounds) for _, bounds in parts])
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in parts)])

    def _ask_as_one_text(self, words: Sequence[str]) -> Encoded:
        """Encode the words as one space-separated text, which halves the cost.

        Falls back to encoding them separately unless there is one end-of-word token per word.
        """
        ids, _ = self._ask_library([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._ask_library(words)
        )

    def _ask_library(self, texts: Sequence[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, ID_TYPE), lengths_to_bounds(list(map(len, encodings)))

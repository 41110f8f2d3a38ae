"""Byte-level BPE token counting without materializing the tokens.

A tokenizer file is compiled into two deterministic transducers: one finds where pre-tokenized
pieces start, and the other maps bytes to token counts. Each task concatenates its texts and runs
both over all chunks at once, so a very long text costs no more per byte than many short ones. No
shuffle is needed.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from shoplake.llm import documents
from shoplake.llm.merge_transducer import NEW_PIECE, MergeTransducer
from shoplake.llm.piece_transducer import BREAK, PieceTransducer
from shoplake.llm.state_maps import running_counts
from shoplake.llm.tasks import Columns, map_texts
from shoplake.llm.token_ids import read_tokenizer

# Tokenizer files map these bytes to the same code points, and the remaining bytes, in order,
# to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row, matching the `tokenizers` library's counts.

    No BOS or EOS tokens are added, and a special token appearing in a text counts as one token.
    Null or empty texts have zero tokens. Rows are not deduplicated. Raises ValueError if the
    tokenizer is not plain byte-level BPE.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer_file)
    _require_plain_byte_level_bpe(json.loads(definition))
    n_bytes = length(documents.text_bytes()).alias("n_bytes")
    return map_texts(
        docs.select(documents.doc_id(), n_bytes, documents.valid_text()),
        partial(
            _count_batch_tokens, definition=spark.sparkContext.broadcast(definition)
        ),
        "doc_id long, n_bytes long, n_tokens long",
    )


class CompiledTokenizer:
    """A tokenizer definition compiled into pre-tokenization and BPE merge transducers."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._pieces = PieceTransducer()
        self._merges = MergeTransducer(_merges(config["model"]))
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        longest_first = sorted(special_tokens, key=len, reverse=True) or [BREAK]
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        # BREAK counts as one token. It replaces each special token and terminates each text.
        terminated = [self._special.sub(BREAK, text) + BREAK for text in texts]
        data = np.frombuffer(b"".join(terminated), np.uint8)
        symbols = data + self._pieces.piece_starts(data) * np.int16(NEW_PIECE)
        totals = running_counts(self._merges, symbols)[
            np.cumsum(list(map(len, terminated))) - 1
        ]
        return np.diff(totals, prepend=np.uint32(0)).astype(np.int64) - 1


# Cache the compiled tokenizer so that each worker reuses it across tasks.
_compiled = lru_cache(maxsize=1)(CompiledTokenizer)


def _count_batch_tokens(batch: pa.RecordBatch, definition: Broadcast) -> Columns:
    counts = _compiled(definition.value).count(
        batch["text"].cast(pa.large_binary()).to_pylist()
    )
    return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts}


def _merges(model: dict) -> list[tuple[bytes, bytes]]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_bytes = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [
        tuple(part.translate(to_bytes).encode("latin-1") for part in pair)
        for pair in pairs
    ]


def _require_plain_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
        and len({left + right for left, right in _merges(model)})
        == len(model["merges"])
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE with one merge for each token can be compiled."
        )

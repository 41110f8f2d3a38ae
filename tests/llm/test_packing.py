"""Test that packing round-trips losslessly from texts to sequences and back to token IDs."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import queries, token_ids
from shoplake.llm.packing import PackingConfig, pack_documents, assign_to_sequences
from shoplake.llm.queries import COUNTING_TOKENIZER, END_ID, PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_rows,
    sample_dir,
    sample_rows,
)
from tests.support import assert_rows_equal, make_df


def reference_token_ids(
    texts: list, tokenizer_file: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, END_ID] for encoding in encodings]


def contiguous_run_lengths(pieces: list, key_col: str, position_col: str) -> dict:
    """Return the piece lengths for each key, asserting they are contiguous from position 0."""
    lengths_by_key = {}
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece[key_col], piece[position_col])
    )
    for group_key, group in groupby(sorted_pieces, lambda piece: piece[key_col]):
        starts, lengths_by_key[group_key] = zip(
            *((piece[position_col], piece.length) for piece in group), strict=True
        )
        assert list(starts) == [0, *accumulate(lengths_by_key[group_key])][:-1]
    return lengths_by_key


def test_sample_packs_each_token_exactly_once_with_low_padding(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    ids = dict(zip(texts, reference_token_ids(texts.values()), strict=True))
    pieces = queries.packed_pieces(spark, sample_dir()).collect()
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[piece.doc_id]),
        )
    lengths_by_doc = contiguous_run_lengths(pieces, "doc_id", "start")
    assert {doc_id: sum(run) for doc_id, run in lengths_by_doc.items()} == {
        doc_id: len(ids[doc_id]) for doc_id in ids
    }
    sequence_lengths = [
        sum(run)
        for run in contiguous_run_lengths(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.98 * 4096 * len(
        sequence_lengths
    )


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_packing_preserves_token_ids_of_edge_case_rows(cluster_like, file):
    doc_ids, texts = zip(*edge_case_rows(), strict=True)
    actual = Counter()
    for sequence in pack_documents(
        make_corpus(cluster_like, edge_case_rows()), file, END_ID
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 4096
        for offset, doc_id, start, length in sequence.pieces:
            actual.update((doc_id, start + i, ids[offset + i]) for i in range(length))
    encoded = zip(doc_ids, reference_token_ids(texts, file), strict=True)
    assert actual == Counter(
        (doc_id, *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )


def test_size_classes_fill_sequences_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 20_000).tolist()
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = make_df(spark, rows, "doc_id long, start long, length long")
    config = PackingConfig(100, 10)
    assignments = assign_to_sequences(pieces_df, config).collect()
    runs = contiguous_run_lengths(assignments, "sequence_id", "offset").values()
    assert max(map(sum, runs)) <= 100
    mixed_or_partial = [
        run for run in runs if max(run) >= 10 and {100 // n for n in run} != {len(run)}
    ]
    assert len(mixed_or_partial) <= 3 * config.classes
    assert_rows_equal(
        assign_to_sequences(pieces_df.repartition(5), config), assignments
    )


def test_documents_are_split_only_to_reduce_padding():
    assert list(PackingConfig().piece_lengths(4096 + 2040)) == [4096, 2040]
    assert list(PackingConfig().piece_lengths(3060)) == [2048, 1012]
    assert list(PackingConfig(max_padding=1).piece_lengths(2049)) == [2049]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_WORDS", 5)
    definition = Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER).read_text()
    encoder = token_ids.TextEncoder(definition)
    actual = [
        encoder.encode([(text or "").encode()])[0].tolist()
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert actual == [ids[:-1] for ids in reference_token_ids(EDGE_CASE_TEXTS * 2)]


def test_cached_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    parts = [
        *"    \n..,!''asttAİΣé1字ǅ",
        "\u0301",
        "\u00a0",
        "\u0958",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(parts, k=n % 40)) for n in range(6_000)]
    definition = Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER).read_text()
    encoder = token_ids.TextEncoder(definition)
    for batch in (texts[:3_000], texts[2_000:]):
        ids, offsets = encoder.encode([text.encode() for text in batch])
        assert [
            [*doc_tokens, END_ID] for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch)


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        pack_documents(make_corpus(spark, []), PACKING_TOKENIZER, END_ID).collect()
        == []
    )

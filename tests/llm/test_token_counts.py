"""Test token counts from the compiled transducers against the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import merge_transducer, queries, state_maps
from shoplake.llm.__main__ import main
from shoplake.llm.token_counts import CompiledTokenizer, count_tokens
from tests.llm.corpus import make_corpus, edge_case_rows, sample_dir, sample_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.COUNTING_TOKENIZER).read_text()


def reference_token_counts(definition: str, texts: list) -> list[int]:
    encodings = Tokenizer.from_str(definition).encode_batch_fast(
        [text or "" for text in texts]
    )
    return [len(encoding) for encoding in encodings]


def assert_counts(definition: str, texts: list[str]) -> None:
    actual = CompiledTokenizer(definition).count([text.encode() for text in texts])
    expected = reference_token_counts(definition, texts)
    assert [
        text for text, a, b in zip(texts, actual, expected, strict=True) if a != b
    ] == []


def test_sample_counts_match_reference_tokenizer(spark, definition):
    rows = sample_rows("documents")
    counts = reference_token_counts(definition, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row, count in zip(rows, counts, strict=True)
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir()), expected)


def test_counts_for_edge_case_rows_and_empty_corpus(spark, definition):
    doc_ids, texts = zip(*edge_case_rows(), strict=True)
    byte_lengths = [len((text or "").encode()) for text in texts]
    expected = zip(
        doc_ids, byte_lengths, reference_token_counts(definition, texts), strict=True
    )
    assert_rows_equal(
        count_tokens(make_corpus(spark, edge_case_rows()), queries.COUNTING_TOKENIZER),
        expected,
    )
    assert (
        count_tokens(make_corpus(spark, []), queries.COUNTING_TOKENIZER).collect() == []
    )


def test_counts_for_all_pretokenizer_regex_branches(definition):
    rng = random.Random(1)
    parts = [
        *"''' stmdrvellS1é.\n\t\u00a0\u2028\x1c٣字🙂\u0301",
        "<|endoftext|>",
        "<|",
        "  ",
    ]
    assert_counts(
        definition, ["".join(rng.choices(parts, k=n % 14)) for n in range(20_000)]
    )


def test_counts_for_concatenated_random_tokens_and_characters(definition):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(definition)
    concatenated = [
        tokenizer.decode(rng.sample(range(50_256), 5)).replace(" ", "")
        for _ in range(3_000)
    ]
    code_points = rng.sample([*range(0xD800), *range(0xE000, 0x33000)], 5_000)
    assert_counts(
        definition, concatenated + [f"a{chr(n)}1{chr(n)}" for n in code_points]
    )


def test_counts_for_long_repeating_runs_at_varying_offsets(definition):
    units = ["a", "-", "=", " ", "\n", "0", "ab", "aab", "ÃÂ", "…", "\u00a0", "\u00a0 "]
    texts = [f"{'x' * n} {unit * (1_500 + n)}" for unit in units for n in range(3)]
    assert_counts(definition, texts)


def test_counts_for_text_exceeding_compiled_transition_limit(definition, monkeypatch):
    monkeypatch.setattr(state_maps, "_CHUNKS_AT_ONCE", 8)
    monkeypatch.setattr(merge_transducer, "_MAX_TRANSITIONS", 500)
    assert_counts(
        definition, ["".join(row["text"] for row in sample_rows("documents")[:10])]
    )


def test_prefix_scan_matches_sequential_composition():
    targets, counts = np.random.default_rng(3).integers(0, 4, (2, 37, 4))
    composed = state_maps.compose_prefixes(targets, counts)
    states, totals = np.arange(4), np.zeros(4, int)
    for row in range(37):
        states, totals = targets[row, states], totals + counts[row, states]
        assert np.array_equal([part[row] for part in composed], [states, totals])


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus(spark, []), queries.PACKING_TOKENIZER)


def test_cli_writes_token_counts(spark, tmp_path):
    main(["count-tokens", sample_dir(), str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        sample_rows("documents")
    )

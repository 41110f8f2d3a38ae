"""Test the multi-pattern search against a brute-force n-gram scan."""

import re

import duckdb
import numpy as np
import pytest

from shoplake.llm import queries, sql
from shoplake.llm.decontamination import drop_contaminated, find_contamination
from shoplake.llm.wu_manber import PatternSearch
from tests.llm.corpus import (
    make_corpus,
    collect_ids_and_texts,
    edge_case_rows,
    random_text,
    sample_dir,
)
from tests.support import assert_rows_equal, assert_tables_equal

ITEM_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item in items:
        ngram_size = min(10, len(words(item)))
        for start in range(len(words(item)) - ngram_size + 1):
            item_ids_by_ngram.setdefault(
                words(item)[start : start + ngram_size], set()
            ).add(item_id)
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for start in range(len(doc_words)):
        for end in range(start + 1, min(start + 10, len(doc_words)) + 1):
            if doc_words[start:end] in item_ids_by_ngram:
                matched_positions.update(range(start, end))
                matched_item_ids |= item_ids_by_ngram[doc_words[start:end]]
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_pattern_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5_000)
    patterns = np.unique(rng.integers(0, 3, (2**length // 4 + 1, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(PatternSearch(patterns).find(symbols)).tolist())
        == expected
    )


def test_sample_contamination_matches_reference_sql(spark):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir()}/{name}.parquet'")
    expected = conn.sql(sql.CONTAMINATION).arrow().read_all()
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, sample_dir()), expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_edge_case_items_and_documents_match_reference(cluster_like, block_bytes):
    items = [(1, "One, two!"), (2, None), (3, "..."), (None, "line"), (9, "École")]
    items += [(10, "la " * 12), (100, "la " * 10), (100, "la " * 10)]
    items += [(20 + n, random_text(n, 4 + 3 * n, 2)) for n in range(9)]
    rows = [*edge_case_rows(), *((60 + n, random_text(n, 8 * n, 2)) for n in range(12))]
    docs = make_corpus(cluster_like, rows)
    benchmark = make_corpus(cluster_like, items, ITEM_SCHEMA)
    contamination_df = find_contamination(docs, benchmark, block_bytes=block_bytes)
    expected = [(doc_id, *expected_contamination(text, items)) for doc_id, text in rows]
    assert_rows_equal(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


@pytest.mark.usefixtures("cluster_like")
def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "a b"),
        (3, "A-b c"),
        (3, "b"),
        (None, "a b c"),
        (None, None),
        (1, "a b"),
    ]
    docs = make_corpus(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    clean_df = drop_contaminated(docs, make_corpus(spark, [(1, "a b c")], ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        collect_ids_and_texts(clean_df),
        [row for row in rows if words(row[1]) != words("a b c")],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, "a")]), make_corpus(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_corpus(spark, []), make_corpus(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )

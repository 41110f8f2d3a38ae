"""Test compact windows and passage deduplication against a brute-force scan of all passages."""

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from shoplake.llm import further_sources, long_passages, queries, window_collisions
from shoplake.llm.arrays import hash_rows
from shoplake.llm.compact_windows import MatchConfig, compact_windows, shingle_hashes
from shoplake.llm.repeated_passages import find_repeats, remove_repeats, report_repeats
from shoplake.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ids_and_texts,
    edge_case_rows,
    random_text,
    random_words,
    sample_dir,
    sample_rows,
)
from tests.support import assert_rows_equal
from tests.test_scaling import get_shuffle_record_counts


def find_exact_duplicates(rows: list[tuple], length: int = 50) -> set[tuple]:
    """Return (doc_id, position) for each word in a passage that also occurs in a lower doc_id."""
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + length])), doc_id
                )
                != doc_id
            ):
                duplicate_positions.update(
                    (doc_id, start + offset) for offset in range(length)
                )
    return duplicate_positions


def jaccard(left: list, right: list) -> float:
    left_shingles, right_shingles = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def find_near_duplicates(rows: list[tuple]) -> set[tuple]:
    """Return (doc_id, position) for each word in a near-duplicate of an earlier passage.

    The two passages must have the same first and last shingles.
    """
    passages_by_endpoints = {}
    duplicate_positions = set()
    for doc_id, text in sorted(rows):
        words = text.split()
        for start in range(len(words) - 49):
            passage = words[start : start + 50]
            candidates = passages_by_endpoints.setdefault(
                (*passage[:5], *passage[-5:]), []
            )
            if any(
                source_id < doc_id and jaccard(passage, source) >= 0.8
                for source_id, source in candidates
            ):
                duplicate_positions.update(
                    (doc_id, start + offset) for offset in range(50)
                )
            candidates.append((doc_id, passage))
    return duplicate_positions


def mutate_words(words: list[str], *positions: int) -> list[str]:
    return [
        f"{word}-changed" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def assert_recall_and_precision(repeats: list, rows: list[tuple]) -> set[tuple]:
    matched_positions = {
        (row.doc_id, pos) for row in repeats for pos in range(row.start, row.end)
    }
    assert find_exact_duplicates(rows) <= matched_positions
    words_by_doc = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    for row in repeats:
        passage = words_by_doc[row.doc_id][row.start : row.end]
        source = words_by_doc[row.source_id][row.source_start :]
        if row.as_whole:
            source = source[: row.source_end - row.source_start]
            assert (
                len(passage) >= 50
                and passage[:5] == source[:5]
                and passage[-5:] == source[-5:]
            )
            min_similarity = jaccard(passage, source)
        else:
            starts = range(len(passage) - 49)
            min_similarity = min(
                jaccard(passage[i : i + 50], source[i : i + 50]) for i in starts
            )
        assert row.source_id < row.doc_id
        assert row.similarity == pytest.approx(min_similarity) and min_similarity >= 0.8
    return matched_positions


@pytest.fixture
def shuffled_sources(monkeypatch) -> list[int]:
    """Record the source shingle count of each shuffle that cogroups sources with unresolved passages."""
    counts, original_cogroup = [], GroupedData.cogroup

    def cogroup_spy(passages, sources):
        if "part" in sources._df.columns:
            counts.append(
                sources._df.selectExpr("sum(length(shingles)) DIV 8").first()[0] or 0
            )
        return original_cogroup(passages, sources)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    return counts


@pytest.mark.parametrize(
    ("passage", "shingle"), [(50, 5), (12, 1), (9, 1), (3, 2), (2, 2)]
)
def test_compact_windows_group_passages_by_min_hash(passage, shingle):
    config = MatchConfig(passage, shingle, hashes=1)
    texts = [
        random_text(1, 400),
        "a " * 120,
        "",
        random_text(2, passage),
        "a b c " * 50,
        "x",
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )
    actual = pa.table(compact_windows(batch, config))["windows"].to_pylist()
    for text, windows in zip(texts, actual, strict=True):
        hashes = shingle_hashes(split_words([text.encode()]), shingle) * (
            hash_rows(np.array([1])) | 1
        )
        anchors = [
            start + np.argmin(hashes[start : start + config.passage_shingles])
            for start in range(len(hashes) - passage + 1)
        ]
        expected = []
        for min_hash, run in groupby(enumerate(anchors), lambda pair: hashes[pair[1]]):
            (start, anchor), *rest = run
            expected.append(
                (min_hash.view(np.int64), anchor, anchor - start, 1 + len(rest))
            )
        assert [tuple(window.values()) for window in windows] == expected


def test_min_hashes_match_reference_for_edge_cases_in_large_batch():
    config = MatchConfig(7, 2, hashes=1)
    mixed_length_words = " ".join("Ab"[length % 2] * length for length in range(1, 40))
    texts = [f"{text} {mixed_length_words}".encode() for text in EDGE_CASE_TEXTS]
    texts += [
        bytes(range(256)) * 4,
        b"",
        random_text(1, 90_000, 3).encode(),
        b"x y z " * 9,
        b"",
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = compact_windows(batch, config)["windows"].to_pylist()
    for text, windows in zip(texts, actual, strict=True):
        hashes = (
            shingle_hashes(split_words([text]), 2) * (hash_rows(np.array([1])) | 1)
        ).tolist()
        expected = [min(hashes[start : start + 6]) for start in range(len(hashes) - 6)]
        assert list(enumerate(expected)) == [
            (window["anchor"] - window["lead"] + offset, window["min_hash"] % 2**64)
            for window in windows
            for offset in range(window["length"])
        ]


def test_shuffle_record_count_scales_with_documents_not_windows(spark, monkeypatch):
    counts = []
    original_store = window_collisions.store

    def store_spy(df, label):
        counts.extend(get_shuffle_record_counts(df))
        return original_store(df, label)

    monkeypatch.setattr(window_collisions, "store", store_spy)
    rows = [(doc_id, random_text(doc_id % 10, 2_000)) for doc_id in range(20)]
    assert_rows_equal(
        collect_ids_and_texts(remove_repeats(make_corpus(spark, rows))), rows[:10]
    )
    assert 0 < max(counts) <= len(rows)


def test_collisions_are_independent_of_blocks_and_shards(cluster_like, monkeypatch):
    base = random_words(0, 600)
    texts = [random_words(n + 1, 60) + base[17 * n :][: 10 * n] for n in range(30)]
    rows = [(n % 20, " ".join(words).encode()) for n, words in enumerate(texts)]
    rows += [
        (30, b"ho " * 90),
        (31, b"ho " * 70),
        (32, random_text(32, 900).encode()),
        (33, b""),
    ]
    docs = make_corpus(cluster_like, rows, "doc_id long, text binary").select(
        "doc_id", "text"
    )
    expected = list(
        map(tuple, window_collisions.colliding_passages(docs, MatchConfig()).collect())
    )
    assert {source_id for doc_id, source_id, *_ in expected if doc_id == 31} == {
        30,
        None,
    }
    monkeypatch.setattr(window_collisions, "_WINDOWS_PER_SHARD", 100)
    assert_rows_equal(
        window_collisions.colliding_passages(docs, MatchConfig()), expected
    )


def test_removes_later_duplicates_at_word_boundaries_and_keeps_short_matches(
    cluster_like,
):
    passage = random_text(1, 51)
    short_passage = random_text(2, 49)
    rows = [
        (1, f"{random_text(3, 600)} {passage} {random_text(4, 9)} {short_passage}"),
        (2, f"  Before:\n{passage.upper()}\n\nAfter.\n"),
        (3, passage),
        (4, f"{random_text(5, 70)} {short_passage} {random_text(6, 70)}"),
        (5, f"{passage} between {passage}"),
        (6, f"{random_text(7, 60)} " * 2),
    ]
    docs = make_corpus(cluster_like, rows)
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[0], (2, "  Before:\nAfter.\n"), rows[3], (5, "between "), rows[5]]
    assert_rows_equal(collect_ids_and_texts(deduped_df), expected)


def test_detects_duplicates_with_one_word_substituted_inserted_or_deleted(spark):
    rows = []
    for n in range(30):
        words = random_words(n, 80)
        edited = words[:40] + [["other"], [], ["other", words[40]]][n % 3] + words[41:]
        rows += [(n, " ".join(words)), (100 + n, " ".join(edited))]
    heavily_edited = [
        "other" if pos % 12 == 6 else w for pos, w in enumerate(random_words(0, 80))
    ]
    report = report_repeats(
        make_corpus(spark, [*rows, (200, " ".join(heavily_edited))])
    ).collect()
    assert {row.doc_id for row in report if row.text == ""} == set(range(100, 130))
    assert {row.doc_id for row in report if not row.n_removed_words} == {
        *range(30),
        200,
    }
    assert [row.doc_id for row in report if not row.has_repeats] == [200]


def test_long_passage_matches_when_its_min_length_passages_do_not(spark):
    rows, expected = [], set()
    # Shift the passage across the first page boundary of the source document.
    for n in range(24):
        words = random_words(n, 80)
        edited = words[:39] + ["new", "other", "words"][: 1 + n % 3] + words[41:]
        assert jaccard(words, edited) >= 0.8
        source = random_words(100 + n, 440 + 4 * n) + words + ["source"]
        duplicate = random_words(200 + n, 30) + edited + random_words(300 + n, 30)
        rows += [(n, " ".join(source)), (100 + n, " ".join(duplicate))]
        expected |= {(100 + n, 30 + pos) for pos in range(len(edited))}
    below_threshold = words[:37] + random_words(400, 6) + words[43:]
    assert jaccard(words, below_threshold) < 0.8
    rows.append((200, " ".join(below_threshold)))
    assert (
        assert_recall_and_precision(
            find_repeats(make_corpus(spark, rows)).collect(), rows
        )
        == expected
    )


def test_run_length_and_shingle_set_methods_find_same_long_passages(monkeypatch):
    def find_matches(seed: int) -> list[dict]:
        rng = np.random.default_rng(seed)
        source = hash_rows(np.arange(400))
        chunks = np.split(source, np.sort(rng.integers(400, size=6)))
        chunks.insert(rng.integers(6), chunks.pop(rng.integers(7)))
        edited = np.where(
            rng.random(400) < seed / 800, hash_rows(source), np.concatenate(chunks)
        )
        segments = long_passages.Segment(3, edited), long_passages.Segment(8, source)
        return list(
            long_passages.find_similar_passages(
                *segments, [5], rng.random(404) < 0.1, MatchConfig()
            )
        )

    run_length_matches = [find_matches(seed) for seed in range(200)]
    monkeypatch.setattr(long_passages, "_FEW_RUNS", 0)
    assert run_length_matches == [find_matches(seed) for seed in range(200)]
    assert {0, 1, 2, 3} <= set(map(len, run_length_matches))


def test_earlier_dissimilar_variants_and_fragments_do_not_mask_near_duplicates(
    cluster_like,
):
    texts, long_duplicate_ids = [], []
    for seed in range(10):
        base = random_words(seed, 55)
        texts += [
            mutate_words(base, *(20, 30, 10, 40, 25)[:n_edits]) for n_edits in range(6)
        ]
        long_passage = random_words(100 + seed, 80)
        for start in (0, 17, 34, 50):
            texts.append(
                random_words(1_000 + len(texts), 30) + long_passage[start : start + 30]
            )
        texts += [
            long_passage,
            mutate_words(long_passage, 25)[:55],
            mutate_words(long_passage, 39, 40),
        ]
        long_duplicate_ids.append(len(texts) - 1)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    actual = assert_recall_and_precision(
        find_repeats(make_corpus(cluster_like, rows)).collect(), rows
    )
    expected = find_near_duplicates(rows) | {
        (doc_id, pos) for doc_id in long_duplicate_ids for pos in range(80)
    }
    assert len(actual) == len(expected) == 10 * (6 * 55 + 80) and actual == expected


def test_documents_sharing_boilerplate_are_not_replicated_to_every_block(
    spark, monkeypatch, shuffled_sources
):
    monkeypatch.setattr(further_sources, "_BLOCK_BYTES", 2_000)
    base_texts = [random_words(0, 32) + random_words(seed, 23) for seed in range(1, 61)]
    texts = [
        mutate_words(base, *(36, 46)[:n_edits])
        for base in base_texts
        for n_edits in range(3)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    actual = assert_recall_and_precision(
        find_repeats(make_corpus(spark, rows)).collect(), rows
    )
    assert actual == {
        (doc_id, pos) for doc_id, _ in rows if doc_id % 3 for pos in range(55)
    }
    assert 0 < sum(shuffled_sources) <= sum(map(len, texts))


def test_large_near_duplicate_cluster_is_shuffled_in_batches(
    spark, monkeypatch, shuffled_sources
):
    sizes = {"_BLOCK_BYTES": 6_000, "_PART_BYTES": 16_000, "_LEAST_TURN_BYTES": 0}
    for name, size in sizes.items():
        monkeypatch.setattr(further_sources, name, size)
    texts = []
    for suffixes in product("abc", repeat=4):
        suffix_by_pos = dict(zip((10, 20, 30, 40), suffixes, strict=True))
        texts.append(
            [
                word + suffix_by_pos.get(pos, "")
                for pos, word in enumerate(random_words(0, 55))
            ]
        )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert_rows_equal(
        collect_ids_and_texts(remove_repeats(make_corpus(spark, rows))), rows[:1]
    )
    assert max(shuffled_sources) <= 2 * sum(map(len, texts)) < sum(shuffled_sources)


def test_finds_all_overlapping_exact_duplicates_without_false_positives(cluster_like):
    rng = random.Random(5)
    base = random_words(0, 1_500)
    rows = []
    # Short fragments have the lowest doc_ids, so they rank first for most min-hashes but never match.
    for doc_id in range(260):
        start, length = rng.randrange(1_400), (
            30 if doc_id < 200 else rng.randrange(50, 700)
        )
        words = [
            "edit" if rng.random() < 0.01 else w for w in base[start : start + length]
        ]
        rows.append(
            (doc_id, " ".join(random_words(doc_id + 1, rng.randrange(20, 90)) + words))
        )
    rows += [
        (300, "ho " * 200),
        (301, "hey " + "ho " * 70),
        (302, "a b " * 90),
        (303, "b a " * 40),
    ]
    repeated_words = [
        word for n, word in enumerate(base[:60]) for _ in range(3 + n % 17)
    ]
    rows += [
        (400 + n, " ".join(repeated_words[rng.randrange(500) :][: 50 + 3 * n]))
        for n in range(30)
    ]
    assert_recall_and_precision(
        find_repeats(make_corpus(cluster_like, rows)).collect(), rows
    )


def test_sample_report_removes_only_duplicate_passages(spark):
    repeats = find_repeats(
        queries.read_table(spark, sample_dir(), "documents")
    ).collect()
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    removed_positions = assert_recall_and_precision(repeats, rows)
    report = queries.repeated_passages(spark, sample_dir()).collect()
    assert sum(row.n_removed_words for row in report) == len(removed_positions)
    assert {row.doc_id: row.text.split() for row in report} == {
        doc_id: [
            word
            for pos, word in enumerate(text.split())
            if (doc_id, pos) not in removed_positions
        ]
        for doc_id, text in rows
    }


def test_edge_case_rows_and_empty_corpus_are_unchanged(spark):
    assert_rows_equal(
        collect_ids_and_texts(remove_repeats(make_corpus(spark, edge_case_rows()))),
        edge_case_rows(),
    )
    assert report_repeats(make_corpus(spark, [])).collect() == []


def test_rows_with_same_doc_id_are_deduplicated_independently(spark):
    passage = random_text(1, 60)
    other_passage = random_text(2, 70)
    unchanged_rows = [
        (1, passage),
        (1, other_passage),
        (2, random_text(3, 90)),
        (2, "own"),
        (2, None),
    ]
    duplicate_rows = [
        (2, f"own {passage}"),
        (2, f"own {passage}"),
        (2, f"{other_passage} and its own end"),
    ]
    expected = [*unchanged_rows, (2, "own "), (2, "own "), (2, "and its own end")]
    assert_rows_equal(
        collect_ids_and_texts(
            remove_repeats(make_corpus(spark, unchanged_rows + duplicate_rows))
        ),
        expected,
    )

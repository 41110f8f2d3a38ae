"""Test text metrics against a Python reference and the label model against ground truth."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shoplake.llm import queries
from shoplake.llm.label_model import fit_label_model
from shoplake.llm.quality_rules import drop_low_quality, score_quality
from shoplake.llm.text_measures import measure_texts
from tests.llm.corpus import (
    make_corpus,
    collect_ids_and_texts,
    edge_case_rows,
    random_text,
    sample_dir,
    sample_rows,
)
from tests.support import assert_rows_equal, make_df

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_metrics(text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    words = [word.decode() for word in text_bytes.split()]
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in text_bytes)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def labelled_texts(quality: int) -> list[tuple]:
    ids = {row["doc_id"] for row in sample_rows("labels") if row["quality"] == quality}
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    return [
        (doc_id, text)
        for doc_id, text in rows
        if doc_id in ids and not expected_base_metrics(text)[-1]
    ]


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n, random_text(n, n, 2)) for n in range(80)),
        (200, "a " * 9),
    ]
    expected = [(doc_id, *expected_base_metrics(text)) for doc_id, text in rows]
    assert_rows_equal(
        score_quality(make_corpus(spark, rows)).select(*BASE_COLUMNS, "base_failed"),
        expected,
    )
    assert score_quality(make_corpus(spark, [])).collect() == []


def test_sample_verdicts_match_held_out_labels(spark):
    verdicts = queries.quality_verdicts(spark, sample_dir()).collect()
    expected = [
        (row["doc_id"], *expected_base_metrics(row["text"]))
        for row in sample_rows("documents")
    ]
    assert_rows_equal([row[:7] for row in verdicts], expected)
    retained_ids = {row.doc_id for row in verdicts if row.kept}
    assert not any(row.kept and row.base_failed for row in verdicts)
    assert (
        retained_ids >= dict(labelled_texts(1)).keys()
        and not retained_ids & dict(labelled_texts(0)).keys()
    )


def test_high_quality_documents_are_retained_despite_negative_votes(spark):
    clean_rows = labelled_texts(1)
    rows = [
        *clean_rows,
        clean_rows[0],
        (None, clean_rows[1][1]),
        (5_000, clean_rows[2][1].replace(".", "")),
    ]
    docs = make_corpus(spark, [*rows, (5_001, None), (clean_rows[0][0], "too short")])
    assert score_quality(docs).filter("kept AND array_contains(votes, -1)").count() > 0
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(collect_ids_and_texts(filtered_df), rows)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    rows = []
    for _ in range(20_000):
        label = 1 if rng.random() < 0.7 else -1
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        rows.append((label, [vote if rng.random() < 0.8 else 0 for vote in votes]))
    votes_df = make_df(spark, rows, "truth int, votes array<int>")
    model = fit_label_model(votes_df, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    n_correct = votes_df.filter(
        (model.posterior(col("votes")) >= 0.5) == (col("truth") == 1)
    ).count()
    assert n_correct > sum((sum(votes) >= 0) == (label == 1) for label, votes in rows)


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    measure_texts(queries.read_table(spark, sample_dir(), "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

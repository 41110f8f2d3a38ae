"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import queries
from shoplake.llm.documents import labelled_sample
from shoplake.llm.ordinal import SparseRows, fit_ordinal
from shoplake.llm.quality_grades import fit_grader
from shoplake.llm.toxicity import fit_toxicity
from shoplake.llm.toxicity_features import FEATURES, Lexicon, build_feature_matrix
from tests.llm.corpus import (
    make_corpus,
    edge_case_rows,
    random_text,
    sample_dir,
    sample_rows,
)


def roc_auc(scores_and_labels: list[tuple]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def held_out_with_labels(results: list, label_col: str) -> list[tuple]:
    labels = {row["doc_id"]: row[label_col] for row in sample_rows("labels")}
    assert len(results) == len(sample_rows("documents"))
    return [
        (row, labels[row.doc_id])
        for row in results
        if row.held_out and row.doc_id in labels
    ]


def test_detects_toxic_documents_in_sample(spark):
    held_out = held_out_with_labels(
        queries.toxicity_scores(spark, sample_dir()).collect(), "toxic"
    )
    assert roc_auc([(row.score, label) for row, label in held_out]) > 0.9
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.93


def test_toxicity_model_learns_lexicon_calibrates_scores_and_handles_edge_cases(spark):
    # The insult is made up. 80% of texts with it are labelled toxic, as is one heavily duplicated text.
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(3_000):
        is_duplicate = doc_id < 40
        has_insult = doc_id % 5 == 0
        text = random_text(doc_id, 40, 200) + " grobnik" * has_insult
        rows.append((doc_id, "a harmless daisy" if is_duplicate else text))
        labels.append((doc_id, int(is_duplicate or has_insult and rng.random() < 0.8)))
    labels += [(None, 1), (50, None), (51, 7), (9_999, 1), labels[0]]
    model = fit_toxicity(
        make_corpus(spark, rows), make_corpus(spark, labels, "doc_id long, toxic int")
    )
    assert {"grobnik", "daisy"} & set(model.lexicon.terms.to_pylist()) == {"grobnik"}
    assert sum(model.importances().values()) == pytest.approx(1)

    def mean_score(suffix: str) -> float:
        unseen_rows = [
            (n, f"{random_text(n, 40, 200)} {suffix}") for n in range(5_000, 5_100)
        ]
        return np.mean(
            [
                row.score
                for row in model.score(make_corpus(spark, unseen_rows)).collect()
            ]
        )

    assert mean_score("grobnik") == pytest.approx(0.8, abs=0.1)
    assert mean_score("gr0bn1k") > 0.6 and mean_score("") < 0.05
    results = model.score(make_corpus(spark, edge_case_rows())).collect()
    assert len(results) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in results
    )
    assert model.score(make_corpus(spark, [])).collect() == []


def test_features_capture_targeting_all_caps_and_obfuscation():
    # Synthetic examples of abusive text.
    texts = ["YOU are an 1d idi0t!!", "idiot", "you", "", "a looooser"]
    batch = pa.record_batch({"text": texts, "fold": [0] * len(texts)})
    matrix = build_feature_matrix(batch, Lexicon(pa.array(["an"]), np.array([[0.5]])))
    features = dict(zip(FEATURES, matrix.T.tolist(), strict=True))
    assert features["insult_density"] == [0.2, 1, 0, 0, 0.5]
    assert features["word_density"] == [0.1, 0, 0, 0, 0]
    assert features["aim_closeness"] == [0.25, 0, 0, 0, 0]
    assert features["obfuscated_abuse_rate"] == [0.2, 0, 0, 0, 0.5]
    assert (
        features["shouted_rate"][0] == 0.2 and features["exclamation_rate"][0] == 2 / 21
    )
    assert not matrix[3].any()


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1)], 1)])
def test_scores_fall_back_to_base_rate_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = make_corpus(spark, [(1, "a"), (2, None)])
    model = fit_toxicity(docs_df, make_corpus(spark, labels, "doc_id long, toxic int"))
    assert [row.score for row in model.score(docs_df).collect()] == [score, score]


def test_low_quality_documents_in_sample_get_lowest_grades(spark):
    held_out = held_out_with_labels(
        queries.quality_grades(spark, sample_dir()).collect(), "quality"
    )
    assert roc_auc([(row.expected_grade, label) for row, label in held_out]) > 0.99
    assert np.mean([row.selected == label for row, label in held_out]) > 0.97


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.5, 0.2, 2.0]
    features = rng.normal(size=(30_000, 3))
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.tile(range(3), len(features)), features.ravel(), np.arange(0, 90_001, 3)
    )
    model = fit_ordinal(rows, np.array([1, 2, 4, 5])[ranks], width=3, penalty=0.01)
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.06
    )
    assert (np.diff(model.tails(rows)) <= 0).all()


def test_grader_handles_edge_cases_and_does_not_select_blank_texts(spark):
    rows = [
        (n, f"{random_text(n, 20, 50)} {['bad', 'fair', 'fine'][n % 3]}")
        for n in range(300)
    ]
    grades = [*((n, n % 3) for n in range(270)), (None, 1), (280, None), (0, 0)]
    grader = fit_grader(
        make_corpus(spark, rows), make_corpus(spark, grades, "doc_id long, grade int")
    )
    unseen_df = make_corpus(spark, [*rows[270:], (300, None), (301, " ")])
    assert {row.doc_id for row in grader.select(unseen_df, 2).collect()} == set(
        range(272, 300, 3)
    )
    assert (
        grader.select(unseen_df, 0).count() == 30
        and grader.select(unseen_df, 3).count() == 0
    )
    results = grader.grade(make_corpus(spark, edge_case_rows()), 1).collect()
    assert len(results) == len(edge_case_rows()) and all(
        0 <= row.expected_grade <= 2 for row in results
    )


def test_grades_default_to_zero_without_labels(spark):
    grader = fit_grader(
        make_corpus(spark, []), make_corpus(spark, [], "doc_id long, grade int")
    )
    assert grader.grade(make_corpus(spark, [(1, "a")]), 1).first().expected_grade == 0
    assert grader.grade(make_corpus(spark, []), 1).collect() == []


def test_training_sample_respects_size_limit(spark):
    docs_df = make_corpus(spark, [(n, "text") for n in range(0, 200, 2)] * 2)
    labels_df = make_corpus(
        spark, [(n, 1) for n in range(200)], "doc_id long, toxic int"
    )
    assert labelled_sample(docs_df, labels_df, "toxic", 30).count() == 30

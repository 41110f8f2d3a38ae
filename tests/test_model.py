"""Tests for training, scoring and the model registry, using an exact reference model."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation, Row
from pyspark.sql.functions import count

from shoplake.ml import metrics, promotion, queries, scoring, training, tuning
from shoplake.ml.features import select_labelled_rows
from shoplake.ml.model import ChurnModel
from shoplake.ml.preprocessing import Preprocessing, CategoricalFeature
from shoplake.ml.registry import ModelRegistry, read_run_log
from shoplake.ml.sql import LABELLED_ROWS, REQUEST_RECORDS
from shoplake.plans.queries import promote_churn_model
from shoplake.schemas import FEATURES, SILVER_KEY, SILVER_SCHEMA
from shoplake.silver.sql import CURRENT_CUSTOMERS, UPSERTED_SILVER
from shoplake.streaming.queries import stream_churn_scores
from shoplake.streaming.sql import LATEST_CUSTOMERS
from tests.exact_model import ReferenceModel, roc_auc, is_finite, get_labels
from tests.support import (
    assert_rows_equal,
    index_by_key,
    customer,
    make_df,
    silver,
    write_rows,
)

RECORD_KEY = ("request_id", "record_no")
REGULARIZATION_STRENGTHS = (0.01, 0.1, 1)


def assert_scores_are_optimal(scored, inputs, key_cols, reference):
    actual = index_by_key(scored, *key_cols)
    assert actual.keys() == index_by_key(inputs, *key_cols).keys()
    probabilities = np.array(
        [actual[k].churn_probability for k in index_by_key(inputs, *key_cols)]
    )
    assert np.abs(probabilities - reference.probabilities(inputs)).mean() < 0.003


def compute_metrics(predictions):
    y_true = get_labels(predictions)
    y_pred = np.array([row.prediction for row in predictions])
    scores = np.array([row.churn_probability for row in predictions])
    return {
        "test_rows": len(predictions),
        "accuracy": (y_true == y_pred).mean(),
        "f1": 2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1),
        "roc_auc": roc_auc(scores, y_true) if len(set(y_true)) == 2 else None,
    }


@pytest.fixture(scope="module")
def holdout(spark, sample):
    """Return predictions for the sample dataset, indexed by silver key."""
    return index_by_key(
        queries.holdout_predictions(spark, sample.path).collect(), *SILVER_KEY
    )


def test_weights_minimize_objective(spark, tables):
    reference = ReferenceModel(tables.rows(LABELLED_ROWS))
    terms = index_by_key(
        queries.churn_coefficients(spark, tables.path).collect(), "feature", "category"
    )
    assert list(terms) == reference.terms
    weights = np.array([term.weight for term in terms.values()])
    assert reference.objective(weights) <= 1.0002 * reference.objective(
        reference.weights
    )
    rows_per_term = [len(reference.labels)] * 5 + reference.design[:, 5:].sum(
        axis=0
    ).tolist()
    assert [term.support_rows for term in terms.values()] == rows_per_term


@pytest.mark.parametrize(
    ("query", "tables"),
    [(queries.score_requests, "awkward"), (stream_churn_scores, "sample")],
    indirect=["tables"],
)
def test_scores_each_request_record_once(spark, tables, query):
    scored = query(spark, tables.path).collect()
    reference = ReferenceModel(tables.rows(LABELLED_ROWS))
    assert_scores_are_optimal(
        scored, tables.rows(REQUEST_RECORDS), RECORD_KEY, reference
    )
    assert all(row.prediction == (row.churn_probability > 0.5) for row in scored)


def test_scores_single_json_payload(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    rows = [customer(n) for n in range(30)]
    training.register_final_model(silver(spark, rows), registry)
    records = [customer(40, country="Elsewhere"), dict.fromkeys(FEATURES)]
    scored = scoring.answer_payload(
        json.dumps({"dataframe_records": records}), registry
    ).collect()
    expected = ReferenceModel(rows).probabilities(records)
    assert [row.churn_probability for row in scored] == pytest.approx(
        expected, abs=0.003
    )


def test_feature_effect_is_log_odds_change_from_baseline(spark, awkward):
    reference = ReferenceModel(awkward.rows(LABELLED_ROWS))
    records = awkward.rows(REQUEST_RECORDS)
    explained = queries.explain_scores(spark, awkward.path).collect()
    assert_scores_are_optimal(explained, records, RECORD_KEY, reference)

    actual = index_by_key(explained, *RECORD_KEY)
    for name in FEATURES:
        perturbed = [reference.fills | {name: record[name]} for record in records]
        expected = reference.log_odds(perturbed) - reference.log_odds([reference.fills])
        effects = [
            actual[key][f"{name}_effect"] for key in index_by_key(records, *RECORD_KEY)
        ]
        assert effects == pytest.approx(expected, abs=0.01)


def test_holdout_metrics_use_model_fit_on_training_split_only(spark, sample, holdout):
    labelled = index_by_key(sample.rows(LABELLED_ROWS), *SILVER_KEY)
    train = [row for key, row in labelled.items() if holdout[key].split_name == "train"]
    assert_scores_are_optimal(
        holdout.values(), labelled.values(), SILVER_KEY, ReferenceModel(train)
    )

    test = [row for row in holdout.values() if row.split_name == "test"]
    expected = {"train_rows": len(train), **compute_metrics(test)}
    assert queries.train_churn_model(
        spark, sample.path
    ).first().asDict() == pytest.approx(expected)
    assert expected["roc_auc"] > 0.65


def test_holdout_metrics_are_computed_per_country(spark, sample, holdout):
    rows_by_country = {}
    for key, row in index_by_key(sample.rows(LABELLED_ROWS), *SILVER_KEY).items():
        if holdout[key].split_name == "test":
            rows_by_country.setdefault(row["country"], []).append(holdout[key])
    report = queries.holdout_metrics_by_country(spark, sample.path).collect()
    assert len(report) == len(rows_by_country)
    for row in report:
        expected = {
            "country": row.country,
            **compute_metrics(rows_by_country[row.country]),
        }
        assert row.asDict() == pytest.approx(expected)


def test_split_holds_out_20_percent_of_each_class_without_bias(spark, large_sample):
    rows = queries.stratified_split(spark, large_sample.path).collect()
    labelled = large_sample.rows(LABELLED_ROWS)
    assert (
        index_by_key(rows, *SILVER_KEY).keys()
        == index_by_key(labelled, *SILVER_KEY).keys()
    )
    test_sizes = {
        label: (size + 2) // 5
        for label, size in Counter(row.churn for row in rows).items()
    }
    assert Counter(row.churn for row in rows if row.split_name == "test") == test_sizes
    assert all(row.class_test_rows == test_sizes[row.churn] for row in rows)
    for column in SILVER_KEY:
        lower_half = sorted(rows, key=lambda row: row[column] or 0)[: len(rows) // 2]
        test_fraction = np.mean([row.split_name == "test" for row in lower_half])
        assert test_fraction == pytest.approx(0.2, abs=0.02)


def test_cross_validation_matches_reference_models(spark, sample):
    labelled = sample.rows(LABELLED_ROWS)
    report = queries.tune_regularization(spark, sample.path).collect()
    expected_keys = {
        (c, fold_no) for c in REGULARIZATION_STRENGTHS for fold_no in range(3)
    }
    assert index_by_key(report, "c_value", "fold_no").keys() == expected_keys
    for row in report:
        test = [r for r in labelled if r["customer_id"] % 3 == row.fold_no]
        train = [r for r in labelled if r["customer_id"] % 3 != row.fold_no]
        scores = ReferenceModel(train, row.c_value).probabilities(test)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.roc_auc == pytest.approx(
            roc_auc(scores, get_labels(test)), abs=0.003
        )
    best_c = max(
        REGULARIZATION_STRENGTHS,
        key=lambda c: sum(row.roc_auc for row in report if row.c_value == c),
    )
    assert all(row.is_best == (row.c_value == best_c) for row in report)


def test_cross_validation_auc_is_null_when_class_is_missing(spark):
    df = silver(
        spark, [customer(0, churn=1), customer(3, churn=0), customer(-1, churn=0)]
    )
    assert_rows_equal(
        tuning.cross_validate(df, [1.0]),
        [
            (1.0, 0, 1, 2, None, False),
            (1.0, 1, 3, 0, None, False),
            (1.0, 2, 2, 1, None, False),
        ],
    )


def test_lift_deciles_match_reference_model(spark, sample):
    labelled = sample.rows(LABELLED_ROWS)
    scores = np.sort(ReferenceModel(labelled).probabilities(labelled))[::-1]
    y_true = get_labels(labelled)
    row_deciles = 1 + 10 * np.arange(len(scores)) // len(scores)
    deciles = sorted(queries.churn_lift_deciles(spark, sample.path).collect())
    assert [row.row_count for row in deciles] == np.bincount(row_deciles)[1:].tolist()
    assert sum(row.churned_rows for row in deciles) == y_true.sum()
    for row in deciles:
        mean_score = scores[row_deciles == row.decile].mean()
        assert row.mean_probability == pytest.approx(mean_score, abs=0.003)
        assert row.lift == pytest.approx(
            row.churned_rows / row.row_count / y_true.mean()
        )


def test_tied_scores_are_split_evenly_across_deciles(cluster_like):
    schema = "customer_id bigint, ts_ms bigint, churn int, churn_probability double"
    scored_df = make_df(
        cluster_like, [(n, None, n % 2, 0.1) for n in range(70)], schema
    )
    deciles_df = metrics.risk_deciles(scored_df).select(
        "decile", "row_count", "mean_probability"
    )
    assert sorted(deciles_df.collect()) == [(decile, 7, 0.1) for decile in range(1, 11)]


def test_spend_at_risk_covers_current_non_churned_customers(spark, awkward):
    customers = [row for row in awkward.rows(CURRENT_CUSTOMERS) if row["churn"] != 1]
    scored = queries.revenue_at_risk(spark, awkward.path).collect()
    reference = ReferenceModel(awkward.rows(LABELLED_ROWS))
    assert_scores_are_optimal(scored, customers, ["customer_id"], reference)
    for (customer_id,), row in index_by_key(scored, "customer_id").items():
        (current,) = (c for c in customers if c["customer_id"] == customer_id)
        if is_finite(current["total_orders"]) and is_finite(current["avg_order_value"]):
            assert (
                row.past_spend == current["total_orders"] * current["avg_order_value"]
            )
            assert row.spend_at_risk == row.past_spend * row.churn_probability
        else:
            assert (row.past_spend, row.spend_at_risk) == (None, None)


def test_retraining_logs_both_versions(spark, sample):
    entries = queries.retrain_and_register(spark, sample.path).collect()
    log = index_by_key(entries, "model_version", "entry_name")
    names = ("model_type", "features", "accuracy", "f1", "roc_auc")
    assert log.keys() == {(version, name) for version in (1, 2) for name in names}
    features = "age,country,gender,annual_income_usd,total_orders,avg_order_value"
    assert log[1, "features"].text_value == features
    assert abs(log[1, "roc_auc"].metric_value - log[2, "roc_auc"].metric_value) <= 0.005
    assert len({entry.run_id for entry in entries}) == 2
    for entry in entries:
        assert entry[2:5] == (
            "CustomerChurnModel",
            "customers_churn",
            "logreg_customers_churn",
        )
        assert entry.is_latest == (entry.model_version == 2)
        is_param = entry.entry_kind == "param"
        assert (
            is_param == (entry.metric_value is None) == (entry.text_value is not None)
        )


def test_registry_keeps_all_versions_and_excludes_failed_runs(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    df = silver(spark, [customer(n, churn=int(n > 24)) for n in range(50)])
    with pytest.raises(ValueError, match="no churn column"):
        training.train_and_register(df.drop("churn"), registry)
    with pytest.raises(ValueError, match="both churned and active"):
        training.train_and_register(df.filter("churn = 1"), registry)
    with pytest.raises(LookupError):
        registry.load()

    run = training.train_and_register(df.select("age", "churn"), registry)
    assert (run.model_version, run.train_rows, run.test_rows, run.roc_auc) == (
        1,
        40,
        10,
        1.0,
    )
    # A registration interrupted before writing its run ID consumes a version number but is not listed.
    (tmp_path / "models" / registry.model_name / "2").touch()
    assert (
        training.register_final_model(
            df.select("age", "total_orders", "churn"), registry
        )
        == 3
    )
    assert registry.versions() == [1, 3]
    assert [len(registry.load(version).weights) for version in (1, None)] == [1, 2]
    assert [entry.model_version for entry in read_run_log(registry).collect()] == [
        3
    ] * 2 + [1] * 5


def test_saved_model_preserves_special_characters_in_fill_value(spark, tmp_path):
    # Synthetic value combining SQL syntax, variable substitution and escape characters.
    fill_value = "'); ${spark.master} \" \\"
    rows = [
        customer(n, country=fill_value if n % 2 else None, gender=None, age=None)
        for n in range(6)
    ]
    labelled_df = select_labelled_rows(silver(spark, rows))
    model = ChurnModel.fit(labelled_df)
    fitted = model.preprocessing
    assert (fitted.medians["age"], fitted.texts) == (
        0.0,
        {"country": CategoricalFeature(1, fill_value, 0)},
    )
    assert fitted.fill(labelled_df).filter("country_slot != 0").isEmpty()
    model.save(spark, str(tmp_path))
    loaded = ChurnModel.load(spark, str(tmp_path))
    assert loaded.preprocessing.texts == fitted.texts
    assert_rows_equal(loaded.terms(), model.terms().collect())
    assert_rows_equal(loaded.score(labelled_df), model.score(labelled_df).collect())


def test_model_scores_in_session_with_observed_metrics(spark):
    # A session with observed metrics is not serializable, and the built-in Spark ML model
    # would capture it in the task closure.
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    labelled_df = select_labelled_rows(silver(session, map(customer, range(6))))
    assert (
        len(ChurnModel.fit(labelled_df).score(labelled_df.repartition(2)).collect())
        == 6
    )


def test_preprocessing_supports_high_cardinality_features(spark):
    df = spark.range(510_000).selectExpr(
        "lpad(id, 6, '0') AS country", "id % 2 AS churn"
    )
    fitted = Preprocessing.fit(df)
    assert fitted.texts == {"country": CategoricalFeature(510_000, "000000", 0)}
    assert fitted.fill(df).filter("country_slot != int(country)").isEmpty()


@pytest.mark.parametrize(
    ("feature", "value"),
    [
        ("annual_income_usd", 1e9 - 1),
        ("annual_income_usd", 1e12),
        ("total_orders", 2**31 - 1),
    ],
)
def test_fit_converges_with_extreme_outlier(
    spark, large_sample, tmp_path, feature, value
):
    rows = [*large_sample.rows(LABELLED_ROWS), customer(0, churn=0, **{feature: value})]
    write_rows(tmp_path / "silver.parquet", rows, SILVER_SCHEMA)
    labelled_df = select_labelled_rows(spark.read.parquet(str(tmp_path)))
    reference = ReferenceModel(rows)
    model = ChurnModel.fit(labelled_df)
    weights = np.array([model.intercept, *model.weights])
    assert model.converged
    assert reference.objective(weights) <= 1.0001 * reference.objective(
        reference.weights
    )


def test_fit_reports_non_convergence(spark, sample, monkeypatch, caplog):
    monkeypatch.setattr("shoplake.ml.model.MAX_ITERATIONS", 1)
    assert not ChurnModel.fit(
        select_labelled_rows(silver(spark, sample.rows(LABELLED_ROWS)))
    ).converged
    assert "has not converged" in caplog.text


def test_promotion_evaluates_both_versions_on_latest_customers(spark, sample):
    eval_rows = [row for row in sample.rows(LATEST_CUSTOMERS) if row["churn"] in (0, 1)]
    champion, challenger = sorted(promote_churn_model(spark, sample.path).collect())
    for version, train_sql in (
        (champion, LABELLED_ROWS),
        (challenger, UPSERTED_SILVER),
    ):
        train = [row for row in sample.rows(train_sql) if row["churn"] in (0, 1)]
        scored = zip(
            eval_rows, ReferenceModel(train).probabilities(eval_rows), strict=True
        )
        expected = [
            Row(churn=r["churn"], churn_probability=p, prediction=p > 0.5)
            for r, p in scored
        ]
        assert version[1:4] == ("RetentionModel", "retention_review", len(train))
        assert version[4:8] == pytest.approx(
            tuple(compute_metrics(expected).values()), abs=0.005
        )
    is_better = challenger.roc_auc > champion.roc_auc
    assert (champion.is_serving, challenger.is_serving) == (not is_better, is_better)


def test_promotes_challenger_only_if_strictly_better(spark, tmp_path):
    def make_churn_df(churned_ages):
        rows = [customer(n, age=n, churn=int(n in churned_ages)) for n in range(20)]
        return silver(spark, rows).select("age", "churn")

    def run_promotion(train_df, eval_df):
        report = sorted(
            promotion.retrain_and_promote(train_df, eval_df, registry).collect()
        )
        return [(row.model_version, row.roc_auc, row.is_serving) for row in report]

    registry = ModelRegistry(spark, str(tmp_path))
    young_churn_df = make_churn_df(range(10))
    old_churn_df = make_churn_df(range(10, 20))
    training.register_final_model(young_churn_df, registry)
    assert run_promotion(young_churn_df, young_churn_df) == [
        (1, 1.0, True),
        (2, 1.0, False),
    ]
    assert run_promotion(old_churn_df, old_churn_df.limit(0)) == [
        (1, None, True),
        (3, None, False),
    ]
    with pytest.raises(ValueError, match="both churned and active"):
        run_promotion(make_churn_df([]), old_churn_df)
    assert registry.load().weights[0] < 0
    assert run_promotion(old_churn_df, old_churn_df) == [
        (1, 0.0, False),
        (4, 1.0, True),
    ]
    assert registry.load().weights[0] > 0


def test_metrics_handle_single_class(spark):
    scored_df = make_df(
        spark, [(0, 0.1), (0, 0.5)], "churn int, churn_probability double"
    )
    assert_rows_equal(metrics.measure(scored_df), [(2, 1.0, 0.0, None)])

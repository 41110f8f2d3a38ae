"""ML job entry points. Jobs read a folder of input tables and write to a new run folder."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shoplake.ml import (
    diagnostics,
    features,
    preprocessing,
    scoring,
    segments,
    training,
    tuning,
)
from shoplake.ml.registry import ModelRegistry
from shoplake.schemas import LABEL, SILVER_KEY
from shoplake.sources.inputs import Inputs
from shoplake.sources.literals import literal_df
from shoplake.sources.scratch import new_scratch_path


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features and label of every labelled silver row."""
    silver = Inputs(spark, data_dir).stored_silver()
    return features.export_training_frame(silver, new_scratch_path(spark, "frame"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets and return each labelled row's split assignment."""
    split_df = features.store_split(
        Inputs(spark, data_dir).silver(), new_scratch_path(spark, "split")
    )
    return split_df.select(*SILVER_KEY, LABEL, "split_name", "class_test_rows")


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation value for each feature."""
    return preprocessing.fill_values(Inputs(spark, data_dir).silver())


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every scoring record as a feature vector."""
    inputs = Inputs(spark, data_dir)
    return preprocessing.encode_records(
        inputs.read("scoring_requests"), inputs.silver()
    )


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and register the churn model, and return its holdout metrics."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    result = training.train_and_register(
        Inputs(spark, data_dir).stored_silver(), registry
    )
    return literal_df(spark, [asdict(result)], training.RESULT_SCHEMA)


def retrain_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register two model versions in a new registry, and return their run log."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    silver = Inputs(spark, data_dir).stored_silver()
    for _ in range(2):
        training.train_and_register(silver, registry)
    return registry.run_log().drop("logged_at")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the prediction and split assignment for every labelled row."""
    silver = Inputs(spark, data_dir).silver()
    return training.store_holdout_predictions(
        silver, new_scratch_path(spark, "predictions")
    )


def holdout_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy, F1 and ROC AUC per country."""
    return training.holdout_by_country(Inputs(spark, data_dir).silver())


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated ROC AUC for three regularization strengths."""
    return tuning.cross_validate(Inputs(spark, data_dir).silver())


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the model, then score all requests with the registered version."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read("scoring_requests")
    table_path = new_scratch_path(spark, "predictions")
    return scoring.answer_requests(requests, trained_registry(inputs), table_path)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability and feature contributions for every scoring record."""
    inputs = Inputs(spark, data_dir)
    return scoring.explain_requests(
        inputs.read("scoring_requests"), trained_registry(inputs)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring records against the silver value rules, then write and return the report."""
    requests = Inputs(spark, data_dir).read("scoring_requests")
    return scoring.check_requests(requests, new_scratch_path(spark, "report")).drop(
        "parameters"
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each active customer's churn probability and spend at risk."""
    silver = Inputs(spark, data_dir).silver()
    return scoring.publish_spend_at_risk(silver, new_scratch_path(spark, "scores"))


def churn_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient of every term in the churn model."""
    return training.model_weights(Inputs(spark, data_dir).silver())


def churn_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn in each risk decile."""
    return training.lift_by_decile(Inputs(spark, data_dir).silver())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current customers to one of five segments."""
    return segments.segment_customers(Inputs(spark, data_dir).silver())


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and customers for each churn label value."""
    return diagnostics.label_classes(Inputs(spark, data_dir).silver())


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature."""
    return diagnostics.single_feature_auc(Inputs(spark, data_dir).silver())


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy and F1 for every single-feature threshold."""
    return diagnostics.cutoff_rules(Inputs(spark, data_dir).silver())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and the scoring requests."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.drift(inputs.silver(), inputs.read("scoring_requests"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each numeric feature per country."""
    return diagnostics.quantiles_by_country(Inputs(spark, data_dir).silver())


def trained_registry(inputs: Inputs) -> ModelRegistry:
    """Create a registry containing one model trained on all labelled silver rows."""
    registry = ModelRegistry(inputs.spark, new_scratch_path(inputs.spark, "registry"))
    training.register_final_model(inputs.silver(), registry)
    return registry

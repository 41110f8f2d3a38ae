"""Churn model training, with a holdout set or on all labelled rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoplake.ml.features import (
    IS_TEST,
    IS_TRAIN,
    feature_columns,
    select_labelled_rows,
    split_labelled,
)
from shoplake.ml.metrics import measure, risk_deciles
from shoplake.ml.model import ChurnModel
from shoplake.ml.registry import ModelRegistry
from shoplake.schemas import LABEL, SILVER_KEY, Silver, StoredSilver
from shoplake.sources.tables import replace_table

RESULT_SCHEMA = (
    "train_rows bigint, test_rows bigint, accuracy double, f1 double, roc_auc double"
)


@dataclass(frozen=True)
class TrainingResult:
    """The registered model version, row counts and holdout metrics of a training run."""

    model_version: int
    train_rows: int
    test_rows: int
    accuracy: float | None
    f1: float
    roc_auc: float | None


def train_and_register(
    silver: StoredSilver, registry: ModelRegistry, as_candidate: bool = False
) -> TrainingResult:
    """Train the churn model, evaluate it on a stratified holdout, and register a new version.

    The new version is served immediately unless `as_candidate` is set.
    """
    model, scored_df = _fit_with_holdout(silver)
    metrics = measure(scored_df.filter(IS_TEST)).first().asDict()
    test_rows = metrics.pop("test_rows")
    version = registry.register(model, _run_parameters(silver), metrics, as_candidate)
    return TrainingResult(version, model.preprocessing.row_count, test_rows, **metrics)


def register_final_model(
    silver: StoredSilver, registry: ModelRegistry, as_candidate: bool = False
) -> int:
    """Train on all labelled rows, without a holdout, and return the registered version."""
    model = ChurnModel.fit(select_labelled_rows(silver))
    return registry.register(model, _run_parameters(silver), {}, as_candidate)


def store_holdout_predictions(silver: Silver, table_path: str) -> DataFrame:
    """Write each labelled row's prediction and train/test assignment for error analysis."""
    _, scored_df = _fit_with_holdout(silver)
    predictions_df = scored_df.select(
        *SILVER_KEY, LABEL, "split_name", "churn_probability", "prediction"
    )
    return replace_table(predictions_df, table_path)


def holdout_by_country(silver: Silver) -> DataFrame:
    """Compute holdout metrics per country, since overall metrics can hide a weak segment."""
    _, scored_df = _fit_with_holdout(silver)
    return measure(scored_df.filter(IS_TEST), "country")


def model_weights(silver: Silver) -> DataFrame:
    """Fit the model on all labelled rows and return each weight with its supporting row count."""
    return ChurnModel.fit(select_labelled_rows(silver)).terms()


def lift_by_decile(silver: Silver) -> DataFrame:
    """Fit the model on all labelled rows and return its lift and calibration by risk decile."""
    labelled_df = select_labelled_rows(silver)
    return risk_deciles(ChurnModel.fit(labelled_df).score(labelled_df))


def _fit_with_holdout(silver: DataFrame) -> tuple[ChurnModel, DataFrame]:
    """Fit on the training split only, and return the model and the scored train and test rows."""
    split_df = split_labelled(silver)
    model = ChurnModel.fit(split_df.filter(IS_TRAIN))
    return model, model.score(split_df)


def _run_parameters(silver: DataFrame) -> dict[str, str]:
    return {
        "model_type": "LogisticRegression",
        "features": ",".join(feature_columns(silver)),
    }

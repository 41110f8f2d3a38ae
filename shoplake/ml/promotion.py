"""Retrain the churn model and promote the candidate only if it outperforms the serving version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, when

from shoplake.ml.features import select_labelled_rows
from shoplake.ml.metrics import measure
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.training import register_final_model
from shoplake.schemas import LatestCustomers, StoredSilver

_COUNTS = ("train_rows", "test_rows")
_METRICS = ("accuracy", "f1", "roc_auc")
# Distinguishes comparison metrics from a version's own holdout metrics in the run log.
_LOG_PREFIX = "comparison_"


def retrain_and_promote(
    silver: StoredSilver, later_customers: LatestCustomers, registry: ModelRegistry
) -> DataFrame:
    """Train a candidate on silver and promote it if its ROC AUC is strictly higher.

    The serving version and the candidate are both loaded from the registry and evaluated on the
    labelled rows of `later_customers`. Promotion follows evaluation and logging, so a failure
    leaves the serving version unchanged. Returns both versions' logged metrics, with `is_serving`.
    """
    serving = registry.serving_version()
    candidate = register_final_model(silver, registry, as_candidate=True)
    test_df = select_labelled_rows(later_customers)
    serving_auc, candidate_auc = (
        _evaluate_version(registry, v, test_df) for v in (serving, candidate)
    )
    if candidate_auc is not None and candidate_auc > serving_auc:
        registry.serve(candidate)
    return _build_comparison_report(registry).filter(
        col("model_version").isin(serving, candidate)
    )


def _evaluate_version(
    registry: ModelRegistry, version: int, test_df: DataFrame
) -> float | None:
    """Evaluate a model version on `test_df`, log its metrics and return its ROC AUC."""
    model = registry.load(version)
    metrics = measure(model.score(test_df)).first().asDict()
    if not metrics["test_rows"]:
        metrics |= dict.fromkeys(_METRICS)
    metrics["train_rows"] = model.preprocessing.row_count
    registry.log_metrics(
        version, {_LOG_PREFIX + name: value for name, value in metrics.items()}
    )
    return metrics["roc_auc"]


def _build_comparison_report(registry: ModelRegistry) -> DataFrame:
    def get_latest_metric(name: str, sql_type: str) -> Column:
        logged_at = when(col("entry_name") == _LOG_PREFIX + name, col("logged_at"))
        return max_by("metric_value", logged_at).cast(sql_type).alias(name)

    names = [
        min_by(name, "logged_at").alias(name) for name in ("model_name", "experiment")
    ]
    counts = [get_latest_metric(name, "bigint") for name in _COUNTS]
    metrics = [get_latest_metric(name, "double") for name in _METRICS]
    report_df = (
        registry.run_log().groupBy("model_version").agg(*names, *counts, *metrics)
    )
    return report_df.withColumn(
        "is_serving", col("model_version") == registry.serving_version()
    )

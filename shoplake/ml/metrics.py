"""Exact evaluation metrics for model predictions on labelled data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, xxhash64

from shoplake.ml.model import THRESHOLD
from shoplake.operators.ordered import with_running_aggregates
from shoplake.operators.ranking import class_counts_by_score, roc_auc
from shoplake.schemas import LABEL, SILVER_KEY


def measure(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `test_rows`, `accuracy`, churn-class `f1` (0 if undefined) and exact `roc_auc`."""
    predicts_churn = f"churn_probability > {THRESHOLD}"
    return (
        class_counts_by_score(scored_df, group_cols, "churn_probability", LABEL)
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(positives + negatives), 0) AS test_rows"),
            expr(f"sum(if({predicts_churn}, positives, 0)) AS hits"),
            expr(f"sum(if({predicts_churn}, negatives, positives)) AS errors"),
            roc_auc().alias("roc_auc"),
        )
        .selectExpr(
            *group_cols,
            "test_rows",
            "try_divide(test_rows - errors, test_rows) AS accuracy",
            "coalesce(try_divide(2 * hits, 2 * hits + errors), 0) AS f1",
            "roc_auc",
        )
    )


def risk_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute churn rate and lift per decile of scored silver rows, by descending probability.

    Ties are broken by a hash of the key, so any number of tied rows can be split across tasks.
    """
    risk = col("churn_probability")
    sortable_df = scored_df.select(
        risk,
        LABEL,
        (-risk).alias("safety"),
        xxhash64(*SILVER_KEY).alias("draw"),
        lit(1).alias("row"),
    )
    # Clamp to [min, max]: rounding can push a mean of equal values above the previous decile's.
    mean_risk = greatest(least(avg(risk), F.max(risk)), F.min(risk))
    return (
        with_running_aggregates(
            sortable_df, [], ["safety", "draw"], sums=["row", LABEL]
        )
        .groupBy(expr("int(1 + 10 * row_before DIV row_total) AS decile"))
        .agg(
            count("*").alias("row_count"),
            mean_risk.alias("mean_probability"),
            F.sum(LABEL).alias("churned_rows"),
            avg(LABEL).alias("churn_rate"),
            expr(f"try_divide(avg({LABEL}), max({LABEL}_total / row_total)) AS lift"),
        )
    )

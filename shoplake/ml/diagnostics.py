"""Pre-training diagnostics for the label and features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoplake.functions.values import finite
from shoplake.ml.features import (
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    distinct_request_records,
    unpivot_features,
    add_missing_feature_rows,
    select_labelled_rows,
)
from shoplake.operators.ordered import with_running_aggregates
from shoplake.operators.ranking import class_counts_by_score, roc_auc
from shoplake.schemas import FEATURES, LABEL, Requests, Silver

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

_DRIFT_COUNTS = {
    "train_present": "if(present, train, 0)",
    "train_missing": "if(present, 0, train)",
    "request_present": "if(present, asked, 0)",
    "request_missing": "if(present, 0, asked)",
}


def label_classes(silver: Silver) -> DataFrame:
    """Report the label's class balance, and whether stratification and a ranking metric apply."""
    label_stats = silver.agg(
        struct(count(LABEL).alias("rows"), count_distinct(LABEL).alias("classes"))
    )
    class_counts = silver.groupBy(LABEL).agg(
        count("*").alias("row_count"), count_distinct("customer_id").alias("customers")
    )
    return class_counts.withColumn("labelled", label_stats.scalar()).selectExpr(
        *class_counts.columns,
        f"if({LABEL} IS NULL, NULL, row_count / labelled.rows) AS labelled_share",
        "labelled.classes AS class_count",
        "labelled.classes > 1 AS can_stratify",
        "labelled.classes = 2 AS is_binary",
    )


def single_feature_auc(silver: Silver) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used alone as a churn score."""
    count_columns = ["positives", "negatives"]
    aggregates = [
        *(F.sum(name).alias(name) for name in count_columns),
        roc_auc().alias("roc_auc"),
    ]
    report = _class_counts_by_value(silver).groupBy("feature").agg(*aggregates)
    return add_missing_feature_rows(report, NUMERIC_FEATURES, count_columns)


def cutoff_rules(silver: Silver) -> DataFrame:
    """Evaluate every threshold rule "predict churn if feature <= cutoff" as a model baseline."""
    confusion_matrix = _class_counts_by_value(silver).selectExpr(
        "feature",
        "number AS cutoff",
        "positives_before + positives AS true_positives",
        "negatives_before + negatives AS false_positives",
        "positives_total - positives_before - positives AS false_negatives",
        "negatives_total - negatives_before - negatives AS true_negatives",
    )
    correct = "(true_positives + true_negatives)"
    incorrect = "(false_positives + false_negatives)"
    return confusion_matrix.selectExpr(
        "*",
        f"{correct} / ({correct} + {incorrect}) AS accuracy",
        f"2 * true_positives / (2 * true_positives + {incorrect}) AS f1",
    )


def drift(silver: Silver, requests: Requests) -> DataFrame:
    """Measure feature drift between training data and scoring requests, to tell when to retrain.

    `distance` is the exact Kolmogorov-Smirnov statistic for numeric features and the total
    variation distance for text features. `unseen_count` is the number of request records with a
    text value not seen in training.
    """
    counts = _count_train_and_request_values(
        select_labelled_rows(silver), distinct_request_records(requests)
    )
    cumulative = with_running_aggregates(
        counts, ["feature", "present"], ["number", "text"], ["train", "asked"]
    )

    def abs_share_diff(train_expr: str, request_expr: str) -> Column:
        train_share = try_divide(expr(train_expr), "train_total")
        return F.abs(train_share - try_divide(expr(request_expr), "asked_total"))

    cdf_diff = abs_share_diff("train_before + train", "asked_before + asked")
    ks_statistic = F.max(when(isnotnull("number"), cdf_diff))
    total_variation = (
        F.sum(when(isnotnull("text"), abs_share_diff("train", "asked"))) / 2
    )
    report = cumulative.groupBy("feature").agg(
        *(
            expr(f"sum({count_expr}) AS {name}")
            for name, count_expr in _DRIFT_COUNTS.items()
        ),
        coalesce(ks_statistic, total_variation).alias("distance"),
        expr("sum(if(present AND train = 0, asked, 0)) AS unseen_count"),
    )
    unseen_count = when(col("feature").isin(*TEXT_FEATURES), zeroifnull("unseen_count"))
    full_report = add_missing_feature_rows(report, FEATURES, list(_DRIFT_COUNTS))
    return full_report.withColumn("unseen_count", unseen_count)


def quantiles_by_country(silver: Silver) -> DataFrame:
    """Estimate quantiles of the numeric features per country, to check ranges and fill values."""
    return (
        silver.groupBy("country")
        .agg(array(*map(_summarize_distribution, NUMERIC_FEATURES)).alias("features"))
        .select("country", inline("features"))
        .filter("value_count > 0")
    )


def _class_counts_by_value(silver: DataFrame) -> DataFrame:
    unpivoted = unpivot_features(select_labelled_rows(silver), NUMERIC_FEATURES, LABEL)
    return class_counts_by_score(
        unpivoted.filter("number IS NOT NULL"), ["feature"], "number", LABEL
    )


def _count_train_and_request_values(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the training rows (`train`) and request rows (`asked`) for each feature value."""
    combined = train.selectExpr(*FEATURES, "true AS is_train").union(
        requests.selectExpr(*FEATURES, "false")
    )
    return (
        unpivot_features(combined, FEATURES, "is_train")
        .groupBy("feature", "number", "text")
        .agg(
            expr("count_if(is_train) AS train"), expr("count_if(NOT is_train) AS asked")
        )
        .withColumn("present", expr("number IS NOT NULL OR text IS NOT NULL"))
    )


def _summarize_distribution(feature: str) -> Column:
    value = finite(feature)
    quantiles = percentile_approx(value, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return struct(
        lit(feature).alias("feature"),
        count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )

"""Feature selection and dataset preparation for churn model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from shoplake.functions.values import finite
from shoplake.operators.dedupe import deduplicate_by_key
from shoplake.operators.split import with_stratified_split
from shoplake.schemas import (
    CUSTOMER_TYPES,
    FEATURES,
    LABEL,
    SILVER_KEY,
    Requests,
    StoredSilver,
)
from shoplake.sources.literals import literal_df
from shoplake.sources.storage import join_path
from shoplake.sources.tables import replace_table, replace_tables

NUMERIC_FEATURES = tuple(name for name in FEATURES if CUSTOMER_TYPES[name] != "string")
TEXT_FEATURES = tuple(name for name in FEATURES if CUSTOMER_TYPES[name] == "string")

# Fraction of each class held out for testing, and the random seed for the split.
TEST_SHARE = 0.2
SEED = 42

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def feature_columns(silver: DataFrame) -> list[str]:
    """Return the feature columns present in `silver`. Raise ValueError if the label is missing."""
    if LABEL not in silver.columns:
        raise ValueError(f"Silver has no {LABEL} column to train on.")
    return [name for name in FEATURES if name in silver.columns]


def export_training_frame(silver: StoredSilver, table_path: str) -> DataFrame:
    """Write the untransformed features and label of every row with a non-null label."""
    training_df = silver.select(*feature_columns(silver), LABEL).filter(
        isnotnull(LABEL)
    )
    return replace_table(training_df, table_path)


def select_labelled_rows(silver: DataFrame) -> DataFrame:
    """Select the key, feature and label columns of rows whose label is 0 or 1."""
    key_cols = [name for name in SILVER_KEY if name in silver.columns]
    columns = [*key_cols, *feature_columns(silver), col(LABEL).cast("int")]
    return silver.filter(col(LABEL).isin(0, 1)).select(*columns)


def split_labelled(silver: DataFrame) -> DataFrame:
    """Apply a stratified split to the labelled rows, adding `split_name` and `class_test_rows`.

    Rows are sampled by their silver key, or by their content if there is no `customer_id` column.
    """
    labelled_df = select_labelled_rows(silver)
    key_cols = [name for name in SILVER_KEY if name in labelled_df.columns]
    split_keys = key_cols if "customer_id" in key_cols else labelled_df.columns
    return with_stratified_split(labelled_df, split_keys, LABEL, TEST_SHARE, SEED)


def store_split(silver: StoredSilver, folder: str) -> DataFrame:
    """Write the labelled rows to disjoint `train` and `test` tables and return their union."""
    split_df = split_labelled(silver)
    train_df, test_df = replace_tables(
        {
            join_path(folder, "train"): split_df.filter(IS_TRAIN),
            join_path(folder, "test"): split_df.filter(IS_TEST),
        }
    )
    return train_df.union(test_df)


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per record: `request_id`, `record_no`, `sent_ms` and features.

    A null record yields null for every feature. Also supports streaming DataFrames.
    """
    exploded_df = requests.selectExpr(
        "*", "posexplode(dataframe_records) AS (index, record)"
    )
    return exploded_df.selectExpr(
        "request_id",
        "index + 1 AS record_no",
        "unix_millis(sent_at) AS sent_ms",
        "record.*",
    )


def distinct_request_records(requests: Requests) -> DataFrame:
    """Deduplicate retried requests by `request_id`, then apply `explode_requests`."""
    return explode_requests(deduplicate_by_key(requests, ["request_id"]))


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature: `id_cols`, `feature`, `number` and `text`.

    Numeric features populate `number` and categorical features populate `text`. Both are null for
    missing or non-finite values. The long format lets a single aggregation cover all features.
    """
    return df.select(*id_cols, inline(array(*map(_feature_struct, features))))


def add_missing_feature_rows(
    report_df: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each feature not in the report, with 0 in `count_cols` and null elsewhere."""
    rows = [{"feature": name} for name in features]
    features_df = literal_df(report_df.sparkSession, rows, "feature string")
    return features_df.join(report_df, "feature", "left").fillna(0, list(count_cols))


def _feature_struct(feature: str) -> Column:
    is_text = feature in TEXT_FEATURES
    number, text = (
        (lit(None), col(feature)) if is_text else (finite(feature), lit(None))
    )
    return struct(
        lit(feature).alias("feature"),
        number.cast("double").alias("number"),
        text.cast("string").alias("text"),
    )

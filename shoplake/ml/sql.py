"""DuckDB reference queries that give the expected output of the feature jobs in tests."""

from shoplake.functions import sql
from shoplake.ml.features import NUMERIC_FEATURES, TEXT_FEATURES
from shoplake.quality.sql import VALUE_RULES
from shoplake.schemas import FEATURES

LABELLED_ROWS = "SELECT * FROM customer_profiles WHERE churn IN (0, 1)"

REQUEST_RECORDS = f"""
    SELECT request_id, record_no, epoch_us(sent_at) // 1000 AS sent_ms,
           {", ".join(f"r.{name} AS {name}" for name in FEATURES)}
    FROM (SELECT *, generate_subscripts(dataframe_records, 1)::int AS record_no,
                 unnest(dataframe_records) AS r
          FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests))
"""


def _value_sql(feature: str) -> str:
    return feature if feature in TEXT_FEATURES else sql.finite(feature)


def _non_null_values_sql(feature: str) -> str:
    return f"SELECT {_value_sql(feature)} AS v, churn FROM ({LABELLED_ROWS}) WHERE v IS NOT NULL"


def _median_sql(feature: str) -> str:
    if feature in TEXT_FEATURES:
        return f"(SELECT v FROM ({_non_null_values_sql(feature)}) GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"
    return f"(SELECT median(v) FROM ({_non_null_values_sql(feature)}))"


def _imputation_stats_sql(feature: str) -> str:
    fill_value = _median_sql(feature)
    fill_number, fill_text = (
        ("NULL", fill_value) if feature in TEXT_FEATURES else (fill_value, "NULL")
    )
    return f"""
        SELECT '{feature}' AS feature, count({_value_sql(feature)}) AS present_count,
               count(*) - present_count AS missing_count,
               {fill_number}::double AS fill_number, {fill_text}::varchar AS fill_text
        FROM ({LABELLED_ROWS})"""


def _auc_sql(feature: str) -> str:
    return f"""
        SELECT '{feature}' AS feature, count(*) FILTER (churn = 1) AS positives,
               count(*) FILTER (churn = 0) AS negatives,
               (sum(place) FILTER (churn = 1) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT churn, (rank() OVER (ORDER BY v) + count(*) OVER (ORDER BY v)) / 2 AS place
              FROM ({_non_null_values_sql(feature)}))"""


def _cutoffs_sql(feature: str) -> str:
    return f"""
        SELECT DISTINCT '{feature}' AS feature, v + 0 AS cutoff,
               count(*) FILTER (churn = 1) OVER (ORDER BY v) AS true_positives,
               count(*) FILTER (churn = 0) OVER (ORDER BY v) AS false_positives,
               count(*) FILTER (churn = 1) OVER () - true_positives AS false_negatives,
               count(*) FILTER (churn = 0) OVER () - false_positives AS true_negatives,
               (true_positives + true_negatives) / count(*) OVER () AS accuracy,
               2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1
        FROM ({_non_null_values_sql(feature)})"""


def _drift_sql(feature: str) -> str:
    is_text = feature in TEXT_FEATURES
    window_spec = "PARTITION BY v" if is_text else "ORDER BY v"
    return f"""
        WITH counts AS (
            SELECT v, sum(is_train) AS t, sum(1 - is_train) AS r
            FROM (SELECT {_value_sql(feature)} AS v, 1 AS is_train FROM ({LABELLED_ROWS})
                  UNION ALL SELECT {_value_sql(feature)}, 0 FROM ({REQUEST_RECORDS}))
            GROUP BY v
        ), gaps AS (
            SELECT abs(sum(t) OVER ({window_spec}) / nullif(sum(t) OVER (), 0)
                     - sum(r) OVER ({window_spec}) / nullif(sum(r) OVER (), 0)) AS gap
            FROM counts WHERE v IS NOT NULL
        )
        SELECT '{feature}' AS feature,
               coalesce(sum(t) FILTER (v IS NOT NULL), 0)::bigint AS train_present,
               coalesce(sum(t) FILTER (v IS NULL), 0)::bigint AS train_missing,
               coalesce(sum(r) FILTER (v IS NOT NULL), 0)::bigint AS request_present,
               coalesce(sum(r) FILTER (v IS NULL), 0)::bigint AS request_missing,
               (SELECT {"sum(gap) / 2" if is_text else "max(gap)"} FROM gaps) AS distance,
               CASE WHEN {is_text} THEN coalesce(sum(r) FILTER (v IS NOT NULL AND t = 0), 0)
               END::bigint AS unseen_count
        FROM counts"""


def _request_rule_sql(column: str) -> str:
    rule_name, violation_condition, mostly = VALUE_RULES[column]
    value = column if column in TEXT_FEATURES else sql.nan_to_null(column)
    return f"""
        SELECT '{rule_name}' AS rule_name, '{column}' AS column_name, {mostly}::double AS mostly,
               count({value}) AS considered, count(*) FILTER ({violation_condition}) AS unexpected,
               CASE WHEN considered = 0 OR (considered - unexpected) / considered >= mostly
                    THEN 'passed' ELSE 'failed' END AS status
        FROM ({REQUEST_RECORDS})"""


_IMPUTED_COLUMNS = ", ".join(
    [
        f"coalesce({_value_sql(name)}, {_median_sql(name)}, 0) AS {name}"
        for name in NUMERIC_FEATURES
    ]
    + [f"""coalesce({name}, {_median_sql(name)}) AS {name}_text,
            (SELECT coalesce(list(DISTINCT v ORDER BY v), []) FROM ({_non_null_values_sql(name)}))
                AS {name}_list""" for name in TEXT_FEATURES]
)

TRAINING_FRAME = f"""
    SELECT {", ".join(FEATURES)}, churn FROM customer_profiles WHERE churn IS NOT NULL
"""

FILL_VALUES = sql.union_all(map(_imputation_stats_sql, FEATURES))

SINGLE_FEATURE_AUC = sql.union_all(map(_auc_sql, NUMERIC_FEATURES))

CUTOFF_RULES = sql.union_all(map(_cutoffs_sql, NUMERIC_FEATURES))

FEATURE_DRIFT = sql.union_all(map(_drift_sql, FEATURES))

ENCODED_RECORDS = f"""
    SELECT request_id, record_no, {", ".join(NUMERIC_FEATURES)},
           list_position(country_list, country_text) - 1 AS country_slot,
           list_position(gender_list, gender_text) - 1 AS gender_slot,
           [{", ".join(NUMERIC_FEATURES)}] || [(c = country_text)::double FOR c IN country_list]
               || [(g = gender_text)::double FOR g IN gender_list] AS features
    FROM (SELECT request_id, record_no, {_IMPUTED_COLUMNS} FROM ({REQUEST_RECORDS}))
"""

REQUEST_REPORT = f"""
    SELECT *, bool_and(status = 'passed') OVER () AS suite_passed
    FROM ({sql.union_all(_request_rule_sql(name) for name in FEATURES if name in VALUE_RULES)})
"""

LABEL_CLASSES = """
    SELECT churn, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           nullif(count(churn), 0) / sum(count(churn)) OVER () AS labelled_share,
           count(churn) OVER () AS class_count, class_count > 1 AS can_stratify,
           class_count = 2 AS is_binary
    FROM customer_profiles GROUP BY churn
"""

VALUES_BY_COUNTRY = sql.union_all(
    f"""SELECT country, '{name}' AS feature, list({_value_sql(name)}) AS numbers
        FROM customer_profiles WHERE {_value_sql(name)} IS NOT NULL GROUP BY country"""
    for name in NUMERIC_FEATURES
)

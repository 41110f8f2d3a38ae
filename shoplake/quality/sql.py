"""DuckDB reference queries used by the tests to verify the data quality jobs."""

from shoplake.functions import sql
from shoplake.schemas import CUSTOMER_ATTRIBUTES, SILVER_TYPES

# Column name -> (rule name, violation predicate, minimum pass rate).
VALUE_RULES = {
    "age": ("between", "age NOT BETWEEN 0 AND 120", 0.99),
    "gender": ("in_set", "gender NOT IN ('Male', 'Female')", 0.95),
    "annual_income_usd": ("between", "annual_income_usd < 0", 0.99),
    "total_orders": ("between", "total_orders < 0", 0.99),
    "avg_order_value": ("between", "avg_order_value < 0", 0.99),
    "churn": ("in_set", "churn NOT IN (0, 1)", 0.99),
    "op": ("in_set", "op NOT IN ('c', 'u', 'd', 'r')", 0.95),
}

_WITHOUT_NAN = f"""
    SELECT * REPLACE ({sql.nan_to_null("annual_income_usd")} AS annual_income_usd,
                      {sql.nan_to_null("avg_order_value")} AS avg_order_value)
    FROM customer_profiles
"""


def report(silver_sql: str) -> str:
    """Build the query that validates the result of `silver_sql` against all thirteen rules."""
    rule_specs = [
        (
            name,
            column,
            threshold,
            f"count({column})",
            f"count(*) FILTER ({violation_predicate})",
        )
        for column, (name, violation_predicate, threshold) in VALUE_RULES.items()
    ] + [
        ("between", "ts_ms", 0.95, "count(ts_ms)", "count(*) FILTER (ts_ms < 0)"),
        ("not_null", "ts_ms", 0.95, "count(*)", "count(*) - count(ts_ms)"),
        ("not_null", "customer_id", 1, "count(*)", "count(*) - count(customer_id)"),
        (
            "unique",
            "customer_id",
            1,
            "count(customer_id)",
            "count(*) FILTER (copies > 1)",
        ),
    ]
    counts_sql = sql.union_all(
        f"SELECT '{name}', '{column}', {threshold}::double, {evaluated_count}, {violation_count} FROM silver"
        for name, column, threshold, evaluated_count, violation_count in rule_specs
    )
    return f"""
        WITH silver AS (
            SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS copies FROM ({silver_sql})
        ),
        counts(rule_name, column_name, mostly, seen, bad) AS ({counts_sql}),
        judged AS (
            SELECT rule_name, column_name, mostly,
                   CASE WHEN applies THEN seen END AS considered,
                   CASE WHEN applies THEN bad END AS unexpected,
                   CASE WHEN NOT applies THEN 'skipped'
                        WHEN seen = 0 OR (seen - bad) / seen >= mostly THEN 'passed'
                        ELSE 'failed' END AS status
            FROM (SELECT *, column_name <> 'ts_ms' OR (SELECT count(ts_ms) > 0 FROM silver)
                                AS applies
                  FROM counts)
            UNION ALL SELECT 'columns', '*', 1, NULL, NULL, 'passed'
            UNION ALL SELECT 'row_count', '*', 1, NULL, NULL, if(count(*) > 0, 'passed', 'failed')
                      FROM silver
        )
        SELECT *, bool_and(status <> 'failed') OVER () AS suite_passed FROM judged"""


def _column_profile_sql(column: str) -> str:
    is_string = SILVER_TYPES[column] == "string"
    number_expr, text_expr = (
        ("NULL", column) if is_string else (column, "NULL::varchar")
    )
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count, count({column}) AS non_null_count,
               count({column}) / greatest(count(*), 1) AS non_null_ratio,
               count(DISTINCT {column}) AS distinct_count, min({number_expr})::double AS min_number,
               max({number_expr})::double AS max_number, max(length({text_expr}))::int AS max_length
        FROM ({_WITHOUT_NAN})"""


def _top_invalid_values_sql(column: str) -> str:
    number_expr, text_expr = (
        ("NULL", column) if SILVER_TYPES[column] == "string" else (column, "NULL")
    )
    return f"""
        SELECT '{column}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, {column}))::int AS rank_no,
               {text_expr}::varchar AS text_value, {number_expr}::double AS number_value,
               count(*) AS row_count, count(*) / sum(count(*)) OVER () AS offender_share
        FROM ({_WITHOUT_NAN}) WHERE {VALUE_RULES[column][1]}
        GROUP BY {column} QUALIFY rank_no <= 20"""


def _failures_by_country_sql(column: str) -> str:
    _, violation_predicate, threshold = VALUE_RULES[column]
    return f"""
        SELECT country, '{column}' AS column_name, count({column}) AS considered,
               count(*) FILTER ({violation_predicate}) AS unexpected,
               (considered - unexpected) / nullif(considered, 0) AS good_share,
               {threshold}::double AS mostly
        FROM ({_WITHOUT_NAN}) GROUP BY country HAVING good_share < mostly"""


VALIDATION_REPORT = report(_WITHOUT_NAN)

COLUMN_PROFILE = sql.union_all(map(_column_profile_sql, SILVER_TYPES))

TOP_INVALID_VALUES = sql.union_all(map(_top_invalid_values_sql, VALUE_RULES))

FAILURES_BY_COUNTRY = sql.union_all(map(_failures_by_country_sql, VALUE_RULES))

ROW_DESTINATIONS = f"""
    SELECT customer_id, ts_ms, if(broken = '', 'clean', 'quarantine') AS destination,
           broken AS broken_columns,
           if(broken = '', 0, len(string_split(broken, ',')))::int AS broken_count
    FROM (SELECT *, {sql.matching_condition_names({c: rule[1] for c, rule in VALUE_RULES.items()})} AS broken
          FROM ({_WITHOUT_NAN}))
"""

DUPLICATE_CUSTOMERS = f"""
    SELECT customer_id, count(*) AS row_count,
           count(DISTINCT row({", ".join(CUSTOMER_ATTRIBUTES)})) AS distinct_states,
           min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
           count(*) FILTER (op = 'd') > 0 AS has_delete
    FROM ({_WITHOUT_NAN}) GROUP BY customer_id HAVING row_count > 1
"""

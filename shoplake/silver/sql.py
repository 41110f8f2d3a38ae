"""DuckDB reference queries that give the expected output of the silver jobs in tests."""

from shoplake.bronze.sql import PARSED_LINES
from shoplake.changes.sql import latest_change_per_key
from shoplake.functions import sql
from shoplake.functions.clock import DAY_MS
from shoplake.schemas import CUSTOMER_FIELDS, CUSTOMER_ATTRIBUTES

_PAYLOAD_COLUMNS = (*CUSTOMER_ATTRIBUTES, "op")
_CAST_FAILURE_CONDITIONS = {
    name: f"raw.{name} IS NOT NULL AND typed.{name} IS NULL" for name in CUSTOMER_FIELDS
}
_ATTRIBUTES_MATCH = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM l.{name}" for name in CUSTOMER_ATTRIBUTES
)


def _latest_records_sql(ts_expr: str) -> str:
    return f"""
        SELECT {", ".join(CUSTOMER_FIELDS)}, op, {ts_expr} AS ts_ms FROM ({PARSED_LINES}) line
        WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, {ts_expr}
                                   ORDER BY file_path DESC, line_no DESC) = 1"""


ALL_RECORDS = f"""
    SELECT {", ".join(CUSTOMER_FIELDS)}, op, ts_ms FROM ({PARSED_LINES})
    WHERE customer_id IS NOT NULL
"""

LATEST_RECORDS = _latest_records_sql("line.ts_ms")

LATEST_RECORDS_WITH_MESSAGE_TIME = _latest_records_sql("coalesce(line.ts_ms, kafka_ts)")

CAST_FAILURES = f"""
    SELECT typed.*, {sql.matching_condition_names(_CAST_FAILURE_CONDITIONS)} AS lost_columns
    FROM source_customers raw, LATERAL (SELECT {sql.typed_customer("raw.{}")}) typed
"""

UPSERTED_SILVER = f"""
    WITH records AS ({LATEST_RECORDS})
    SELECT r.*, CASE WHEN p.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM records r LEFT JOIN customer_profiles p
      ON p.customer_id = r.customer_id AND p.ts_ms IS NOT DISTINCT FROM r.ts_ms
    UNION ALL
    SELECT p.*, 'kept' FROM customer_profiles p ANTI JOIN records r
      ON p.customer_id = r.customer_id AND p.ts_ms IS NOT DISTINCT FROM r.ts_ms
"""

SILVER_AFTER_ERASURE = f"""
    SELECT * FROM customer_profiles
    WHERE customer_id::varchar NOT IN (
        SELECT id FROM ({latest_change_per_key("id", "customer_cdc")}) WHERE op = 'd')
"""

CURRENT_CUSTOMERS = """
    SELECT *, count(*) OVER customer AS version_count, min(ts_ms) OVER customer AS first_ts_ms
    FROM customer_profiles WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (customer ORDER BY ts_ms DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'd'
"""

CHURN_TRANSITIONS = f"""
    SELECT {sql.period_start("ts_ms", DAY_MS)} AS day_start_ms,
           count(*) FILTER (was = 0 AND churn = 1) AS churned,
           count(*) FILTER (was = 1 AND churn = 0) AS came_back,
           count(*) FILTER (was = 0 AND churn = 0) AS stayed_active,
           count(*) FILTER (was = 1 AND churn = 1) AS stayed_churned,
           churned / nullif(churned + stayed_active, 0) AS churn_hazard
    FROM (SELECT *, lag(churn) OVER (PARTITION BY customer_id ORDER BY ts_ms) AS was
          FROM customer_profiles WHERE ts_ms >= 0 AND churn IN (0, 1) AND op IS DISTINCT FROM 'd')
    WHERE was IS NOT NULL GROUP BY day_start_ms
"""

KEY_CONFLICTS = f"""
    SELECT customer_id, ts_ms, count(*) AS records,
           count(DISTINCT row({", ".join(_PAYLOAD_COLUMNS)})) AS variants,
           {sql.matching_condition_names({c: f"count(DISTINCT [{c}]) > 1" for c in _PAYLOAD_COLUMNS})}
               AS differing_columns
    FROM ({ALL_RECORDS}) GROUP BY customer_id, ts_ms HAVING variants > 1
"""

SOURCE_DIFFERENCES = f"""
    WITH s AS (SELECT {sql.typed_customer("raw.{}")} FROM source_customers raw),
    l AS (
        SELECT * REPLACE ({sql.finite("annual_income_usd")} AS annual_income_usd,
                          {sql.finite("avg_order_value")} AS avg_order_value)
        FROM ({CURRENT_CUSTOMERS})
    )
    SELECT coalesce(s.customer_id, l.customer_id) AS customer_id,
           count(s.customer_id) AS source_rows,
           count(*) FILTER (s.customer_id = l.customer_id AND {_ATTRIBUTES_MATCH}) AS matching_rows,
           CASE WHEN count(l.customer_id) = 0 THEN 'only_source'
                WHEN source_rows = 0 THEN 'only_silver'
                WHEN matching_rows = source_rows THEN 'equal' ELSE 'different' END AS status
    FROM s FULL JOIN l ON s.customer_id = l.customer_id
    WHERE coalesce(s.customer_id, l.customer_id) IS NOT NULL GROUP BY 1
"""

"""DuckDB reference queries that the tests compare with the gold jobs' results."""

from shoplake.changes.sql import PLACED_ORDERS
from shoplake.functions import sql
from shoplake.functions.clock import DAY_MS
from shoplake.silver.sql import LATEST_RECORDS_WITH_MESSAGE_TIME, CURRENT_CUSTOMERS

KPI_AGGREGATES = f"""
    count(*) AS rows_total, count(DISTINCT customer_id) AS customers_distinct,
    sum(CASE WHEN churn = 1 THEN 1 ELSE 0 END)::bigint AS churned_customers,
    avg(churn) FILTER (churn IN (0, 1)) AS churn_rate, avg(age) AS avg_age,
    avg({sql.finite("annual_income_usd")}) AS avg_income_usd, avg(total_orders) AS avg_total_orders,
    avg({sql.finite("avg_order_value")}) AS avg_order_value_mean,
    min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
"""

CUSTOMER_KPIS = f"SELECT {KPI_AGGREGATES} FROM customer_profiles"

SEGMENT_KPIS = f"""
    SELECT ['country_gender', 'country', 'gender', 'total'][1 + grouping(country, gender)]
               AS grouping_level,
           country, gender, {KPI_AGGREGATES}
    FROM customer_profiles GROUP BY CUBE (country, gender) HAVING count(*) > 0
"""

DAILY_SNAPSHOTS = f"""
    WITH versions AS (
        SELECT *, {sql.period_start("ts_ms", DAY_MS)} AS own_day,
               lead(ts_ms) OVER (PARTITION BY customer_id ORDER BY ts_ms) AS next_ms
        FROM customer_profiles WHERE ts_ms >= 0
    )
    SELECT day_start_ms, count(customer_id) AS live_customers,
           count(*) FILTER (churn = 1) AS churned_customers,
           avg(churn) FILTER (churn IN (0, 1)) AS churn_rate,
           avg({sql.finite("annual_income_usd")}) AS avg_income_usd,
           avg(total_orders) AS avg_total_orders
    FROM (SELECT DISTINCT own_day AS day_start_ms FROM versions)
    LEFT JOIN (SELECT * FROM versions WHERE op IS DISTINCT FROM 'd')
      ON own_day <= day_start_ms AND (next_ms IS NULL OR next_ms >= day_start_ms + {DAY_MS})
    GROUP BY day_start_ms
"""

INCOME_DECILES = f"""
    WITH ranked AS (
        SELECT *, CASE WHEN income IS NULL THEN 0 ELSE
               1 + 10 * (rank() OVER (ORDER BY income NULLS LAST) - 1) // count(income) OVER ()
               END::int AS decile
        FROM (SELECT *, {sql.finite("annual_income_usd")} AS income FROM ({CURRENT_CUSTOMERS}))
    )
    SELECT decile, count(*) AS customers, min(income) AS min_income, max(income) AS max_income,
           avg(churn) FILTER (churn IN (0, 1)) AS churn_rate, avg(total_orders) AS avg_total_orders
    FROM ranked GROUP BY decile
"""

LABELS_WITH_HISTORY = f"""
    SELECT l.customer_id, ts_ms, churn, count(ordered_ms) AS prior_orders,
           count(*) FILTER (ordered_ms >= ts_ms - {7 * DAY_MS}) AS recent_orders,
           avg(amount) AS prior_order_value, ts_ms - max(ordered_ms) AS idle_ms
    FROM ({LATEST_RECORDS_WITH_MESSAGE_TIME}) l
    LEFT JOIN ({PLACED_ORDERS}) o ON o.customer_id = l.customer_id::varchar AND ordered_ms < ts_ms
    WHERE churn IN (0, 1) AND ts_ms >= 0 GROUP BY l.customer_id, ts_ms, churn
"""

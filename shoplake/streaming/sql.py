"""DuckDB reference queries for tests: each stream's expected output after processing all input."""

from shoplake.bronze.sql import PARSED_TOPIC
from shoplake.changes.sql import ALL_CHANGES, ORDER_COLUMNS, changes, current, envelopes
from shoplake.functions import sql
from shoplake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from shoplake.quality.sql import VALUE_RULES
from shoplake.schemas import CDC_FIELDS, CUSTOMER_FIELDS
from shoplake.streaming.late_cutoff import HORIZON_QUORUM

_TYPED_TOPIC = f"""
    SELECT *, {sql.typed_customer(sql.json_text("{}"))},
           {sql.period_start("sent_ms", HOUR_MS)} AS hour_start_ms
    FROM ({PARSED_TOPIC})
"""


def _after_images_sql(table: str) -> str:
    columns = ", ".join(f"new_{name} AS {name}" for name in CDC_FIELDS[table])
    return f"SELECT {columns} FROM ({envelopes(table)})"


def _hourly_rule_sql(column: str) -> str:
    _, violation_predicate, min_pass_rate = VALUE_RULES[column]
    return f"""
        SELECT hour_start_ms, '{column}' AS column_name, count({column}) AS considered,
               count(*) FILTER ({violation_predicate}) AS unexpected,
               considered = 0 OR (considered - unexpected) / considered >= {min_pass_rate} AS passed
        FROM ({_TYPED_TOPIC}) WHERE doc IS NOT NULL GROUP BY hour_start_ms"""


CUSTOMER_AFTER_IMAGES = _after_images_sql("customer_cdc")

ORDER_AFTER_IMAGES = _after_images_sql("order_cdc")

PRODUCT_AFTER_IMAGES = _after_images_sql("product_cdc")

HOURLY_QUALITY = sql.union_all(
    _hourly_rule_sql(column) for column in VALUE_RULES if column != "op"
)

# Excludes the raw message text and the output directory, which is named after the hour of the write.
LANDED_FIELDS = f"""
    SELECT topic, sent_ms AS kafka_ts, {sql.json_text("customer_id")} AS customer_id,
           {sql.json_text("country")} AS country,
           len(list_distinct(json_keys(doc)))::int AS field_count
    FROM ({PARSED_TOPIC}) WHERE doc IS NOT NULL
"""

LATEST_CUSTOMERS = f"""
    SELECT {", ".join(CUSTOMER_FIELDS)}, sent_ms AS ts_ms
    FROM ({_TYPED_TOPIC}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
"""

# Assumes one hour of allowed lateness and no waiting for partitions that lag by more than a day.
CLOSED_HOURLY_WINDOWS = f"""
    WITH topic AS ({_TYPED_TOPIC}), believed AS (
        SELECT hour_start_ms FROM topic
        QUALIFY row_number() OVER (ORDER BY sent_ms DESC)
                = least({HORIZON_QUORUM}, count(*) OVER () // 2 + 1)
    ), timed AS (
        SELECT *, CASE WHEN sent_ms <= least((FROM believed) + {DAY_MS}, epoch_ms(now()))
                       THEN sent_ms END AS clock_ms
        FROM topic
    ), judged AS (
        SELECT *, coalesce(hour_start_ms + {2 * HOUR_MS} > max(clock_ms) OVER (
                      PARTITION BY partition_no ORDER BY msg_offset), true) AS on_time
        FROM timed
    ), clocks AS (SELECT max(clock_ms) AS clock FROM judged GROUP BY partition_no)
    SELECT hour_start_ms,
           coalesce(hour_start_ms + {2 * HOUR_MS} <= (SELECT min(clock) FROM clocks), false)
               AS is_closed,
           count(*) FILTER (on_time) AS messages, count(doc) FILTER (on_time) AS readable_messages,
           count(*) FILTER (on_time AND churn = 1) AS churned,
           avg(churn) FILTER (on_time AND churn IN (0, 1)) AS churn_rate,
           avg(annual_income_usd) FILTER (on_time) AS avg_income_usd,
           count(*) FILTER (NOT on_time) AS late_messages
    FROM judged GROUP BY hour_start_ms
"""

ORDER_MIRROR = f"SELECT {ORDER_COLUMNS}, lsn FROM ({current('order_cdc')})"

CHANGE_COUNTS = f"""
    SELECT source_table, {sql.period_start("commit_ms", HOUR_MS)} AS hour_start_ms, op,
           count(*) AS deliveries, count(DISTINCT (id, lsn)) AS change_count
    FROM ({ALL_CHANGES}) GROUP BY ALL
"""

PRODUCT_UNITS = f"""
    WITH once AS (
        SELECT DISTINCT id, lsn, op, new_product_id, new_quantity, old_product_id, old_quantity
        FROM ({changes("order_cdc")})
    ), sides(product_id, added, removed) AS (
        SELECT new_product_id, {sql.to_integer("new_quantity")}, 0 FROM once
        WHERE op IN ('c', 'r', 'u')
        UNION ALL
        SELECT old_product_id, 0, {sql.to_integer("old_quantity")} FROM once WHERE op IN ('u', 'd')
    )
    SELECT product_id, sum(added)::bigint AS units_added, sum(removed)::bigint AS units_removed,
           units_added - units_removed AS net_units
    FROM sides WHERE product_id IS NOT NULL AND added IS NOT NULL AND removed IS NOT NULL
    GROUP BY product_id
"""

ORDER_SESSIONS = f"""
    WITH placed AS (
        SELECT DISTINCT id, new_customer_id AS customer_id, commit_ms FROM ({changes("order_cdc")})
        WHERE op = 'c' AND new_customer_id IS NOT NULL
    ), gaps AS (
        SELECT *,
               commit_ms - lag(commit_ms) OVER (PARTITION BY customer_id ORDER BY commit_ms) AS gap
        FROM placed
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > {30 * MINUTE_MS})
                      OVER (PARTITION BY customer_id ORDER BY commit_ms) AS session_no
        FROM gaps
    )
    SELECT customer_id, min(commit_ms) AS first_ms, max(commit_ms) AS last_ms,
           count(*) AS order_count
    FROM numbered GROUP BY customer_id, session_no
"""

SIGNUP_ORDERS = f"""
    SELECT DISTINCT c.id AS customer_id, c.commit_ms AS signup_ms, o.id AS order_id,
           o.commit_ms AS ordered_ms, o.commit_ms - c.commit_ms AS wait_ms
    FROM ({changes("customer_cdc")}) c JOIN ({changes("order_cdc")}) o ON o.new_customer_id = c.id
    WHERE c.op = 'c' AND o.op = 'c' AND o.commit_ms - c.commit_ms BETWEEN 0 AND {DAY_MS}
"""

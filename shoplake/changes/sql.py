"""DuckDB reference queries that give the expected output of the CDC jobs in tests."""

import string

from shoplake.functions import sql
from shoplake.functions.clock import DAY_MS
from shoplake.ingest.sql import export_rows
from shoplake.schemas import CDC_FIELDS, ORDER_FIELDS


def envelopes(table: str) -> str:
    """Build SQL that parses CDC envelopes, with row images as `new_<field>` and `old_<field>`."""
    fields = CDC_FIELDS[table]
    image_columns = ", ".join(
        f"{sql.json_text(f'payload.{image}.{name}')} AS {prefix}_{name}"
        for image, prefix in (("after", "new"), ("before", "old"))
        for name in fields
    )
    return f"""
        SELECT '{table}' AS source_table, *, {image_columns}, {sql.json_text("payload.op")} AS op,
               {sql.json_integer("payload.source.lsn")} AS lsn,
               {sql.json_integer("payload.source.ts_ms")} AS commit_ms,
               CASE WHEN op = 'd' THEN old_id ELSE new_id END AS id
        FROM (SELECT *, {sql.json_object(sql.MESSAGE_TEXT, fields)} AS doc FROM {table})"""


def changes(table: str) -> str:
    """Build SQL that selects valid change events, including duplicate deliveries."""
    return f"""
        SELECT * FROM ({envelopes(table)})
        WHERE op IN ('c', 'r', 'u', 'd') AND lsn IS NOT NULL AND commit_ms IS NOT NULL
          AND id IS NOT NULL"""


def latest_change_per_key(keys: str, table: str) -> str:
    """Build SQL that selects the change with the highest LSN for each key."""
    return f"""
        SELECT * FROM ({changes(table)}) QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY lsn DESC, partition_no DESC, msg_offset DESC) = 1"""


def current(table: str) -> str:
    """Build SQL that selects the latest change per id, excluding deleted rows."""
    return f"SELECT * FROM ({latest_change_per_key('id', table)}) WHERE op <> 'd'"


def _dead_letters(table: str) -> str:
    return f"""
        SELECT source_table, partition_no, msg_offset,
               CASE WHEN doc IS NULL THEN 'unreadable'
                    WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
                    WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                    WHEN lsn IS NULL OR commit_ms IS NULL THEN 'no_position'
                    WHEN id IS NULL THEN 'no_id' END AS reason,
               octet_length(msg_value) AS value_bytes
        FROM ({envelopes(table)}) WHERE msg_value IS NOT NULL AND reason IS NOT NULL"""


def _journal(table: str) -> str:
    fields = CDC_FIELDS[table][1:]
    changed_fields = sql.matching_condition_names(
        {name: f"old_{name} IS DISTINCT FROM new_{name}" for name in fields}
    )
    return f"""
        SELECT source_table, id, lsn, op, commit_ms, count(*) OVER same AS deliveries,
               CASE WHEN op = 'u' THEN {changed_fields} END AS changed_fields
        FROM ({changes(table)}) WINDOW same AS (PARTITION BY id, lsn)
        QUALIFY row_number() OVER (same ORDER BY partition_no DESC, msg_offset DESC) = 1"""


ALL_CHANGES = sql.union_all(
    f"SELECT source_table, id, lsn, op, commit_ms, msg_ts FROM ({changes(table)})"
    for table in CDC_FIELDS
)

DEAD_LETTERS = sql.union_all(map(_dead_letters, CDC_FIELDS))

JOURNAL = sql.union_all(map(_journal, CDC_FIELDS))

CHAIN_BREAKS = f"""
    WITH linked AS (
        SELECT *, lag(lsn) OVER chain AS previous_lsn, lag(op) OVER chain AS previous_op,
               lag([new_customer_id, new_product_id, new_quantity]) OVER chain AS previous_row
        FROM ({latest_change_per_key("id, lsn", "order_cdc")}) WINDOW chain AS (PARTITION BY id ORDER BY lsn)
    )
    SELECT id AS order_id, lsn, op, previous_lsn,
           CASE WHEN op IN ('u', 'd') AND previous_op IS NULL THEN 'no_start'
                WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'after_delete'
                WHEN op = 'c' AND previous_op <> 'd' THEN 'created_twice'
                WHEN op IN ('u', 'd')
                 AND previous_row IS DISTINCT FROM [old_customer_id, old_product_id, old_quantity]
                THEN 'before_mismatch' END AS break_kind
    FROM linked WHERE break_kind IS NOT NULL
"""

CAPTURE_LAGS = f"""
    SELECT source_table, {sql.period_start("commit_ms", DAY_MS)} AS day_start_ms,
           list(epoch_us(msg_ts) // 1000 - commit_ms) AS lags
    FROM ({ALL_CHANGES}) GROUP BY ALL
"""

CURRENT_CONTACTS = f"""
    SELECT id, new_name AS name, new_email AS email, lsn, commit_ms AS updated_ms, change_count
    FROM ({current("customer_cdc")})
    JOIN (SELECT id, count(DISTINCT lsn) AS change_count
          FROM ({changes("customer_cdc")}) GROUP BY id) USING (id)
"""

ORDER_COLUMNS = "id, new_customer_id AS customer_id, new_product_id AS product_id, new_quantity AS quantity"

MERGED_ORDERS = f"""
    WITH exported AS (
        SELECT id, customer_id, product_id, quantity FROM ({export_rows("orders", ORDER_FIELDS)})
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path DESC, line_no DESC) = 1
    ), decided AS ({latest_change_per_key("id", "order_cdc")})
    SELECT *, NULL::bigint AS lsn, 'kept' AS merge_action FROM exported ANTI JOIN decided USING (id)
    UNION ALL
    SELECT {ORDER_COLUMNS}, lsn,
           CASE WHEN id IN (SELECT id FROM exported) THEN 'updated' ELSE 'inserted' END
    FROM decided WHERE op <> 'd'
"""

ORDERS_AS_OF = f"""
    WITH history AS ({latest_change_per_key("id, lsn", "order_cdc")}),
    past AS (
        SELECT * FROM history WHERE commit_ms < epoch_ms(TIMESTAMP '2026-01-08')
        QUALIFY lsn = max(lsn) OVER (PARTITION BY id)
    )
    SELECT {ORDER_COLUMNS}, lsn,
           CASE WHEN final_lsn = lsn THEN 'untouched' WHEN final_op = 'd' THEN 'deleted'
                ELSE 'updated' END AS later_fate
    FROM past JOIN (SELECT id, max(lsn) AS final_lsn, arg_max(op, lsn) AS final_op
                    FROM history GROUP BY id) USING (id)
    WHERE op <> 'd'
"""

PRICE_HISTORY = f"""
    WITH boundaries AS (
        SELECT * FROM ({latest_change_per_key("id, lsn", "product_cdc")})
        WINDOW chain AS (PARTITION BY id ORDER BY lsn)
        QUALIFY op = 'd' OR coalesce(lag(op) OVER chain, 'd') = 'd'
             OR new_price IS DISTINCT FROM lag(new_price) OVER chain
    ), closed AS (
        SELECT *, lead(commit_ms) OVER (PARTITION BY id ORDER BY lsn) AS valid_to_ms FROM boundaries
    )
    SELECT id AS product_id, (row_number() OVER (PARTITION BY id ORDER BY lsn))::int AS period_no,
           new_price AS price, commit_ms AS valid_from_ms, valid_to_ms,
           valid_to_ms IS NULL AS is_current
    FROM closed WHERE op <> 'd'
"""

ENRICHED_ORDERS = f"""
    SELECT o.id AS order_id, o.new_customer_id AS customer_id, o.new_product_id AS product_id,
           c.new_name AS customer_name, c.new_email AS email, p.new_name AS product_name,
           {sql.to_integer("o.new_quantity")} AS quantity, {sql.to_double("p.new_price")} AS price,
           quantity * price AS amount
    FROM ({current("order_cdc")}) o
    LEFT JOIN ({current("customer_cdc")}) c ON c.id = o.new_customer_id
    LEFT JOIN ({current("product_cdc")}) p ON p.id = o.new_product_id
"""

ORDER_FEATURES = f"""
    SELECT c.id AS customer_id, count(order_id) AS total_orders, count(amount) AS priced_orders,
           sum(amount) AS revenue, avg(amount) AS avg_order_value
    FROM ({current("customer_cdc")}) c LEFT JOIN ({ENRICHED_ORDERS}) o ON o.customer_id = c.id
    GROUP BY c.id
"""

ORPHAN_ORDERS = f"""
    SELECT o.id AS order_id, o.new_customer_id AS customer_id, o.new_product_id AS product_id,
           CASE WHEN customer_id IS NULL THEN 'missing' WHEN c.id IS NULL THEN 'unknown'
                WHEN c.op = 'd' THEN 'deleted' ELSE 'ok' END AS customer_state,
           CASE WHEN product_id IS NULL THEN 'missing' WHEN p.id IS NULL THEN 'unknown'
                WHEN p.op = 'd' THEN 'deleted' ELSE 'ok' END AS product_state
    FROM ({current("order_cdc")}) o
    LEFT JOIN ({latest_change_per_key("id", "customer_cdc")}) c ON c.id = o.new_customer_id
    LEFT JOIN ({latest_change_per_key("id", "product_cdc")}) p ON p.id = o.new_product_id
    WHERE customer_state <> 'ok' OR product_state <> 'ok'
"""

PLACED_ORDERS = f"""
    SELECT o.id AS order_id, o.lsn, o.commit_ms AS ordered_ms, o.new_product_id AS product_id,
           {sql.to_integer("o.new_quantity")} AS quantity,
           CASE WHEN p.op <> 'd' THEN {sql.to_double("p.new_price")} END AS price,
           quantity * price AS amount, o.new_customer_id AS customer_id
    FROM (SELECT * FROM ({latest_change_per_key("id, lsn", "order_cdc")}) WHERE op = 'c') o
    LEFT JOIN ({latest_change_per_key("id, lsn", "product_cdc")}) p
           ON p.id = o.new_product_id AND p.commit_ms <= o.commit_ms
    QUALIFY row_number() OVER (PARTITION BY o.id, o.lsn ORDER BY p.commit_ms DESC, p.lsn DESC) = 1
"""

ORDER_TIME_PRICES = f"SELECT * EXCLUDE (customer_id) FROM ({PLACED_ORDERS})"

DAILY_REVENUE = f"""
    SELECT {sql.period_start("ordered_ms", DAY_MS)} AS day_start_ms, count(*) AS placed_orders,
           count(amount) AS priced_orders, sum(amount) AS revenue, avg(amount) AS avg_order_value
    FROM ({ORDER_TIME_PRICES}) GROUP BY day_start_ms
"""

BEST_SELLERS = f"""
    WITH newest AS (
        SELECT * FROM customer_profiles
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST) = 1
    ), sales AS (
        SELECT country, new_product_id AS product_id, count(*) AS order_count,
               count(DISTINCT customer_id) AS buyers,
               count(*) FILTER (churn = 1) / count(*) AS churned_share
        FROM ({current("order_cdc")}) JOIN newest ON customer_id::varchar = new_customer_id
        WHERE new_product_id IS NOT NULL GROUP BY ALL
    )
    SELECT country,
           (row_number() OVER (PARTITION BY country ORDER BY order_count DESC, product_id))::int
               AS rank_no,
           product_id, order_count, buyers, churned_share
    FROM sales QUALIFY rank_no <= 10
"""

LINKED_ACCOUNTS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT id, CASE WHEN op <> 'd' AND contains(new_email, '@') THEN translate(
            trim(new_email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'
        ) END AS address
        FROM ({changes("customer_cdc")})
    ), neighbours AS (
        SELECT DISTINCT a.id AS near, b.id AS far FROM uses a JOIN uses b USING (address)
    ), reached(id, other) AS (
        SELECT id, id FROM uses
        UNION SELECT id, far FROM reached JOIN neighbours ON near = other
    )
    SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size
    FROM reached GROUP BY id
"""

"""DuckDB reference queries that compute the expected results of the ingest jobs for tests."""

from string import ascii_lowercase, ascii_uppercase

from shoplake.functions import sql
from shoplake.schemas import CDC_FIELDS, CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_FIELDS_SQL = f"""
    CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] END
"""
_SPLIT_LINES = f"SELECT *, {_FIELDS_SQL} AS fields FROM csv_lines"
_DATA_LINES = f"""
    SELECT * FROM ({_SPLIT_LINES}) WHERE line_no <> 1 AND NOT {sql.is_blank("line_text")}
"""


def export_rows(dataset: str, columns: tuple[str, ...]) -> str:
    """Build SQL parsing a dataset's valid lines into string columns, with path and line number."""
    select_list = ", ".join(
        f"nullif(fields[{n}], '') AS {name}" for n, name in enumerate(columns, 1)
    )
    return f"""
        SELECT dataset AS table_name, {select_list}, file_path, line_no FROM ({_DATA_LINES})
        WHERE dataset = '{dataset}' AND len(fields) <= {len(columns)}"""


LOADED_TABLES = f"""
    SELECT * EXCLUDE (file_path, line_no) FROM (
        {export_rows("customers", CUSTOMER_FIELDS)}
        UNION ALL BY NAME {export_rows("products", PRODUCT_FIELDS)}
        UNION ALL BY NAME {export_rows("orders", ORDER_FIELDS)})
"""

VALUES_BY_HEADER = rf"""
    WITH split AS (
        SELECT *, {_FIELDS_SQL} AS fields FROM (
            SELECT * REPLACE (if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:],
                                 line_text) AS line_text)
            FROM ({sql.union_with_source_table(["csv_lines", "csv_uploads"])}))
    ), headers AS (
        SELECT * FROM (
            SELECT source_table, dataset, file_path,
                   [translate(trim(f, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
                    FOR f IN fields] AS names
            FROM split WHERE line_no = 1)
        WHERE NOT list_contains(names, '') AND list_unique(names) = len(names)
    )
    SELECT source_table, file_path, line_no, dataset AS table_name, column_name,
           nullif(fields[list_position(names, column_name)], '') AS field_value
    FROM split JOIN headers USING (source_table, dataset, file_path)
    JOIN (SELECT DISTINCT dataset, unnest(names) AS column_name FROM headers) USING (dataset)
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t]*') AND len(fields) <= len(names)
"""

MALFORMED_LINES = f"""
    SELECT dataset, file_path, line_no, line_text,
           CASE WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) > width THEN 'surplus_fields' END AS fault
    FROM ({_DATA_LINES})
    JOIN (VALUES ('customers', 8), ('products', 3), ('orders', 4)) w(dataset, width) USING (dataset)
    WHERE fault IS NOT NULL
"""

COLUMN_TYPES = f"""
    WITH headers AS (
        SELECT dataset, arg_min(fields, file_path) AS names FROM ({_SPLIT_LINES})
        WHERE line_no = 1 GROUP BY dataset
    ), named AS (
        SELECT dataset, len(names) AS width, generate_subscripts(names, 1)::int AS column_no,
               unnest(names) AS column_name
        FROM headers
    ), cells AS (
        SELECT named.*,
               CASE WHEN fields IS NULL THEN NULL
                    WHEN coalesce(fields[column_no], '') = '' THEN 'missing'
                    WHEN {sql.to_exact_integer("fields[column_no]", "bigint")} IS NOT NULL
                    THEN 'integer'
                    WHEN {sql.to_double("fields[column_no]")} IS NOT NULL THEN 'decimal'
                    ELSE 'other' END AS kind
        FROM named LEFT JOIN ({_DATA_LINES}) l ON l.dataset = named.dataset AND len(fields) <= width
    )
    SELECT dataset, column_no, column_name,
           count(*) FILTER (kind = 'missing') AS missing_values,
           count(*) FILTER (kind = 'integer') AS integer_values,
           count(*) FILTER (kind = 'decimal') AS decimal_values,
           count(*) FILTER (kind = 'other') AS other_values,
           CASE WHEN other_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
                WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM cells GROUP BY dataset, column_no, column_name
"""

SOURCE_ROWS = f"SELECT {', '.join(CUSTOMER_FIELDS)} FROM source_customers"

_FAILURE_CONDITIONS = {
    "age": f"{sql.to_exact_integer('age')} IS NULL",
    "annual_income_usd": f"{sql.to_double('annual_income_usd')} IS NULL",
    "total_orders": f"{sql.to_exact_integer('total_orders')} IS NULL",
    "avg_order_value": f"{sql.to_double('avg_order_value')} IS NULL",
    "churn": f"{sql.to_exact_integer('churn')} IS NULL",
}

REJECTED_ROWS = f"""
    SELECT *, len(string_split(failed_columns, ','))::int AS failure_count
    FROM (SELECT *, {sql.matching_condition_names(_FAILURE_CONDITIONS)} AS failed_columns FROM source_customers)
    WHERE failed_columns <> ''
"""

# Excludes the raw message text because its exact formatting is unspecified.
PUBLISHED_VALUES = f"""
    SELECT 'customers' AS topic, customer_id, {sql.to_exact_integer("age")} AS age, country, gender,
           {sql.to_double("annual_income_usd")} AS annual_income_usd,
           {sql.to_exact_integer("total_orders")} AS total_orders,
           {sql.to_double("avg_order_value")} AS avg_order_value, {sql.to_exact_integer("churn")} AS churn
    FROM (SELECT * FROM source_customers WHERE {sql.matching_condition_names(_FAILURE_CONDITIONS)} = '')
"""

FIELD_PROFILE = f"""
    WITH objects AS (
        SELECT *, {sql.json_object(sql.MESSAGE_TEXT)} AS doc
        FROM customer_topic WHERE doc IS NOT NULL
    ), members AS (
        SELECT epoch_us(msg_ts) // 1000 AS sent_ms, m.key AS field_name,
               CASE WHEN m.type = 'VARCHAR' THEN 'string'
                    WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(m.type) END AS json_type
        FROM objects, json_each(doc) m
        QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset, m.key
                                   ORDER BY m.id DESC) = 1
    )
    SELECT field_name, json_type, count(*) AS messages,
           count(*) / (SELECT count(*) FROM objects) AS message_share,
           min(sent_ms) AS first_ms, max(sent_ms) AS last_ms,
           field_name IN {CUSTOMER_FIELDS} AS declared
    FROM members GROUP BY field_name, json_type
"""

PARTITION_HEALTH = f"""
    WITH ordered AS (
        SELECT *, max(msg_offset) OVER earlier AS previous_offset,
               max(msg_ts) OVER earlier AS latest
        FROM ({sql.union_with_source_table(["customer_topic", *CDC_FIELDS])})
        WINDOW earlier AS (PARTITION BY source_table, partition_no ORDER BY msg_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT source_table, partition_no, count(*) AS messages,
           count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS table_share,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           coalesce(sum(msg_offset - previous_offset - 1), 0)::bigint AS missing_offsets,
           count(*) FILTER (msg_offset > previous_offset + 1) AS gap_count,
           count(*) FILTER (msg_value IS NULL) AS null_values,
           coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes,
           count(*) FILTER (msg_ts < latest) AS out_of_order
    FROM ordered GROUP BY source_table, partition_no
"""

EXACT_KEY_COUNTS = f"""
    SELECT source_table, msg_key, count(*) AS messages,
           (sum(count(*)) OVER (PARTITION BY source_table))::bigint AS keyed_messages
    FROM ({sql.union_with_source_table(CDC_FIELDS)}) WHERE msg_key IS NOT NULL GROUP BY source_table, msg_key
"""

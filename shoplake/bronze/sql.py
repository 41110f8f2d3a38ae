"""DuckDB reference queries that compute the expected results of the bronze jobs for tests."""

from shoplake.functions import sql
from shoplake.functions.clock import DAY_MS, HOUR_MS
from shoplake.schemas import CUSTOMER_FIELDS

PARSED_LINES = f"""
    SELECT *, {sql.typed_customer(sql.json_text("data.{}"))}, {sql.json_text("op")} AS op,
           {sql.json_integer("ts_ms")} AS ts_ms, {sql.json_integer("kafka_ts")} AS kafka_ts,
           CASE WHEN ts_ms >= 0 THEN ts_ms WHEN kafka_ts >= 0 THEN kafka_ts END AS event_ms
    FROM (SELECT *, {sql.json_object("line_text", ["topic", "op", *CUSTOMER_FIELDS])} AS doc
          FROM bronze_lines)
"""

PARSED_TOPIC = f"""
    SELECT *, epoch_us(msg_ts) // 1000 AS sent_ms,
           {sql.json_object(sql.MESSAGE_TEXT, CUSTOMER_FIELDS)} AS doc
    FROM customer_topic
"""

LINES_BY_MESSAGE_HOUR = f"""
    SELECT topic, strftime(epoch_ms(sent_ms), '%Y/%m/%d/%H') AS hour_prefix, count(*) AS line_count,
           min(sent_ms) AS min_kafka_ts, max(sent_ms) AS max_kafka_ts
    FROM ({PARSED_TOPIC}) WHERE doc IS NOT NULL GROUP BY ALL
"""

# Omits the output file count, which depends on the target file size.
COMPACTED_DAYS = f"""
    SELECT array_to_string(string_split(file_path, '/')[1:4], '/') AS day_folder,
           count(DISTINCT file_path) AS files_before, count(kept) AS line_count,
           count(DISTINCT kept) AS distinct_lines, sum(strlen(kept))::bigint AS text_bytes
    FROM (SELECT *, CASE WHEN NOT {sql.is_blank("line_text")} THEN line_text END AS kept
          FROM bronze_lines)
    GROUP BY day_folder HAVING line_count > 0
"""

LINE_RECONCILIATION = f"""
    WITH classified AS (
        SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder,
               CASE WHEN {sql.is_blank("line_text")} THEN 'blank'
                    WHEN doc IS NULL THEN 'malformed'
                    WHEN customer_id IS NULL THEN 'without_id'
                    WHEN row_number() OVER (PARTITION BY customer_id, ts_ms
                                            ORDER BY file_path DESC, line_no DESC) > 1
                    THEN 'superseded' ELSE 'kept' END AS kind
        FROM ({PARSED_LINES})
    )
    SELECT folder, count(*) AS total_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'malformed') AS malformed_lines,
           count(*) FILTER (kind = 'without_id') AS lines_without_id,
           count(*) FILTER (kind = 'superseded') AS superseded_lines,
           count(*) FILTER (kind = 'kept') AS kept_lines
    FROM classified GROUP BY folder
"""

LATE_ARRIVALS = rf"""
    WITH lags AS (
        SELECT regexp_extract(file_path, '^[^/]+/(\d{{4}}/\d\d/\d\d/\d\d)/[^/]+$', 1) AS prefix,
               epoch_ms(try_strptime(prefix, '%Y/%m/%d/%H')) AS hour_start_ms,
               hour_start_ms // {HOUR_MS} - event_ms // {HOUR_MS} AS lag
        FROM ({PARSED_LINES}) WHERE doc IS NOT NULL
    )
    SELECT hour_start_ms, count(*) AS total_lines, count(*) FILTER (lag IS NULL) AS undated_lines,
           count(*) FILTER (lag < 0) AS early_lines, count(*) FILTER (lag = 0) AS on_time_lines,
           count(*) FILTER (lag > 0) AS late_lines, max(lag) AS max_lag_hours
    FROM lags WHERE hour_start_ms IS NOT NULL GROUP BY hour_start_ms
"""

EXACT_ACTIVE_CUSTOMERS = f"""
    WITH seen AS (
        SELECT customer_id, {sql.period_start("event_ms", DAY_MS)} AS day_start_ms
        FROM ({PARSED_LINES}) WHERE customer_id IS NOT NULL AND event_ms IS NOT NULL
    )
    SELECT day_start_ms, count(*) AS records, count(DISTINCT customer_id) AS customers_day,
           (SELECT count(DISTINCT customer_id) FROM seen week
            WHERE seen.day_start_ms - week.day_start_ms BETWEEN 0 AND {6 * DAY_MS})
               AS customers_week
    FROM seen GROUP BY day_start_ms
"""

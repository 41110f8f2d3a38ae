"""DuckDB reference queries used by the tests to verify pipeline run reports."""

from shoplake.gold.sql import KPI_AGGREGATES
from shoplake.quality.sql import report
from shoplake.silver.sql import LATEST_RECORDS

_TEST_ROWS = (
    "(count(*) FILTER (churn = 0) + 2) // 5 + (count(*) FILTER (churn = 1) + 2) // 5"
)

# Excludes model metrics, which depend on the rows sampled for the train/test split.
HOURLY_METRICS = f"""
    SELECT {KPI_AGGREGATES}, count(*) FILTER (churn IN (0, 1)) - ({_TEST_ROWS}) AS train_rows,
           {_TEST_ROWS} AS test_rows
    FROM ({LATEST_RECORDS})
"""

GATED_STEPS = f"""
    WITH outcome AS (
        SELECT *, (SELECT string_agg(rule_name || ':' || column_name, ','
                                     ORDER BY rule_name, column_name)
                   FROM ({report(LATEST_RECORDS)}) WHERE status = 'failed') AS failed
        FROM ({HOURLY_METRICS})
    )
    SELECT 1 AS step_no, 'bronze_to_silver' AS step_name, 'done' AS status, rows_total AS row_count,
           NULL::varchar AS failed_rules FROM outcome
    UNION ALL
    SELECT 2, 'validate_silver', if(failed IS NULL, 'done', 'failed'), 13, failed FROM outcome
    UNION ALL
    SELECT 3, 'silver_to_gold', if(failed IS NULL, 'done', 'skipped'),
           if(failed IS NULL, 1, NULL), NULL FROM outcome
    UNION ALL
    SELECT 4, 'train_churn_model', if(failed IS NULL, 'done', 'skipped'),
           if(failed IS NULL, train_rows, NULL), NULL FROM outcome
"""

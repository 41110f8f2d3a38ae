"""Check every deterministic query against its reference SQL."""

import pytest

from shoplake.bronze import queries as bronze
from shoplake.bronze import sql as bronze_sql
from shoplake.changes import queries as changes
from shoplake.changes import sql as changes_sql
from shoplake.gold import queries as gold
from shoplake.gold import sql as gold_sql
from shoplake.ingest import queries as ingest
from shoplake.ingest import sql as ingest_sql
from shoplake.ml import queries as ml
from shoplake.ml import sql as ml_sql
from shoplake.plans import queries as plans
from shoplake.plans import sql as plans_sql
from shoplake.quality import queries as quality
from shoplake.quality import sql as quality_sql
from shoplake.silver import queries as silver
from shoplake.silver import sql as silver_sql
from shoplake.streaming import queries as streaming
from shoplake.streaming import sql as streaming_sql
from tests.support import assert_tables_equal

EXPECTED = {
    ingest.load_csv_tables: ingest_sql.LOADED_TABLES,
    ingest.load_csv_by_header: ingest_sql.VALUES_BY_HEADER,
    ingest.malformed_csv_lines: ingest_sql.MALFORMED_LINES,
    ingest.csv_column_types: ingest_sql.COLUMN_TYPES,
    ingest.database_table_extract: ingest_sql.SOURCE_ROWS,
    ingest.publish_rejects: ingest_sql.REJECTED_ROWS,
    ingest.message_field_census: ingest_sql.FIELD_PROFILE,
    ingest.topic_partition_health: ingest_sql.PARTITION_HEALTH,
    bronze.bronze_backfill_by_hour: bronze_sql.LINES_BY_MESSAGE_HOUR,
    bronze.bronze_line_accounting: bronze_sql.LINE_RECONCILIATION,
    bronze.bronze_late_arrivals: bronze_sql.LATE_ARRIVALS,
    silver.lenient_casts: silver_sql.CAST_FAILURES,
    silver.silver_rebuild_ordered: silver_sql.LATEST_RECORDS_WITH_MESSAGE_TIME,
    silver.silver_upsert: silver_sql.UPSERTED_SILVER,
    silver.erase_deleted_customers: silver_sql.SILVER_AFTER_ERASURE,
    silver.live_customers: silver_sql.CURRENT_CUSTOMERS,
    silver.churn_transitions_daily: silver_sql.CHURN_TRANSITIONS,
    silver.silver_key_conflicts: silver_sql.KEY_CONFLICTS,
    silver.source_silver_diff: silver_sql.SOURCE_DIFFERENCES,
    gold.silver_to_gold: gold_sql.CUSTOMER_KPIS,
    gold.kpis_by_segment: gold_sql.SEGMENT_KPIS,
    gold.kpis_daily_snapshot: gold_sql.DAILY_SNAPSHOTS,
    gold.churn_by_income_decile: gold_sql.INCOME_DECILES,
    gold.point_in_time_training_set: gold_sql.LABELS_WITH_HISTORY,
    quality.validate_silver: quality_sql.VALIDATION_REPORT,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.duplicate_customer_ids: quality_sql.DUPLICATE_CUSTOMERS,
    quality.quarantine_silver_rows: quality_sql.ROW_DESTINATIONS,
    quality.unexpected_value_counts: quality_sql.TOP_INVALID_VALUES,
    quality.quality_failures_by_country: quality_sql.FAILURES_BY_COUNTRY,
    changes.change_dead_letters: changes_sql.DEAD_LETTERS,
    changes.change_journal: changes_sql.JOURNAL,
    changes.change_chain_breaks: changes_sql.CHAIN_BREAKS,
    changes.current_customer_contacts: changes_sql.CURRENT_CONTACTS,
    changes.merge_order_changes: changes_sql.MERGED_ORDERS,
    changes.orders_as_of: changes_sql.ORDERS_AS_OF,
    changes.product_price_history: changes_sql.PRICE_HISTORY,
    changes.enriched_orders: changes_sql.ENRICHED_ORDERS,
    changes.customer_order_features: changes_sql.ORDER_FEATURES,
    changes.orphan_orders: changes_sql.ORPHAN_ORDERS,
    changes.orders_at_historic_price: changes_sql.ORDER_TIME_PRICES,
    changes.daily_revenue: changes_sql.DAILY_REVENUE,
    changes.top_products_by_country: changes_sql.BEST_SELLERS,
    changes.linked_accounts: changes_sql.LINKED_ACCOUNTS,
    ml.training_frame: ml_sql.TRAINING_FRAME,
    ml.imputation_values: ml_sql.FILL_VALUES,
    ml.encode_requests: ml_sql.ENCODED_RECORDS,
    ml.validate_requests: ml_sql.REQUEST_REPORT,
    ml.label_balance: ml_sql.LABEL_CLASSES,
    ml.feature_auc: ml_sql.SINGLE_FEATURE_AUC,
    ml.threshold_metrics: ml_sql.CUTOFF_RULES,
    ml.feature_drift: ml_sql.FEATURE_DRIFT,
    streaming.stream_customer_changes: streaming_sql.CUSTOMER_AFTER_IMAGES,
    streaming.stream_order_changes: streaming_sql.ORDER_AFTER_IMAGES,
    streaming.stream_product_changes: streaming_sql.PRODUCT_AFTER_IMAGES,
    streaming.stream_latest_customers: streaming_sql.LATEST_CUSTOMERS,
    streaming.stream_gold_kpis: gold_sql.CUSTOMER_KPIS,
    streaming.stream_quality_hourly: streaming_sql.HOURLY_QUALITY,
    streaming.stream_late_cutoff: streaming_sql.CLOSED_HOURLY_WINDOWS,
    streaming.stream_order_upserts: streaming_sql.ORDER_MIRROR,
    streaming.stream_change_counts: streaming_sql.CHANGE_COUNTS,
    streaming.stream_product_units: streaming_sql.PRODUCT_UNITS,
    streaming.stream_order_sessions: streaming_sql.ORDER_SESSIONS,
    streaming.stream_signup_orders: streaming_sql.SIGNUP_ORDERS,
    plans.gated_hourly_run: plans_sql.GATED_STEPS,
}

# Queries that, given empty input, still produce a report or read back a folder with no data.
WITHOUT_INPUT = [
    ingest.load_csv_tables,
    ingest.load_csv_by_header,
    bronze.bronze_backfill_by_hour,
    silver.silver_upsert,
    silver.silver_key_conflicts,
    gold.silver_to_gold,
    quality.validate_silver,
    quality.column_profile,
    changes.change_chain_breaks,
    changes.linked_accounts,
    ml.imputation_values,
    ml.feature_auc,
    ml.feature_drift,
    streaming.stream_gold_kpis,
    streaming.stream_late_cutoff,
    streaming.stream_order_upserts,
    streaming.stream_signup_orders,
    plans.gated_hourly_run,
]


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, tables, query):
    assert_tables_equal(query(spark, tables.path), tables.sql(EXPECTED[query]))


@pytest.mark.parametrize("query", WITHOUT_INPUT)
def test_query_matches_reference_sql_on_empty_tables(spark, empty, query):
    assert_tables_equal(query(spark, empty.path), empty.sql(EXPECTED[query]))

"""Entry points that run the streaming jobs to completion on a directory of input tables.

Each starts its stream in a new scratch directory and returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.bronze.records import landed_messages
from shoplake.gold.kpis import KPI_TYPES
from shoplake.ml.queries import trained_registry
from shoplake.schemas import CDC_FIELDS, SILVER_SCHEMA, ddl, string_ddl
from shoplake.sources.inputs import Inputs
from shoplake.sources.lines import read_lines
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.tables import read_record, read_table
from shoplake.streaming import customers, feeds, landing, late_cutoff, orders, signups
from shoplake.streaming.runner import AVAILABLE_NOW, await_all


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customers topic into bronze and return the ingested messages."""
    messages = Inputs(spark, data_dir).messages("customer_topic", streaming=True)
    bronze_path = new_scratch_path(spark, "bronze")
    unreadable_path = new_scratch_path(spark, "unreadable")
    await_all(
        landing.land_topic(
            messages, bronze_path, unreadable_path, trigger=AVAILABLE_NOW
        )
    )
    return landed_messages(read_lines(spark, bronze_path))


def view_change_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from the three CDC topics with pretty-printed JSON values."""
    messages = Inputs(spark, data_dir).all_changes(streaming=True)
    sink_path = _run_to_completion(
        spark, feeds.view_topics, messages, sink_format="parquet"
    )
    return read_table(spark, sink_path, feeds.VIEW_SCHEMA)


def stream_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-image of each customer CDC event."""
    return _extract_after_images(spark, data_dir, "customer_cdc")


def stream_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-image of each order CDC event."""
    return _extract_after_images(spark, data_dir, "order_cdc")


def stream_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-image of each product CDC event."""
    return _extract_after_images(spark, data_dir, "product_cdc")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze records into silver and return the silver table."""
    silver_path = _run_to_completion(
        spark, customers.follow_bronze, Inputs(spark, data_dir).bronze(streaming=True)
    )
    return read_table(spark, silver_path, SILVER_SCHEMA)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest state from the customers topic."""
    messages = Inputs(spark, data_dir).messages("customer_topic", streaming=True)
    table_path = _run_to_completion(spark, customers.keep_latest_customers, messages)
    return customers.read_latest_customers(spark, table_path)


def stream_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold KPI record after streaming all silver rows."""
    silver = Inputs(spark, data_dir).stream("customer_profiles")
    gold_path = _run_to_completion(
        spark,
        customers.keep_gold_record,
        silver,
        state_path=new_scratch_path(spark, "state"),
    )
    return read_record(spark, gold_path, ddl(KPI_TYPES))


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly pass/fail result of each value rule on the customers topic."""
    messages = Inputs(spark, data_dir).messages("customer_topic", streaming=True)
    table_path = _run_to_completion(spark, customers.keep_hourly_quality, messages)
    return customers.read_hourly_quality(spark, table_path)


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the model, then score the request stream and return the predictions."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.stream("scoring_requests")
    table_path = _run_to_completion(
        spark, customers.score_request_stream, requests, trained_registry(inputs)
    )
    return read_table(spark, table_path, customers.SCORE_SCHEMA)


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly customer metrics and late message counts, allowing one hour of lateness."""
    messages = Inputs(spark, data_dir).stream("customer_topic")
    return late_cutoff.read_hourly_figures(
        spark, _run_to_completion(spark, late_cutoff.close_hours, messages)
    )


def stream_order_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table mirrored from its CDC topic."""
    messages = Inputs(spark, data_dir).messages("order_cdc", streaming=True)
    return orders.read_order_mirror(
        spark, _run_to_completion(spark, orders.mirror_orders, messages)
    )


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery and distinct change counts per table, commit hour and operation."""
    messages = Inputs(spark, data_dir).all_changes(streaming=True)
    return orders.read_change_counts(
        spark, _run_to_completion(spark, orders.keep_change_counts, messages)
    )


def stream_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the added, removed and net units per product from order CDC events."""
    messages = Inputs(spark, data_dir).messages("order_cdc", streaming=True)
    return orders.read_product_units(
        spark, _run_to_completion(spark, orders.keep_product_units, messages)
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping sessions."""
    messages = Inputs(spark, data_dir).messages("order_cdc", streaming=True)
    return orders.read_order_sessions(
        spark, _run_to_completion(spark, orders.keep_order_sessions, messages)
    )


def stream_signup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed within a day of the customer's signup."""
    inputs = Inputs(spark, data_dir)
    streams = [
        inputs.messages(table, streaming=True)
        for table in ("customer_cdc", "order_cdc")
    ]
    table_path = _run_to_completion(spark, signups.match_signup_orders, *streams)
    return read_table(spark, table_path, signups.SIGNUP_ORDER_SCHEMA)


def _extract_after_images(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    messages = Inputs(spark, data_dir).messages(table, streaming=True)
    fields = CDC_FIELDS[table]
    sink_path = _run_to_completion(spark, feeds.unpack_changes, messages, fields)
    return read_table(spark, sink_path, string_ddl(fields))


def _run_to_completion(
    spark: SparkSession, job: Callable[..., StreamingQuery], *inputs, **options
) -> str:
    """Run `job(*inputs, <scratch path>, **options)` on all available input and return the path."""
    output_path = new_scratch_path(spark, job.__name__)
    await_all(job(*inputs, output_path, trigger=AVAILABLE_NOW, **options))
    return output_path

"""Customer streaming jobs: silver, latest state, gold KPIs, hourly quality and churn scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.clock import HOUR_MS, period_start
from shoplake.functions.json_text import parse_objects, utf8_text
from shoplake.gold import kpis
from shoplake.ml.features import explode_requests
from shoplake.ml.registry import ModelRegistry
from shoplake.operators.dedupe import latest_per_key
from shoplake.quality.rules import meets_threshold
from shoplake.quality.suites import value_rules_for
from shoplake.quality.validation import count_rule_violations
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMER_TYPES,
    FEATURES,
    MESSAGE_POSITION,
    SILVER_COLUMNS,
    SILVER_KEY,
    NON_DOUBLE_FIELDS,
    BronzeStream,
    MessageStream,
    RequestStream,
    SilverStream,
    ddl,
    string_struct,
)
from shoplake.silver.build import parse_silver_records, cast_customer_fields
from shoplake.sources.tables import write_record
from shoplake.sources.versioned import VersionedTable
from shoplake.streaming.runner import EVERY_30_SECONDS, Trigger, start_foreach_batch
from shoplake.streaming.running_table import IncrementalTable, TableWriter
from shoplake.streaming.sinks import append_batches
from shoplake.streaming.state import deduplicate_stream

SCORE_SCHEMA = "request_id bigint, record_no int, sent_ms bigint, churn_probability double, prediction int"

_MESSAGE_SORT_COLUMNS = ("msg_ts", *MESSAGE_POSITION)
_HOURLY_QUALITY_KEYS = ("hour_start_ms", "column_name", "mostly")

_LATEST_CUSTOMERS = IncrementalTable(
    f"{ddl(CUSTOMER_TYPES)}, msg_ts timestamp, partition_no int, msg_offset bigint",
    keys=["customer_id"],
    merge=lambda df: latest_per_key(df, ["customer_id"], _MESSAGE_SORT_COLUMNS),
)
_HOURLY_QUALITY = IncrementalTable(
    "hour_start_ms bigint, column_name string, mostly double, considered bigint, unexpected bigint",
    keys=_HOURLY_QUALITY_KEYS,
    merge=lambda df: df.groupBy(*_HOURLY_QUALITY_KEYS).agg(
        F.sum("considered").alias("considered"), F.sum("unexpected").alias("unexpected")
    ),
)
_GOLD_METRICS = IncrementalTable(
    ddl(kpis.PARTIAL_KPI_TYPES), keys=[], merge=kpis.add_up_figures
)
# Number of previous gold versions to retain for in-flight readers.
_RETAINED_GOLD_RECORDS = 10


def with_customer_fields(
    messages: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Add typed customer columns and `is_readable`, true if the value is a valid JSON object."""
    non_double_fields = [name for name in fields if name in NON_DOUBLE_FIELDS]
    parsed_df = parse_objects(
        messages,
        utf8_text("msg_value"),
        string_struct(fields),
        "data",
        non_double_fields,
    )
    is_readable = isnotnull("data").alias("is_readable")
    return parsed_df.select(
        *messages.columns, *cast_customer_fields("data.", fields), is_readable
    )


def follow_bronze(
    bronze: BronzeStream, silver_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Append incoming bronze records to silver, deduplicating on the silver key."""
    silver_df = parse_silver_records(bronze).select(*SILVER_COLUMNS)
    return append_batches(
        deduplicate_stream(silver_df, SILVER_KEY), silver_path, trigger
    )


def keep_latest_customers(
    messages: MessageStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Upsert each customer's latest state. Late messages never overwrite newer state."""
    valid_df = with_customer_fields(messages).filter("customer_id IS NOT NULL")
    updates_df = valid_df.select(*CUSTOMER_FIELDS, *_MESSAGE_SORT_COLUMNS)
    return _LATEST_CUSTOMERS.follow(updates_df, table_path, trigger)


def read_latest_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table of each customer's latest state."""
    customers_df = _LATEST_CUSTOMERS.read(spark, table_path)
    return customers_df.selectExpr(*CUSTOMER_FIELDS, "unix_millis(msg_ts) AS ts_ms")


def keep_gold_record(
    silver: SilverStream,
    gold_path: str,
    state_path: str,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Replace the gold JSON record after each silver micro-batch without rereading older rows.

    The state store holds only the customer IDs seen so far. All other metrics are accumulated in a
    single stored row of partial aggregates.
    """
    spark = silver.sparkSession
    metrics_writer = TableWriter(_GOLD_METRICS, spark, state_path)
    gold_table = VersionedTable(spark, gold_path)

    def publish_kpis(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = batch_df.groupBy("is_new_id").agg(
            struct(*kpis.partial_kpi_aggregates()).alias("part")
        )
        increment_df = partials_df.selectExpr(
            "first(if(is_new_id, NULL, part), true) AS rows",
            "sum(if(is_new_id, part.rows_total, 0)) AS customers_distinct",
        )
        count_columns = ["rows_total", "customers_distinct"]
        metrics_writer.store(
            increment_df.select("rows.*", "customers_distinct").fillna(
                0, count_columns
            ),
            batch_id,
        )
        write_record(
            kpis.finalize_kpis(_GOLD_METRICS.read(spark, state_path)), gold_table
        )
        gold_table.drop_superseded(keep=_RETAINED_GOLD_RECORDS)

    new_ids_df = deduplicate_stream(
        silver.select("customer_id").dropna(), ["customer_id"]
    )
    flagged_ids_df = new_ids_df.withColumn("is_new_id", lit(True))
    updates_df = silver.unionByName(flagged_ids_df, allowMissingColumns=True)
    return start_foreach_batch(updates_df, publish_kpis, state_path, trigger)


def keep_hourly_quality(
    messages: MessageStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Count hourly value rule violations in the customers topic to catch a bad release early."""
    rules = value_rules_for(CUSTOMER_FIELDS)
    rule_columns = [rule.column for rule in rules]
    hour_start = period_start(unix_millis("msg_ts"), HOUR_MS).alias("hour_start_ms")
    values_df = (
        with_customer_fields(messages, rule_columns)
        .filter("is_readable")
        .select(hour_start, *rule_columns)
    )
    report_writer = TableWriter(_HOURLY_QUALITY, messages.sparkSession, table_path)

    def write_violation_counts(batch_df: DataFrame, batch_id: int) -> None:
        report_writer.store(
            count_rule_violations(batch_df, ["hour_start_ms"], rules), batch_id
        )

    return start_foreach_batch(values_df, write_violation_counts, table_path, trigger)


def read_hourly_quality(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the hourly quality report with a pass/fail result for each rule."""
    passed = meets_threshold(col("considered"), col("unexpected"), col("mostly"))
    return (
        _HOURLY_QUALITY.read(spark, table_path)
        .withColumn("passed", passed)
        .drop("mostly")
    )


def score_request_stream(
    requests: RequestStream,
    registry: ModelRegistry,
    table_path: str,
    version: int | None = None,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Score incoming requests with a registered model and deduplicate retries.

    Deduplication runs after scoring so the state store holds small predictions, not full requests.
    """
    predictions_df = (
        registry.load(version).score(explode_requests(requests)).drop(*FEATURES)
    )
    return append_batches(
        deduplicate_stream(predictions_df, ["request_id", "record_no"]),
        table_path,
        trigger,
    )

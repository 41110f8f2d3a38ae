"""CDC streaming jobs. Results are independent of arrival order, batch boundaries and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shoplake.changes.envelope import (
    CHANGE_ORDER,
    created_rows,
    last_changes,
    parse_changes,
)
from shoplake.functions.casts import to_integer
from shoplake.functions.clock import HOUR_MS, MINUTE_MS, period_start
from shoplake.operators.intervals import merge_close_spans
from shoplake.schemas import ORDER_FIELDS, MessageStream, MultiTopicStream, string_ddl
from shoplake.streaming.runner import EVERY_30_SECONDS, Trigger
from shoplake.streaming.running_table import IncrementalTable
from shoplake.streaming.state import deduplicate_stream, count_rows_and_new_keys

SESSION_GAP_MS = 30 * MINUTE_MS

_CHANGE_COUNT_KEYS = ("source_table", "hour_start_ms", "op")

_ORDER_MIRROR = IncrementalTable(
    f"{string_ddl(ORDER_FIELDS)}, op string, lsn bigint, partition_no int, msg_offset bigint",
    keys=["id"],
    merge=last_changes,
)
_CHANGE_COUNTS = IncrementalTable(
    "source_table string, hour_start_ms bigint, op string, total bigint, new_keys bigint",
    keys=_CHANGE_COUNT_KEYS,
    merge=lambda df: df.groupBy(*_CHANGE_COUNT_KEYS).agg(
        F.max("total").alias("total"), F.sum("new_keys").alias("new_keys")
    ),
)
_PRODUCT_UNITS = IncrementalTable(
    "product_id string, units_added bigint, units_removed bigint",
    keys=["product_id"],
    merge=lambda df: df.groupBy("product_id").agg(
        F.sum("units_added").alias("units_added"),
        F.sum("units_removed").alias("units_removed"),
    ),
)
_ORDER_SESSIONS = IncrementalTable(
    "customer_id string, first_ms bigint, last_ms bigint, order_count bigint",
    keys=["customer_id"],
    merge=lambda df: merge_close_spans(
        df, "customer_id", "order_count", SESSION_GAP_MS
    ),
)


def mirror_orders(
    orders: MessageStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Mirror the orders table by applying its inserts, updates and deletes as they arrive.

    Deletes are stored as tombstones so that an out-of-order event cannot restore a deleted order.
    """
    changes_df = parse_changes(orders, ORDER_FIELDS).select(
        *ORDER_FIELDS, "op", *CHANGE_ORDER
    )
    return _ORDER_MIRROR.follow(changes_df, table_path, trigger)


def read_order_mirror(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the mirrored orders table, excluding tombstones."""
    return (
        _ORDER_MIRROR.read(spark, table_path)
        .filter("op != 'd'")
        .select(*ORDER_FIELDS, "lsn")
    )


def keep_change_counts(
    messages: MultiTopicStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Count deliveries and distinct changes per table, commit hour and operation."""
    changes_df = parse_changes(messages, keep=["source_table"])
    changes_df = changes_df.withColumn(
        "hour_start_ms", period_start("commit_ms", HOUR_MS)
    )
    updates_df = count_rows_and_new_keys(changes_df, _CHANGE_COUNT_KEYS, ["id", "lsn"])
    return _CHANGE_COUNTS.follow(updates_df, table_path, trigger)


def read_change_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the hourly counts of deliveries and changes."""
    return _CHANGE_COUNTS.read(spark, table_path).toDF(
        *_CHANGE_COUNT_KEYS, "deliveries", "change_count"
    )


def keep_product_units(
    orders: MessageStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Maintain units ordered per product by adding after-images and retracting before-images."""
    changes_df = parse_changes(
        orders, ["id", "product_id", "quantity"], keep=["before"]
    ).selectExpr(
        "id",
        "lsn",
        "op",
        "product_id",
        "quantity",
        "before.product_id AS old_product_id",
        "before.quantity AS old_quantity",
    )
    unpivot_expr = """stack(2, op != 'd', true, product_id, quantity,
                        op IN ('u', 'd'), false, old_product_id, old_quantity)
               AS (applies, adds, product_id, quantity)"""
    deltas_df = (
        deduplicate_stream(changes_df, changes_df.columns)
        .selectExpr(unpivot_expr)
        .withColumn("units", to_integer("quantity").cast("bigint"))
        .filter("applies AND product_id IS NOT NULL AND units IS NOT NULL")
        .selectExpr(
            "product_id",
            "if(adds, units, 0) AS units_added",
            "if(adds, 0, units) AS units_removed",
        )
    )
    return _PRODUCT_UNITS.follow(deltas_df, table_path, trigger)


def read_product_units(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the running unit totals per product."""
    units_df = _PRODUCT_UNITS.read(spark, table_path)
    return units_df.withColumn("net_units", col("units_added") - col("units_removed"))


def keep_order_sessions(
    orders: MessageStream, table_path: str, trigger: Trigger = EVERY_30_SECONDS
) -> StreamingQuery:
    """Sessionize each customer's new orders using a 30-minute inactivity gap.

    Each order starts as its own session and is merged with adjacent sessions, so a late-arriving
    order can still bridge two stored sessions.
    """
    new_orders_df = created_rows(orders, ["id", "customer_id"]).filter(
        "customer_id IS NOT NULL"
    )
    sessions_df = deduplicate_stream(new_orders_df, new_orders_df.columns).selectExpr(
        "customer_id",
        "commit_ms AS first_ms",
        "commit_ms AS last_ms",
        "1L AS order_count",
    )
    return _ORDER_SESSIONS.follow(sessions_df, table_path, trigger)


def read_order_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the shopping sessions, including those still open."""
    return _ORDER_SESSIONS.read(spark, table_path)

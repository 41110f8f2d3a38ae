"""The gold training table: churn labels with point-in-time order history features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, posexplode, struct

from shoplake.changes.orders import placed_orders
from shoplake.functions.clock import DAY_MS
from shoplake.operators.ordered import with_running_aggregates
from shoplake.schemas import LABEL, SILVER_KEY, Messages, Silver
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import replace_table


def publish_training_set(
    silver: Silver,
    orders: Messages,
    products: Messages,
    table_path: str,
    recent_ms: int = 7 * DAY_MS,
) -> DataFrame:
    """Overwrite the training table with every timestamped churn label and its order features.

    Only orders placed strictly before the label are used, to prevent data leakage. The features are
    the order count, the count of orders at most `recent_ms` old, the mean amount using prices as of
    order time, and the time since the last order.
    """
    labels = silver.filter(f"{LABEL} IN (0, 1) AND ts_ms >= 0").select(
        *SILVER_KEY, LABEL
    )
    training_df = with_order_history(
        labels, placed_orders(orders, products, "customer_id"), recent_ms
    )
    return replace_table(training_df, table_path)


def with_order_history(
    labels: DataFrame, orders: DataFrame, recent_ms: int
) -> DataFrame:
    """Add features computed from each label's prior `orders` (customer_id, ordered_ms, amount).

    Instead of being joined, labels and orders are unioned into one timeline per customer. Each label
    looks up the running totals at its own timestamp and at the start of its lookback window. To
    handle skew, the timeline of a hot customer key is split across tasks.
    """
    lookups = labels.select(
        struct("*").alias("label"),
        col("customer_id").cast("string"),
        posexplode(array("ts_ms", col("ts_ms") - recent_ms)).alias(
            "reading", "time_ms"
        ),
    )
    order_events = orders.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "ordered_ms AS time_ms",
        "ordered_ms",
        "1L AS orders",
        "bigint(amount IS NOT NULL) AS priced",
        "amount",
        "hash(*) AS draw",
    )
    # The `draw` tiebreaker is null for lookups, so they sort before orders in the same millisecond.
    timeline = materialize(
        lookups.unionByName(order_events, allowMissingColumns=True), "timeline"
    )
    sum_cols = ["orders", "priced", "amount"]
    max_cols = ["ordered_ms"]
    running_totals = with_running_aggregates(
        timeline, ["customer_id"], ["time_ms", "draw"], sum_cols, max_cols
    )
    prior_totals = struct(
        "orders_before", "priced_before", "amount_before", "ordered_ms_before"
    )
    return (
        running_totals.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            min_by(prior_totals, "reading").alias("all"),
            F.min("orders_before").alias("old_orders"),
        )
        .selectExpr(
            "label.*",
            "all.orders_before AS prior_orders",
            "all.orders_before - old_orders AS recent_orders",
            "try_divide(all.amount_before, all.priced_before) AS prior_order_value",
            "try_subtract(label.ts_ms, all.ordered_ms_before) AS idle_ms",
        )
    )

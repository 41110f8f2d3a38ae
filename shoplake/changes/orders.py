"""Order enrichment and aggregation using customer and product data.

Orders are heavily skewed toward the guest account and the best-selling products, so every join
here distributes its hot keys across partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, isnull, when

from shoplake.changes.envelope import (
    current_rows,
    deduplicate_changes,
    last_changes,
    parse_changes,
)
from shoplake.functions.casts import to_double, to_integer
from shoplake.functions.clock import DAY_MS, period_start
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.joins import as_of_join, join_lookup_tables
from shoplake.operators.ordered import top_per_group
from shoplake.schemas import (
    CONTACT_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    Messages,
    Silver,
)
from shoplake.sources.tables import replace_table

_ORDER_KEY_FIELDS = ("id", "customer_id", "product_id")


def enrich_orders(
    customers: Messages, orders: Messages, products: Messages, table_path: str
) -> DataFrame:
    """Overwrite the table of current orders, enriched with current customer, product and amount."""
    contacts = current_rows(customers, CONTACT_FIELDS).toDF(
        "customer_id", "customer_name", "email"
    )
    lookups = {"customer_id": contacts, "product_id": _current_products(products)}
    enriched = join_lookup_tables(
        _current_orders(orders), lookups, spread_by="order_id"
    ).selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        "customer_name",
        "email",
        "product_name",
        "quantity",
        "price",
        "quantity * price AS amount",
    )
    return replace_table(enriched, table_path)


def derive_order_features(
    customers: Messages, orders: Messages, products: Messages, table_path: str
) -> DataFrame:
    """Overwrite the table of order count, revenue and average order value per current customer."""
    lookups = {"product_id": _current_products(products)}
    priced_orders = join_lookup_tables(
        _current_orders(orders), lookups, spread_by="order_id"
    )
    totals = priced_orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        *_revenue_aggregates(col("quantity") * col("price")),
    )
    features = (
        current_rows(customers, ["id"])
        .toDF("customer_id")
        .join(totals, "customer_id", "left")
        .fillna(0, ["total_orders", "priced_orders"])
    )
    return replace_table(features, table_path)


def find_orphans(
    customers: Messages, orders: Messages, products: Messages
) -> DataFrame:
    """Find the current orders whose customer or product is missing, unknown or deleted."""
    lookups = {
        "customer_id": _latest_ops(customers).toDF("customer_id", "customer_op"),
        "product_id": _latest_ops(products).toDF("product_id", "product_op"),
    }
    return (
        join_lookup_tables(
            current_rows(orders, _ORDER_KEY_FIELDS), lookups, spread_by="id"
        )
        .select(
            *_ORDER_KEY_FIELDS,
            _foreign_key_status("customer"),
            _foreign_key_status("product"),
        )
        .withColumnRenamed("id", "order_id")
        .filter("customer_state != 'ok' OR product_state != 'ok'")
    )


def price_at_order_time(orders: Messages, products: Messages) -> DataFrame:
    """Price each newly placed order using the product price as of the order's commit time."""
    return placed_orders(orders, products)


def placed_orders(
    orders: DataFrame, products: DataFrame, *extra_fields: str
) -> DataFrame:
    """Return the rows of `price_at_order_time` with the order's `extra_fields` appended."""
    fields = ["id", "product_id", *extra_fields]
    new_orders = (
        deduplicate_changes(parse_changes(orders, [*fields, "quantity"]))
        .filter("op = 'c'")
        .select(*fields, "lsn", "commit_ms", to_integer("quantity").alias("quantity"))
    )
    prices = deduplicate_changes(parse_changes(products, ["id", "price"])).select(
        col("id").alias("product_id"),
        "commit_ms",
        "lsn",
        when(col("op") != "d", to_double("price")).alias("price"),
    )
    priced_orders = as_of_join(
        new_orders, prices, "product_id", "commit_ms", tiebreak="lsn"
    )
    return priced_orders.selectExpr(
        "id AS order_id",
        "lsn",
        "commit_ms AS ordered_ms",
        "product_id",
        "quantity",
        "version.price",
        "quantity * version.price AS amount",
        *extra_fields,
    )


def revenue_by_day(orders: Messages, products: Messages) -> DataFrame:
    """Aggregate daily revenue from newly placed orders, using prices as of order time.

    Orders without a valid quantity or price are counted but contribute no revenue.
    """
    return (
        price_at_order_time(orders, products)
        .groupBy(period_start("ordered_ms", DAY_MS).alias("day_start_ms"))
        .agg(count("*").alias("placed_orders"), *_revenue_aggregates(col("amount")))
    )


def best_sellers_by_country(
    orders: Messages, silver: Silver, top: int = 10
) -> DataFrame:
    """Rank each country's most ordered products, with the share ordered by churned customers.

    Country and churn come from the customer's latest silver row, even if that row is a delete.
    """
    versions = silver.select("customer_id", "ts_ms", "country", "churn")
    profiles = latest_per_key(versions, ["customer_id"], ["ts_ms"]).selectExpr(
        "string(customer_id) AS customer_id", "country", "churn"
    )
    purchases = (
        current_rows(orders, _ORDER_KEY_FIELDS)
        .filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("orders"))
    )
    sales = (
        join_lookup_tables(
            purchases, {"customer_id": profiles}, spread_by="product_id", how="inner"
        )
        .groupBy("country", "product_id")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("buyers"),
            expr("sum(if(churn = 1, orders, 0)) / sum(orders) AS churned_share"),
        )
    )
    return top_per_group(
        sales, ["country"], [desc("order_count"), "product_id"], top
    ).select(
        "country", "rank_no", "product_id", "order_count", "buyers", "churned_share"
    )


def _current_orders(orders: DataFrame) -> DataFrame:
    current = current_rows(orders, ORDER_FIELDS).withColumnRenamed("id", "order_id")
    return current.withColumn("quantity", to_integer("quantity"))


def _current_products(products: DataFrame) -> DataFrame:
    current = current_rows(products, PRODUCT_FIELDS).toDF(
        "product_id", "product_name", "price"
    )
    return current.withColumn("price", to_double("price"))


def _revenue_aggregates(amount: Column) -> list[Column]:
    return [
        count(amount).alias("priced_orders"),
        F.sum(amount).alias("revenue"),
        avg(amount).alias("avg_order_value"),
    ]


def _latest_ops(messages: DataFrame) -> DataFrame:
    return last_changes(parse_changes(messages)).select("id", "op")


def _foreign_key_status(entity: str) -> Column:
    return (
        when(isnull(f"{entity}_id"), "missing")
        .when(isnull(f"{entity}_op"), "unknown")
        .when(col(f"{entity}_op") == "d", "deleted")
        .otherwise("ok")
        .alias(f"{entity}_state")
    )

"""Metrics for live (non-deleted) customers: daily snapshots and income deciles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead

from shoplake.functions.clock import DAY_MS, period_number
from shoplake.functions.values import finite
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.intervals import OPEN_END, sum_covering_spans
from shoplake.operators.ordered import with_running_aggregates
from shoplake.schemas import Silver
from shoplake.silver.versions import NOT_DELETED, get_current_customers
from shoplake.sources.tables import replace_table

# Additive partial aggregates over customers, followed by the means derived from them.
_PARTIAL_SUMS = {
    "customers": "count(*)",
    "churned": "count_if(churn = 1)",
    "labelled": "count_if(churn IN (0, 1))",
    "income_sum": "sum(income)",
    "incomes": "count(income)",
    "orders_sum": "sum(total_orders)",
    "order_counts": "count(total_orders)",
}
_CHURN_RATE = "try_divide(churned, labelled) AS churn_rate"
_MEAN_INCOME = "try_divide(income_sum, incomes) AS avg_income_usd"
_MEAN_ORDERS = "try_divide(orders_sum, order_counts) AS avg_total_orders"


def daily_snapshots(silver: Silver) -> DataFrame:
    """Compute end-of-day metrics for live customers on each day that has a new version.

    A customer's last version of a day is valid until that customer's next day with a version.
    Identical intervals are pre-aggregated, so the cost scales with the number of versions rather
    than with customers times days.
    """
    versions = silver.filter("ts_ms >= 0").select(
        "customer_id",
        period_number("ts_ms", DAY_MS).alias("start"),
        "ts_ms",
        "op",
        "churn",
        finite("annual_income_usd").alias("income"),
        "total_orders",
    )
    # This window runs after deduplication, so it processes only one row per customer per day.
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    daily_states = latest_per_key(versions, ["customer_id", "start"], ["ts_ms"])
    daily_states = daily_states.withColumn(
        "stop", lead("start", default=OPEN_END).over(customer_window)
    )
    intervals = _partial_sums(daily_states.filter(NOT_DELETED), "start", "stop")
    days = versions.select(col("start").alias("point")).distinct()
    return sum_covering_spans(days, intervals, list(_PARTIAL_SUMS)).selectExpr(
        f"point * {DAY_MS} AS day_start_ms",
        "coalesce(customers, 0) AS live_customers",
        "coalesce(churned, 0) AS churned_customers",
        _CHURN_RATE,
        _MEAN_INCOME,
        _MEAN_ORDERS,
    )


def publish_daily_snapshots(silver: Silver, table_path: str) -> DataFrame:
    """Overwrite the gold table of end-of-day customer metrics."""
    return replace_table(daily_snapshots(silver), table_path)


def income_deciles(silver: Silver) -> DataFrame:
    """Compute churn and order metrics for live customers by exact income decile.

    Equal incomes share a decile. Customers without a finite income are assigned to decile 0.
    """
    customers = get_current_customers(
        silver, "annual_income_usd", "total_orders", "churn"
    )
    by_income = _partial_sums(
        customers.withColumn("income", finite("annual_income_usd")), "income"
    )
    by_income = by_income.withColumn("has_income", isnotnull("income"))
    ranked = with_running_aggregates(
        by_income, ["has_income"], ["income"], sums=["customers"]
    )
    decile = expr(
        "int(if(has_income, 1 + 10 * customers_before DIV customers_total, 0))"
    )
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        F.min("income").alias("min_income"),
        F.max("income").alias("max_income"),
        *(F.sum(name).alias(name) for name in _PARTIAL_SUMS),
    )
    return deciles.selectExpr(
        "decile", "customers", "min_income", "max_income", _CHURN_RATE, _MEAN_ORDERS
    )


def _partial_sums(customers: DataFrame, *keys: str) -> DataFrame:
    aggregates = [expr(sql).alias(name) for name, sql in _PARTIAL_SUMS.items()]
    return customers.groupBy(*keys).agg(*aggregates)

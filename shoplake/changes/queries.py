"""CDC job entry points. Inputs are read from `data_dir`; writes go to a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.changes import accounts, audit, orders, tables
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.versioned import VersionedTable

# 8 January 2026, 00:00 UTC.
DEFAULT_AS_OF_MS = 1_767_830_400_000


def change_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the CDC messages that cannot be applied."""
    messages = Inputs(spark, data_dir).all_changes()
    return audit.quarantine_dead_letters(
        messages, new_scratch_path(spark, "dead-letters")
    )


def change_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single audit journal of all customer, order and product changes."""
    topics = Inputs(spark, data_dir).change_topics()
    return audit.write_journal(*topics, new_scratch_path(spark, "journal"))


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order changes that indicate an earlier change is missing."""
    return audit.chain_breaks(Inputs(spark, data_dir).messages("order_cdc"))


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of commit-to-topic lag for each source table."""
    return audit.capture_lag(Inputs(spark, data_dir).all_changes())


def current_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current name and email of every customer."""
    customers = Inputs(spark, data_dir).messages("customer_cdc")
    return tables.rebuild_contacts(customers, new_scratch_path(spark, "contacts"))


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported orders into a table, then merge in changes from the CDC topic."""
    inputs = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_scratch_path(spark, "orders"))
    tables.store_exported_orders(inputs.exports(), table)
    return tables.merge_orders(table, inputs.messages("order_cdc"))


def orders_as_of(
    spark: SparkSession, data_dir: str, moment_ms: int = DEFAULT_AS_OF_MS
) -> DataFrame:
    """Return a point-in-time snapshot of the orders table, with each order's later outcome."""
    return tables.restore_orders(
        Inputs(spark, data_dir).messages("order_cdc"), moment_ms
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's price history, with the validity period of each price."""
    products = Inputs(spark, data_dir).messages("product_cdc")
    return tables.rebuild_price_history(products, new_scratch_path(spark, "prices"))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current orders with their customer, product and amount."""
    topics = Inputs(spark, data_dir).change_topics()
    return orders.enrich_orders(*topics, new_scratch_path(spark, "priced-orders"))


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each current customer's order count, revenue and average order value."""
    topics = Inputs(spark, data_dir).change_topics()
    return orders.derive_order_features(
        *topics, new_scratch_path(spark, "order-features")
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders with no matching current customer or product."""
    return orders.find_orphans(*Inputs(spark, data_dir).change_topics())


def orders_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every placed order with its product price as of order time."""
    inputs = Inputs(spark, data_dir)
    return orders.price_at_order_time(
        inputs.messages("order_cdc"), inputs.messages("product_cdc")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue, using prices as of order time."""
    inputs = Inputs(spark, data_dir)
    return orders.revenue_by_day(
        inputs.messages("order_cdc"), inputs.messages("product_cdc")
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products in each country."""
    inputs = Inputs(spark, data_dir)
    return orders.best_sellers_by_country(inputs.messages("order_cdc"), inputs.silver())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer account to a group of accounts linked by shared email addresses."""
    return accounts.link_accounts(Inputs(spark, data_dir).messages("customer_cdc"))

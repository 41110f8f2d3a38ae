"""Rebuild source tables from CDC events: current state, point-in-time snapshots and history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shoplake.changes.envelope import (
    CHANGE_ORDER,
    deduplicate_changes,
    last_changes,
    lsn_block,
    parse_changes,
)
from shoplake.ingest.exports import export_rows
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.merge import upsert_rows
from shoplake.schemas import (
    CONTACT_FIELDS,
    LINE_POSITION,
    MESSAGE_POSITION,
    ORDER_FIELDS,
    CsvLines,
    Messages,
    string_ddl,
)
from shoplake.sources.scratch import materialize
from shoplake.sources.storage import join_path
from shoplake.sources.tables import replace_table
from shoplake.sources.versioned import VersionedTable

_ORDER_TABLE_SCHEMA = f"{string_ddl(ORDER_FIELDS)}, lsn bigint"


def rebuild_contacts(customers: Messages, table_path: str) -> DataFrame:
    """Rebuild the table of current customer names and emails from its CDC topic."""
    changes = deduplicate_changes(parse_changes(customers, CONTACT_FIELDS))
    contacts = (
        last_changes(changes, change_count=count("*"))
        .filter("op != 'd'")
        .selectExpr(*CONTACT_FIELDS, "lsn", "commit_ms AS updated_ms", "change_count")
    )
    return replace_table(contacts, table_path)


def store_exported_orders(exports: CsvLines, table: VersionedTable) -> DataFrame:
    """Bootstrap the orders table from its CSV export, keeping the last row per id."""
    exported_orders = export_rows(exports, "orders").filter("id IS NOT NULL")
    orders = latest_per_key(exported_orders, ["id"], LINE_POSITION)
    return table.commit(orders.selectExpr(*ORDER_FIELDS, "bigint(NULL) AS lsn"))


def merge_orders(table: VersionedTable, orders: Messages) -> DataFrame:
    """Merge inserts, updates and deletes from the CDC topic into the orders table.

    Conflicts between existing rows and changes are resolved by LSN. Exported rows have no LSN, so
    any change supersedes them. Tombstones are stored in a separate table, so a late-arriving change
    cannot restore a deleted order and the topic can be merged in arbitrary batches. Returns the new
    table with each row's `merge_action`: inserted, updated or kept.
    """
    changes = materialize(last_changes(parse_changes(orders, ORDER_FIELDS)), "changes")
    tombstones = _upsert_tombstones(table, changes.filter("op = 'd'"))
    should_apply = "op = 'd' OR deleted_at IS NULL OR lsn > deleted_at"
    incoming = (
        changes.join(tombstones, "id", "left").filter(should_apply).drop("deleted_at")
    )
    existing = table.read(_ORDER_TABLE_SCHEMA)
    merged = (
        upsert_rows(existing, incoming, ["id"], CHANGE_ORDER, table.size_bytes())
        .filter("op IS DISTINCT FROM 'd'")
        .select(*ORDER_FIELDS, "lsn", "merge_action")
    )
    return table.commit(merged, labels=["merge_action"])


def restore_orders(orders: Messages, moment_ms: int) -> DataFrame:
    """Return a snapshot of orders just before `moment_ms`, flagging later updates and deletes."""
    changes = deduplicate_changes(parse_changes(orders, ORDER_FIELDS))
    is_before_cutoff = col("commit_ms") < moment_ms
    snapshot = latest_per_key(
        changes.select(*ORDER_FIELDS, "lsn", "op", is_before_cutoff.alias("is_past")),
        ["id"],
        ["is_past", "lsn"],
        final=F.max(struct("lsn", "op")),
    )
    return snapshot.filter("is_past AND op != 'd'").selectExpr(
        *ORDER_FIELDS,
        "lsn",
        """CASE WHEN final.lsn = lsn THEN 'untouched'
                WHEN final.op = 'd' THEN 'deleted'
                ELSE 'updated' END AS later_fate""",
    )


def build_price_history(products: Messages) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and validity period.

    Changes are shuffled once, by product and LSN block, and reduced within each block to the
    transitions that create, reprice or delete the product. A window over per-block summaries then
    numbers the periods across blocks and closes the last period of each block.
    """
    blocks = _price_changes_by_block(products)
    transitions = expr("slice(turns, if(continues, 2, 1), size(turns))")
    block_window = Window.partitionBy("id", "block").orderBy("lsn")
    period_no = col("periods_before") + count("listing").over(block_window)
    valid_to_ms = coalesce(lead("commit_ms").over(block_window), "next_turn_ms")
    return (
        blocks.join(_link_adjacent_blocks(blocks), ["id", "block"])
        .select("id", "block", "periods_before", "next_turn_ms", inline(transitions))
        .select(
            col("id").alias("product_id"),
            period_no.cast("int").alias("period_no"),
            "listing",
            col("commit_ms").alias("valid_from_ms"),
            valid_to_ms.alias("valid_to_ms"),
        )
        .filter("listing IS NOT NULL")
        .select(
            "product_id", "period_no", "listing.price", "valid_from_ms", "valid_to_ms"
        )
        .withColumn("is_current", isnull("valid_to_ms"))
    )


def rebuild_price_history(products: Messages, table_path: str) -> DataFrame:
    """Rebuild the table of product prices and their validity periods."""
    return replace_table(build_price_history(products), table_path)


def _upsert_tombstones(table: VersionedTable, deletes: DataFrame) -> DataFrame:
    """Upsert the latest delete LSN (`deleted_at`) for each id and return all tombstones.

    A tombstone remains valid even if the merge fails, so it is safe to commit before the merge.
    """
    tombstone_table = VersionedTable(table.spark, join_path(table.root, "_deletes"))
    tombstones = deletes.selectExpr("id", "lsn AS deleted_at")
    if tombstone_table.current():
        tombstones = tombstones.union(
            tombstone_table.read("id string, deleted_at bigint")
        )
    return tombstone_table.commit(
        tombstones.groupBy("id").agg(F.max("deleted_at").alias("deleted_at"))
    )


def _price_changes_by_block(products: DataFrame) -> DataFrame:
    """Collect the first change and each `listing` transition per product and block, in LSN order.

    `listing` is a struct that holds the price, and is null while the product is deleted.
    """
    changes = parse_changes(products, ["id", "price"]).withColumn("block", lsn_block())
    # The explicit not-null filter lets both consumers of the result reuse the same shuffle.
    partitioned = changes.filter("id IS NOT NULL AND block IS NOT NULL").repartition(
        "id", "block"
    )
    block_window = Window.partitionBy("id", "block").orderBy("lsn")
    is_unchanged = (
        lag(struct("listing")).over(block_window).eqNullSafe(struct("listing"))
    )
    return (
        latest_per_key(partitioned, ["id", "block", "lsn"], MESSAGE_POSITION)
        .withColumn("listing", when(col("op") != "d", struct("price")))
        .withColumn("turn", when(~is_unchanged, struct("lsn", "commit_ms", "listing")))
        .groupBy("id", "block")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _link_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's listing continuation flag, period offset and next transition time."""
    summaries = blocks.selectExpr(
        "id",
        "block",
        "turns[0].listing AS first_listing",
        "element_at(turns, -1).listing AS last_listing",
        "slice(turns.commit_ms, 1, 2) AS first_times",
        "size(array_compact(turns.listing)) AS listings",
    )
    product_window = Window.partitionBy("id").orderBy("block")
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first_listing").eqNullSafe(
        lag("last_listing").over(product_window)
    )
    period_count = expr("sum(listings - int(continues AND first_listing IS NOT NULL))")
    next_transition_ms = expr("lead(get(first_times, int(continues))) IGNORE NULLS")
    return summaries.withColumn("continues", is_continuation).select(
        "id",
        "block",
        "continues",
        zeroifnull(period_count.over(preceding_window)).alias("periods_before"),
        next_transition_ms.over(product_window).alias("next_turn_ms"),
    )

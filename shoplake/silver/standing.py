"""Incremental updates to a persisted silver table: upserts and customer erasure."""

import logging

from pyspark.sql import DataFrame

from shoplake.changes.envelope import last_changes, parse_changes
from shoplake.functions.casts import to_exact_integer
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.operators.merge import upsert_rows
from shoplake.schemas import (
    LINE_POSITION,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_SCHEMA,
    BronzeLines,
    Messages,
    Silver,
)
from shoplake.silver.build import parse_silver_records
from shoplake.sources.scratch import materialize
from shoplake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def store_standing_silver(silver: Silver, table: VersionedTable) -> DataFrame:
    """Initialize a versioned table with a copy of silver, for later upserts and erasure."""
    return table.commit(silver.select(*SILVER_COLUMNS))


def upsert_bronze(table: VersionedTable, bronze: BronzeLines) -> DataFrame:
    """Upsert new and corrected bronze records into a persisted silver table.

    The last record written for each key replaces the entire existing row. Returns the updated
    table with each row's `merge_action`: inserted, updated or kept.
    """
    target_df = table.read(SILVER_SCHEMA)
    updates_df = parse_silver_records(bronze)
    merged_df = upsert_rows(
        target_df, updates_df, SILVER_KEY, LINE_POSITION, table.size_bytes()
    )
    return table.commit(merged_df.drop(*LINE_POSITION), labels=["merge_action"])


def erase_deleted(table: VersionedTable, customers: Messages) -> DataFrame:
    """Delete all rows of customers whose latest CDC event is a delete; return the remaining rows.

    Superseded table versions still contain the erased rows. Versions written by this run are
    deleted automatically. Erasure is only complete once you also delete the versions from earlier
    runs, which are logged and can be listed with `list_superseded`.
    """
    deleted_ids_df = (
        last_changes(parse_changes(customers))
        .filter("op = 'd'")
        .withColumn("customer_id", to_exact_integer("id", "bigint"))
        .filter("string(customer_id) = id")
        .select("customer_id")
    )
    silver = table.read(SILVER_SCHEMA)
    hot_keys = find_hot_keys(silver, "customer_id")["customer_id"]
    remaining_df = table.commit(
        salted_join(
            silver,
            materialize(deleted_ids_df, "deleted"),
            "customer_id",
            hot_keys,
            "ts_ms",
            "anti",
        )
    )
    if stale_versions := table.drop_superseded():
        log.warning(
            "Erased rows remain in these outdated versions: %s",
            ", ".join(stale_versions),
        )
    return remaining_df

"""Upserts of incoming rows into a stored table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when, xxhash64

from shoplake.operators.dedupe import latest_per_key
from shoplake.sources.scratch import materialize

# Up to this size, shuffling the whole table is cheaper than finding the affected rows.
SMALL_TABLE_BYTES = 1 << 30
# Keys are broadcast as 64-bit hashes, so this many take about 200 MB in the join's hash table.
MAX_BROADCAST_KEYS = 4_000_000


def upsert_rows(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stored_bytes: int,
) -> DataFrame:
    """Return each key's highest row by `order`, with `merge_action`: kept, inserted or updated.

    Columns missing from the stored rows are filled with null and so rank lowest. When a small
    batch of keys is upserted into a large table, unaffected rows pass through without a shuffle.
    """
    if stored_bytes <= SMALL_TABLE_BYTES:
        return _upsert_all(stored_df, incoming_df, keys, order)
    incoming_df = materialize(latest_per_key(incoming_df, keys, order), "incoming")
    if incoming_df.count() > MAX_BROADCAST_KEYS:
        return _upsert_all(stored_df, incoming_df, keys, order)

    # Hash collisions are harmless: the row goes through the full upsert and is still kept.
    key_hashes_df = broadcast(incoming_df.select(xxhash64(*keys).alias("_key_hash")))
    hash_matches = xxhash64(*keys) == col("_key_hash")
    unmatched_df = stored_df.join(key_hashes_df, hash_matches, "anti").withColumn(
        "merge_action", lit("kept")
    )
    merged_df = _upsert_all(
        stored_df.join(key_hashes_df, hash_matches, "semi"), incoming_df, keys, order
    )
    return merged_df.unionByName(unmatched_df, allowMissingColumns=True)


def _upsert_all(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Deduplicate the incoming rows and merge them with the stored rows in one aggregation."""
    flagged_df = incoming_df.withColumn("_incoming", lit(True))
    incoming_count = count("_incoming")
    action = (
        when(incoming_count == 0, "kept")
        .when(incoming_count == count("*"), "inserted")
        .otherwise("updated")
    )
    candidates_df = stored_df.unionByName(flagged_df, allowMissingColumns=True)
    return latest_per_key(candidates_df, keys, order, merge_action=action).drop(
        "_incoming"
    )

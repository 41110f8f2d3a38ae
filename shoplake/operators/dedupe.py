"""Deduplication by key.

Each task partially aggregates its own rows first, so a hot key shuffles very little data no
matter how many duplicates it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary whole row per key. Null is treated as a regular key value."""
    return rows.dropDuplicates(list(keys))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the whole row that ranks highest by `order` for each key; nulls rank lowest.

    `aggregates` are computed over all rows of the key in the same pass and added as columns.
    """
    # Structs compare field by field, so `order` takes precedence and other columns only break ties.
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_row = F.max(struct(*order, *other_cols)).alias("_winner")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    output_cols = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*output_cols, *aggregates)
    )

"""Window operations for keys whose rows do not fit in one task.

A regular window sends all rows of a key to one task. These operators split each key's rows into
consecutive blocks, process each block separately, and exchange only one or two rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shoplake.session import get_shuffle_partitions
from shoplake.sources.scratch import materialize

_BLOCK = "_block"
_IS_CARRY = "_is_carry"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, null for its first row.

    `order` must be non-null and unique within a key, and `block` must be non-decreasing in `order`.
    Only the first and last row of each block are reshuffled, to compute the lag across blocks. Pass
    `block=None` to skip that shuffle when every key is known to fit in one task.
    """
    payload = struct(*columns)
    previous_in_key = lag(payload).over(Window.partitionBy(*keys).orderBy(order))
    if block is None:
        return df.withColumn("previous", previous_in_key)
    block_window = Window.partitionBy(*keys, block).orderBy(order)
    lagged_df = df.withColumns(
        {
            "previous": lag(payload).over(block_window),
            "_next": lead(order).over(block_window),
        }
    )
    is_interior = isnotnull("previous") & isnotnull("_next")
    previous = coalesce("previous", previous_in_key)
    boundary_df = lagged_df.filter(~is_interior).withColumn("previous", previous)
    return lagged_df.filter(is_interior).union(boundary_df).drop("_next")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows. Null is treated as a regular key.

    Each column `c` in `sums` adds `c_before`, its sum over the preceding rows (0 for the first
    row), and `c_total`, its sum over the key. Each column in `maxima` adds `c_before`, its maximum
    over the preceding rows.

    If given, `block` must be non-decreasing in `order`, and `df` is read twice. Otherwise the rows
    are range-partitioned into equal-sized blocks regardless of skew, and materialized once.
    """
    if not keys:
        # Use a constant key to avoid Spark's unpartitioned window warning, which does not matter
        # here because that window only sees one row per block.
        keyed_df = df.withColumn("_key", lit(0))
        return with_running_aggregates(
            keyed_df, ["_key"], order, sums, maxima, block
        ).drop("_key")
    if block is None:
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK, spark_partition_id()
        )
        blocks_df = _with_carry_rows(
            materialize(partitioned_df, "blocks"), keys, sums, maxima
        )
        blocks_df = blocks_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), _BLOCK
        )
    else:
        blocks_df = _with_carry_rows(df.withColumn(_BLOCK, block), keys, sums, maxima)

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(
        desc_nulls_last(_IS_CARRY), *order
    )
    preceding_window = block_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    running_aggs = {
        f"{name}_before": F.max(name).over(preceding_window) for name in maxima
    }
    for name in sums:
        running_aggs[f"{name}_before"] = coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )
        running_aggs[f"{name}_total"] = first(f"{name}_total").over(preceding_window)
    return (
        blocks_df.withColumns(running_aggs)
        .filter(isnull(_IS_CARRY))
        .select(*df.columns, *running_aggs)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first `limit` rows of each group, numbered from 1 in `rank_no`.

    Spark applies the limit before the shuffle, so a task sends at most `limit` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def _with_carry_rows(
    blocks_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Add a carry row to each block with the aggregates of earlier blocks and the key's totals."""
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_window = key_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        blocks_df.groupBy(*keys, _BLOCK)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .select(
            *keys,
            _BLOCK,
            lit(True).alias(_IS_CARRY),
            *(
                func(name).over(preceding_window).alias(name)
                for name, func in agg_funcs.items()
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_total")
                for name in sums
            ),
        )
    )
    return blocks_df.unionByName(carry_df, allowMissingColumns=True)

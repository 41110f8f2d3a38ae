"""Stateful stream deduplication and distinct counts, with no state expiry.

Streaming `dropDuplicates` shuffles every duplicate of a key to one task. These operators use
aggregations instead, so partial aggregation combines duplicates before the shuffle. Each key's
state holds the timestamps of the first and latest batch that contained it, so a key is new when
the two are equal. Spark checkpoints batch timestamps, which makes replays deterministic. Write the
results in update mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, expr, first, grouping_id

_IS_NEW = "min(_batch_time) = max(_batch_time) AS _is_new"


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one complete row per key, only in the batch where the key first appears."""
    value_aggs = [
        first(name).alias(name) for name in stream.columns if name not in keys
    ]
    state_df = _with_batch_time(stream).groupBy(*keys).agg(expr(_IS_NEW), *value_aggs)
    return state_df.filter("_is_new").select(*stream.columns)


def count_rows_and_new_keys(
    stream: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute a running row count and an exact distinct count in one stateful aggregation.

    Each batch emits two kinds of rows, both with `group_cols`. One row per updated group has
    `total`, the group's cumulative row count. One row per key that is new to its group has
    `new_keys` set to 1, so summing `new_keys` over all batches gives the distinct key count.
    """
    total = count("*")
    state_df = (
        _with_batch_time(stream)
        .groupingSets([[*group_cols, *keys], [*group_cols]], *group_cols, *keys)
        .agg(
            expr(_IS_NEW), (grouping_id() != 0).alias("_is_total"), total.alias("total")
        )
    )
    return state_df.filter("_is_total OR _is_new").selectExpr(
        *group_cols,
        "if(_is_total, total, NULL) AS total",
        "if(_is_total, 0L, 1L) AS new_keys"
    )


def _with_batch_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn("_batch_time", current_timestamp())

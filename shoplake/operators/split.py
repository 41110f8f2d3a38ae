"""An exact stratified train/test split that does not shuffle the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

# The upper 16 bits of a row's 64-bit hash determine its bucket.
_BUCKET_SHIFT = 48


def with_stratified_split(
    df: DataFrame, keys: Sequence[str], label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add `split_name`, 'test' or 'train', and `class_test_rows`, the size of the class's test set.

    Each class holds out its rows with the lowest seeded hash of `keys`: exactly `test_fraction` of
    them, to the nearest row, provided the keys are unique. Rows with equal keys stay together. The
    hash depends only on the seed and keys, so row order and file layout do not affect the split.

    Two aggregations find the cutoff hash (that of the last test row) for each class: one counts
    the rows in 65,536 buckets, and the other ranks the rows in the bucket containing the cutoff.
    Each row is then assigned by comparing its hash with the cutoff.
    """
    key_hash = xxhash64(lit(seed), *keys)
    bucket = shiftright(key_hash, _BUCKET_SHIFT)
    hashes_df = df.select(
        col(label_col).alias("label"), key_hash.alias("draw"), bucket.alias("bucket")
    )
    cutoff_buckets = _find_cutoff_buckets(hashes_df, test_fraction)
    cutoff_hash = _lookup_by_class(
        label_col, _find_cutoff_hashes(hashes_df, cutoff_buckets)
    )
    test_size = _lookup_by_class(
        label_col, {row.label: row.quota for row in cutoff_buckets}
    )
    return df.withColumns(
        {
            "split_name": when(key_hash <= cutoff_hash, "test").otherwise("train"),
            "class_test_rows": zeroifnull(test_size),
        }
    )


def _find_cutoff_buckets(hashes_df: DataFrame, test_fraction: float) -> list[Row]:
    """Return the cutoff `bucket` for each class that has test rows.

    `quota` is the class's test set size and `taken` is its row count in earlier buckets.
    """
    class_window = Window.partitionBy("label")
    return (
        hashes_df.groupBy("label", "bucket")
        .agg(count("*").alias("size"))
        .withColumn(
            "quota", floor(F.sum("size").over(class_window) * test_fraction + 0.5)
        )
        .withColumn(
            "taken", F.sum("size").over(class_window.orderBy("bucket")) - col("size")
        )
        .filter("taken < quota AND quota <= taken + size")
        .collect()
    )


def _find_cutoff_hashes(hashes_df: DataFrame, cutoff_buckets: Sequence[Row]) -> dict:
    cutoff_bucket = _lookup_by_class(
        "label", {row.label: row.bucket for row in cutoff_buckets}
    )
    cutoff_rank = _lookup_by_class(
        "label", {row.label: row.quota - row.taken for row in cutoff_buckets}
    )
    rank = row_number().over(Window.partitionBy("label", "bucket").orderBy("draw"))
    ranked_df = hashes_df.filter(col("bucket") == cutoff_bucket).withColumn(
        "place", rank
    )
    return dict(
        ranked_df.filter(col("place") == cutoff_rank).select("label", "draw").collect()
    )


def _lookup_by_class(label_col: str, values_by_class: Mapping) -> Column:
    """Return the value mapped to each row's class as a bigint, or null if there is none."""
    cases = [
        when(col(label_col) == label, value) for label, value in values_by_class.items()
    ]
    return coalesce(*cases, lit(None)).cast("bigint")

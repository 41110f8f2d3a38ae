"""Many-to-one and as-of joins that distribute hot keys across tasks.

None of them uses a broadcast hint. Spark broadcasts a side when its measured size allows it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoplake.operators.ordered import with_running_aggregates
from shoplake.session import get_shuffle_partitions
from shoplake.sources.scratch import materialize

_SALT = "_salt"
_SALTS_PER_TASK = 4
_MAX_SALTS = 2_000


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, list]:
    """Return each column's values that would fill at least a quarter of a shuffle partition.

    Uses one pass with a fixed-size frequent-items sketch and returns at most 2,000 values per
    column. Null can be a hot key too.
    """
    num_salts = _salt_count(df)
    max_tracked = max(10 * num_salts, 1_000)
    sketches = [
        expr(f"approx_top_k({name}, {num_salts}, {max_tracked}) AS {name}")
        for name in columns
    ]
    stats = df.agg(count("*").alias("_rows"), *sketches).first()
    return {
        name: [
            entry["item"]
            for entry in stats[name]
            if entry["count"] * num_salts >= stats["_rows"]
        ]
        for name in columns
    }


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join facts to a lookup table with one row per `key`, as an inner, left, semi or anti join.

    Facts with a key in `hot_keys` are salted by a hash of the `spread_by` column, and the lookup
    row for that key is replicated for each salt. The result is the same as an unsalted join.
    """
    if not hot_keys:
        return facts_df.join(lookup_df, key, how)
    num_salts = _salt_count(facts_df)
    is_hot = isnull(key) | col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    hash_bucket = pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    fact_salt = when(is_hot, hash_bucket).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        facts_df.withColumn(_SALT, fact_salt)
        .join(lookup_df.withColumn(_SALT, lookup_salts), [key, _SALT], how)
        .drop(_SALT)
    )


def join_lookup_tables(
    facts_df: DataFrame,
    tables: Mapping[str, DataFrame],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join facts to each lookup table, salting hot keys. `tables` maps join keys to tables.

    The facts are materialized first so that hot key detection does not compute them twice.
    """
    facts_df = materialize(facts_df, "facts")
    hot_keys = find_hot_keys(facts_df, *tables)
    for key, lookup_df in tables.items():
        facts_df = salted_join(facts_df, lookup_df, key, hot_keys[key], spread_by, how)
    return facts_df


def as_of_join(
    facts_df: DataFrame, versions_df: DataFrame, key: str, time_col: str, tiebreak: str
) -> DataFrame:
    """Add `version`: a struct of the key's version in effect at each fact's time, or null.

    The match is the highest (`time_col`, `tiebreak`) at or before the fact's time. Facts and
    versions are sorted into one timeline and the version is forward-filled, so no fact matches more
    than one. Facts with the same key and time are ordered by hash so they can span tasks too.
    """
    payload_cols = [
        name for name in versions_df.columns if name not in (key, time_col, tiebreak)
    ]
    timeline_df = (
        versions_df.filter(isnotnull(key))
        .select(
            key, time_col, struct(time_col, tiebreak, *payload_cols).alias("_version")
        )
        .unionByName(facts_df, allowMissingColumns=True)
        .withColumns(
            {"_is_fact": isnull("_version"), "_draw": F.hash(*facts_df.columns)}
        )
    )
    return (
        with_running_aggregates(
            timeline_df, [key], [time_col, "_is_fact", "_draw"], maxima=["_version"]
        )
        .filter("_is_fact")
        .select(*facts_df.columns, col("_version_before").alias("version"))
    )


def _salt_count(df: DataFrame) -> int:
    return min(_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)

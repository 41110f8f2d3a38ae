"""Hot key isolation, so that only skewed keys incur the extra shuffles that distribute them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shoplake.operators.joins import find_hot_keys
from shoplake.sources.scratch import materialize

_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys, which each fit in one task, and rows with hot keys.

    All rows of a key go to the same DataFrame. Null is treated like any other key value. The input
    is materialized first so that hot key detection does not compute it twice.
    """
    materialized_df = _store_without_dictionary_encoding(df)
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(
        find_hot_keys(materialized_df.select(key_hash.alias("key")), "key")["key"]
    )
    return materialized_df.filter(~is_hot), materialized_df.filter(is_hot)


def _store_without_dictionary_encoding(df: DataFrame) -> DataFrame:
    """Materialize `df` with Parquet dictionary encoding disabled.

    Most keys occur only once or twice, so dictionaries would use memory and save little space.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_PARQUET_DICTIONARY_KEY, None)
    conf.set(_PARQUET_DICTIONARY_KEY, "false")
    try:
        return materialize(df, "keyed")
    finally:
        if previous_value is None:
            conf.unset(_PARQUET_DICTIONARY_KEY)
        else:
            conf.set(_PARQUET_DICTIONARY_KEY, previous_value)

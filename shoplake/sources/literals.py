"""Literal columns and DataFrames built from driver-side values, such as run metrics."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal, avoiding the JVM call per element that `lit` makes."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a small DataFrame. Unlike `createDataFrame`, this starts no Python workers.

    Keys not in the schema are ignored, and columns missing from a row are null.
    """
    rows_array = literal_array(list(rows), f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))

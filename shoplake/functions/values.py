"""Column helpers for handling missing values and listing the columns that meet a condition."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode_outer,
    get,
    isnan,
    size,
    split,
    transform,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer will not inline into every filter that references it."""
    return df.withColumn(name, explode_outer(array(value)))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return `use(value)`, evaluating `value` once no matter where or how often it is referenced."""
    return get(transform(array(value), use), 0)


def finite(value: Column | str) -> Column:
    """Cast the value to a double, or return null if it is NaN or infinite."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(name: str, sql_type: str) -> Column:
    """Replace NaN with null in a floating-point column; other types are returned unchanged."""
    if sql_type in ("double", "float"):
        return when(~isnan(name), col(name))
    return col(name)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return as_column(text).rlike(r"\A\s*+\z")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def name_count(names: Column | str) -> Column:
    """Count the names in a list produced by `matching_condition_names`."""
    return when(as_column(names) == "", 0).otherwise(size(split(names, ",")))

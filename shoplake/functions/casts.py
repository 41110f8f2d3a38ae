"""String-to-number casts that return null on invalid input, regardless of ANSI mode.

Each cast validates the format with a regex first. This rejects values that Spark's own cast would
accept ('NaN', '1d', hexadecimal floats) and avoids the cost of an exception per invalid value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from shoplake.functions.values import as_column, finite

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_LENIENT_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def to_integer(text: Column | str, sql_type: str = "int") -> Column:
    """Cast signed ASCII digits to an integer, truncating any fraction: '12.7' and '12.' give 12."""
    integer_part = substring_index(text, ".", 1)
    return when(
        as_column(text).rlike(_LENIENT_INTEGER_PATTERN), integer_part.try_cast(sql_type)
    )


def to_exact_integer(text: Column | str, sql_type: str = "int") -> Column:
    """Cast signed ASCII digits to an integer, returning null if there is a decimal point."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def to_double(text: Column | str) -> Column:
    """Cast a finite number in decimal or scientific notation to a double."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def lenient_cast(text: Column | str, sql_type: str) -> Column:
    """Cast a string to `sql_type` using silver layer rules: integer casts truncate fractions."""
    if sql_type == "string":
        return as_column(text)
    return to_double(text) if sql_type == "double" else to_integer(text, sql_type)


def strict_cast(text: Column | str, sql_type: str) -> Column:
    """Cast a string to `sql_type` using publishing rules: integer casts reject fractions."""
    if sql_type == "string":
        return as_column(text)
    return to_double(text) if sql_type == "double" else to_exact_integer(text, sql_type)

"""Strict parsing of individual CSV lines (RFC 4180).

Spark's CSV parser silently repairs malformed quoting and needs the column count up front.
Ingestion must quarantine malformed lines, and schema inference must handle unknown columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from shoplake.functions.values import as_column

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of strings, returning null if its quoting is malformed."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def field_or_null(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based `index`, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

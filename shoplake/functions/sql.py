"""DuckDB SQL fragments that mirror the conversion rules.

Each package has a `sql` module that uses these fragments to define its jobs' expected results. The
tests run that SQL on DuckDB as an independent check; no job uses it.
"""

from collections.abc import Iterable

from shoplake.schemas import CUSTOMER_TYPES

MESSAGE_TEXT = "try(decode(msg_value))"


def to_integer(text: str, sql_type: str = "int") -> str:
    """Cast text to an integer, truncating any fractional part."""
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS {sql_type})"


def to_exact_integer(text: str, sql_type: str = "int") -> str:
    """Cast text to an integer, or return null if it has a decimal point."""
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS {sql_type})"


def finite(number: str) -> str:
    """Cast the number to a double, or return null if it is NaN or infinite."""
    return f"CASE WHEN isfinite(({number})::double) THEN ({number})::double END"


def nan_to_null(number: str) -> str:
    """Replace NaN with null. Comparing with NaN is unsafe because file statistics exclude it."""
    return f"CASE WHEN NOT isnan({number}::double) THEN {number} END"


def to_double(text: str) -> str:
    """Cast decimal text to a double, or return null if it is invalid or non-finite."""
    decimal_pattern = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
    return finite(f"try_cast(regexp_extract({text}, '{decimal_pattern}', 1) AS double)")


def typed_customer(template: str) -> str:
    """Build a select list that casts the eight customer fields to their silver types.

    `template` is the SQL expression for a field's text, with `{}` in place of the field name.
    """

    def cast_field(text: str, sql_type: str) -> str:
        if sql_type == "string":
            return text
        return to_double(text) if sql_type == "double" else to_integer(text, sql_type)

    return ", ".join(
        f"{cast_field(template.format(name), field_type)} AS {name}"
        for name, field_type in CUSTOMER_TYPES.items()
    )


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return rf"regexp_full_match({text}, '\s*')"


def json_object(text: str, raw_fields: Iterable[str] = ()) -> str:
    """Return the text if it is exactly one strictly valid JSON object, otherwise null.

    Numbers in `raw_fields` that the parser would normalize are quoted to preserve their text.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    document = text
    if names := "|".join(raw_fields):
        number_pattern = r"-?\d+(?:\.\d+)?[eE][+-]?\d+|-?\d+\.\d+|-0"
        member_pattern = rf'("(?:{names})"\s*:\s*)({number_pattern})'
        document = rf"""regexp_replace({text}, '{member_pattern}', '\1"\2"', 'g')"""
    return rf"""
        CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
              AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')
             THEN {document} END"""


def json_text(path: str) -> str:
    """Extract the value at `path` in the `doc` column as a string."""
    return f"json_extract_string(doc, '$.{path}')"


def json_integer(path: str) -> str:
    """Extract the value at `path` in the `doc` column if it is a 64-bit JSON integer."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast({json_text(path)} AS bigint) END"""


def period_start(time_ms: str, period_ms: int) -> str:
    """Round the timestamp down to the start of its period."""
    return f"({time_ms} - ({time_ms} % {period_ms} + {period_ms}) % {period_ms})"


def matching_condition_names(conditions: dict[str, str]) -> str:
    """Return the comma-separated names of the conditions that are true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def union_all(selects: Iterable[str]) -> str:
    """Combine the SELECT statements with UNION ALL."""
    return " UNION ALL ".join(f"({select})" for select in selects)


def union_with_source_table(tables: Iterable[str]) -> str:
    """Union the tables, adding each row's table name as `source_table`."""
    return union_all(
        f"SELECT '{table}' AS source_table, * FROM {table}" for table in tables
    )

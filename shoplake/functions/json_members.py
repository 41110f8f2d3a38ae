"""Extract the members of JSON objects with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_replace,
    size,
    substr,
    when,
)

from shoplake.functions.json_text import STRING_BODY_PATTERN, parse_objects


def explode_members(df: DataFrame, text: Column | str) -> DataFrame:
    """Explode valid JSON objects to one row per top-level member: `member_no`, `name`, `json_type`.

    Duplicate keys keep their last value. An empty object yields one row with a null `member_no`
    and `name`, and a `json_type` of 'null'.

    The number 1 and the string "1" are indistinguishable once parsed as strings. Every string,
    including keys, is therefore prefixed with `s` before parsing, so that a value's first character
    identifies its type.
    """
    prefixed_json = regexp_replace(text, f'"({STRING_BODY_PATTERN}")', '"s$1')
    parsed = parse_objects(df, prefixed_json, "map<string, string>", "_members")
    entries = posexplode_outer(_deduplicate_members(col("_members"))).alias(
        "member_no", "_entry"
    )
    return (
        parsed.filter("_members IS NOT NULL")
        .select(*df.columns, entries)
        .select(
            *df.columns,
            "member_no",
            substr("_entry.key", lit(2)).alias("name"),
            _infer_json_type(col("_entry.value")).alias("json_type"),
        )
    )


def _deduplicate_members(members: Column) -> Column:
    entries = map_entries(members)
    keys = map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )

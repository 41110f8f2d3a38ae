"""Strict JSON parsing on top of `from_json`.

By default, `from_json` ignores trailing content after the first value, returns partial results for
malformed documents and normalizes numbers (12.30 becomes '12.3'). Raw messages need stricter rules:
a value either parses completely or is rejected, and string columns preserve the original text.

To check that the input is complete, it is parsed inside a wrapper document (the frame):

    {"parts": {"text": [<input>], "<end sentinel>": null}}

The parser finds exactly one value in `text`, followed directly by the end sentinel, only if the
input is not truncated and has no trailing content.
"""

import json
import operator
import secrets
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    from_json,
    get,
    lit,
    map_keys,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    zip_with,
)

from shoplake.functions.values import as_column, let

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
STRING_PATTERN = f'"{STRING_BODY_PATTERN}"'

# The default parser limits reject long numbers, long strings and deep nesting as malformed JSON.
_MAX_PARSER_LIMITS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **_MAX_PARSER_LIMITS,
}
# Randomized so that a message cannot appear complete by closing the frame itself.
_END_SENTINEL = secrets.token_hex(4)
# Numbers that the parser normalizes: those with a fraction or an exponent, and negative zero.
_NORMALIZABLE_NUMBER_PATTERN = r"-?\d++[.eE][\d.eE+-]++|-0"
# The parser's normalized output for those numbers, and for objects and arrays.
_NORMALIZED_VALUE_PATTERN = r'\A(?:-?\d++\.|0\z|"-?Infinity"|[\[{])'
_NEXT_NUMBER_PATTERN = rf'\G((?:{STRING_PATTERN}|[^"\d-]++|(?!{_NORMALIZABLE_NUMBER_PATTERN})-?\d++)*+)({_NORMALIZABLE_NUMBER_PATTERN})'
# A token is an empty container, a single bracket, or all the text between two brackets.
_TOKEN_PATTERN = rf'[\[{{]\s*+[\]}}]|[\[\]{{}}]|(?:{STRING_PATTERN}|[^"\[\]{{}}]++)++'
# Templates that embed a token's position, keyed by its first and last character, followed by the
# patterns that extract those positions.
_BRACKET_TEMPLATES = {
    **{"[[": "[%s,", "]]": ",%s]", "[]": "[%s]"},
    **{"{{": '{"":%s,', "}}": ',"":%s}', "{}": '{"":%s}'},
}
_BRACKET_POSITION_PATTERNS = (r'\A(?:\[|\{"":)(\d++)', r"[\[,:](\d++)[\]}]\z")


def utf8_text(value: Column | str) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def is_json_value(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never null."""
    return is_json_object(text) | _parses_cleanly(text, "string")


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON object. Never null."""
    return exists(
        array(_parse_wrapped(text, "struct<>")),
        lambda frame: _is_valid_parse(frame) & _unwrap_value(frame).isNotNull(),
    )


def parse_objects(
    df: DataFrame,
    text: Column | str,
    sql_type: str,
    output_col: str,
    raw_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse `text` into the struct or map column `output_col`.

    The result is null unless `text` is exactly one complete JSON object. A field with the wrong JSON
    type becomes null without affecting the other fields. `raw_fields` lists the dotted paths of
    string fields in which a number, object or array must keep its original text. Spark cannot
    serialize a value nested more than 1,000 levels deep, so such a field is null.

    Most rows are parsed once. A second pass runs only for rows with a parse error, to distinguish a
    type mismatch from invalid syntax, or with a value that the parser may have normalized.
    """
    source = col("_text")

    def extract_valid_object(frame: Column) -> Column:
        parsed = _unwrap_value(frame)
        if raw_fields:
            needs_restore = reduce(
                operator.or_,
                (_may_be_normalized(source, parsed, p) for p in raw_fields),
            )
            restored = _restore_raw_fields(source, parsed, sql_type, raw_fields)
            parsed = when(needs_restore, restored).otherwise(parsed)
        has_valid_syntax = frame["fault"].isNull() | is_json_object(source)
        return when(_is_complete(frame) & has_valid_syntax, parsed)

    # Use a generator so the optimizer does not inline the parse into every filter on its result.
    result = explode_outer(
        transform(array(_parse_wrapped(source, sql_type)), extract_valid_object)
    )
    return df.withColumn("_text", as_column(text)).select(
        *df.columns, result.alias(output_col)
    )


def _parse_wrapped(text: Column | str, sql_type: str) -> Column:
    wrapped = concat(
        lit('{"parts":{"text":['), text, lit(f'],"{_END_SENTINEL}":null}}}}')
    )
    schema = f"parts map<string, array<{sql_type}>>, fault string"
    return from_json(wrapped, schema, _STRICT_OPTIONS)


def _unwrap_value(frame: Column) -> Column:
    return get(frame["parts"]["text"], 0)


def _is_complete(frame: Column) -> Column:
    has_expected_keys = map_keys(frame["parts"]).eqNullSafe(
        lit(["text", _END_SENTINEL])
    )
    return has_expected_keys & array_size(frame["parts"]["text"]).eqNullSafe(1)


def _is_valid_parse(frame: Column) -> Column:
    return frame["fault"].isNull() & _is_complete(frame)


def _parses_cleanly(text: Column | str, sql_type: str) -> Column:
    return exists(array(_parse_wrapped(text, sql_type)), _is_valid_parse)


def _get_nested_field(parsed: Column, path: str) -> Column:
    return reduce(operator.getitem, path.split("."), parsed)


def _may_be_normalized(text: Column, parsed: Column, path: str) -> Column:
    """Return whether the parser may have normalized the field.

    Most values can be ruled out without scanning the source text.
    """
    value = _get_nested_field(parsed, path)
    name = path.rpartition(".")[2]
    was_number = text.rlike(rf'"{name}"\s*+:\s*+(?:{_NORMALIZABLE_NUMBER_PATTERN})')
    # The name can only be written differently by Unicode-escaping an ASCII letter or underscore.
    is_candidate = was_number | value.rlike(r"\A[\[{]") | text.rlike(r"\\u00[4-7]")
    return value.rlike(_NORMALIZED_VALUE_PATTERN).eqNullSafe(True) & is_candidate


def _restore_raw_fields(
    text: Column, parsed: Column, sql_type: str, paths: Sequence[str]
) -> Column:
    """Return `parsed` with the fields at `paths` restored to their original text.

    The text is parsed again with its numbers quoted and each object or array tagged with the token
    positions of its two brackets. This lets the parser resolve a field by its full path at any
    depth, and the positions then identify which tokens to slice from the source text.
    """

    def restore_fields(tokens: Column, tagged: Column) -> Column:
        def extract_raw_text(parsed_value: Column, tagged_value: Column) -> Column:
            positions = (
                regexp_extract(tagged_value, pattern, 1)
                for pattern in _BRACKET_POSITION_PATTERNS
            )
            first, last = (position.try_cast("int") for position in positions)
            container = array_join(F.slice(tokens, first + 1, last - first + 1), "")
            # Strings are identical in both parses, even if they look like tagged containers.
            return coalesce(when(tagged_value != parsed_value, container), tagged_value)

        field_arrays = (
            array(*(_get_nested_field(root, path) for path in paths))
            for root in (parsed, tagged)
        )
        return let(
            zip_with(*field_arrays, extract_raw_text),
            lambda raw: _replace_nested_fields(
                parsed, {path: raw[i] for i, path in enumerate(paths)}
            ),
        )

    def reparse(tokens: Column) -> Column:
        tagged_text = array_join(transform(tokens, _tag_with_position), "")
        quoted_text = regexp_replace(tagged_text, _NEXT_NUMBER_PATTERN, '$1"$2"')
        return let(
            from_json(quoted_text, sql_type, _MAX_PARSER_LIMITS),
            partial(restore_fields, tokens),
        )

    return let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), reparse)


def _tag_with_position(token: Column, place: Column) -> Column:
    """Embed a bracket token's position as the first or last member of its container."""
    templates = from_json(lit(json.dumps(_BRACKET_TEMPLATES)), "map<string, string>")
    template_key = concat(substring(token, 1, 1), substring(token, -1, 1))
    return coalesce(
        printf(try_element_at(templates, template_key), place.cast("string")), token
    )


def _replace_nested_fields(parsed: Column, values: Mapping[str, Column]) -> Column:
    """Replace the struct's fields at the given dotted paths.

    Recurses by level because each dotted `withField` call would double the expression size.
    """
    result = parsed
    for name in dict.fromkeys(path.partition(".")[0] for path in values):
        prefix = f"{name}."
        nested = {
            p.removeprefix(prefix): values[p] for p in values if p.startswith(prefix)
        }
        result = result.withField(
            name,
            _replace_nested_fields(parsed[name], nested) if nested else values[name],
        )
    return result

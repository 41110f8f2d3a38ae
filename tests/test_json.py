"""Tests for strict JSON parsing and pretty-printing. Malformed inputs are synthetic."""

import json
import random

from pyspark.sql.functions import isnotnull

from shoplake.functions import json_text
from shoplake.functions.json_layout import indent_json
from shoplake.functions.json_members import explode_members
from tests.support import evaluate_expressions, make_df, parse_strict_json

MALFORMED_JSON = [
    *[
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},"b": 2',
        '{"a": 1}]',
    ],
    *[
        '{"a": 1}}',
        '{"a": 1',
        '{"a": "x',
        '{"n": {"a": 1}',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
    ],
    *[
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": NaN}',
        '{"n": {"a": NaN}}',
        '{"n": {"a": "\\x"}, "t": 1}',
    ],
    *[
        '{"a": "\t"}',
        '{"t": "1", "z": tru}',
        '{"a": 1}],"z":[1',
        '{"a": 1}],"text":[{"a": 2}',
    ],
    *['{"a": 1}],"values":[{"a": 2}', '{"a": 1}],"closed":true}', '{"a": 1},null]'],
    *['\N{BYTE ORDER MARK}{"a": 1}', "", " ", "}{", None],
]
NON_OBJECT_JSON = ['[{"a": 1}]', "[]", "null", "5", '"{}"', "true"]


def parse(spark, texts):
    df = make_df(spark, [(text,) for text in texts], "v string")
    schema = "struct<a string, t bigint, n struct<a string>>"
    return json_text.parse_objects(df, "v", schema, "parsed", ["a", "n.a"])


def test_valid_json_requires_single_complete_value(spark):
    checks = json_text.is_json_value("v"), json_text.is_json_object("v")
    expected = dict.fromkeys(MALFORMED_JSON, (False, False)) | dict.fromkeys(
        NON_OBJECT_JSON, (True, False)
    )
    assert evaluate_expressions(spark, expected, *checks) == expected


def test_malformed_and_non_object_json_parse_to_null(spark):
    assert (
        parse(spark, MALFORMED_JSON + NON_OBJECT_JSON)
        .filter("parsed IS NOT NULL")
        .collect()
        == []
    )


def test_validation_matches_stdlib_on_fuzzed_objects(spark):
    rng, texts = random.Random(0), set()
    while len(texts) < 20_000:
        text = '{"a": "x\\"y", "t": 10, "n": {"a": -1.5e3, "l": [true, {}, null]}, "z": [["}"]]}'
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'{}[]",:\\ 0.e-'])
            text = (
                text[:position]
                + insertion
                + text[position + rng.choice([0, 1, 1, 5]) :]
            )
        texts.add(text)

    def get_expected_flags(text):
        try:
            is_object = isinstance(parse_strict_json(text), dict)
        except ValueError:
            return False, False, False
        return True, is_object, is_object

    checks = (
        json_text.is_json_value("v"),
        json_text.is_json_object("v"),
        isnotnull("parsed"),
    )
    actual = parse(spark, texts).select("v", *checks).collect()
    assert [row for row in actual if row[1:] != get_expected_flags(row.v)] == []


def test_nulls_only_mistyped_fields_and_preserves_numeric_literals(spark):
    expected = {
        " {}\n": (None, None, None),
        '{"t": "5", "a": 12.30, "n": {"a": 1e2}}': ("12.30", None, ("1e2",)),
        '{"t": 5.0, "n": [1, {"a": 2}], "a": -0}': ("-0", None, None),
        '{"t": 99999999999999999999, "a"\n:\n12345678.90}': ("12345678.90", None, None),
        '{"n": "text", "t": -0, "a": true}': ("true", 0, None),
        '{"a": "\\"a\\": 1.50", "t": 1, "t": 2}': ('"a": 1.50', 2, None),
        '{"a": -1E+999}': ("-1E+999", None, None),
    }
    assert dict(parse(spark, expected).collect()) == expected


def test_containers_read_as_strings_preserve_raw_text_at_any_depth(spark):
    containers = [
        '{ "a": 1.50, "b": ["\\u00d8", "]"] }',
        "[1,  [2, {}]]",
        "[ ]",
        '{"": 7}',
    ]
    containers += ["[ " * depth + "1.50" + " ]" * depth for depth in (9, 50, 1_000)]
    texts = [f'{{"n": {{"a": [0]}}, "a": {container}}}' for container in containers]
    actual = parse(spark, [*texts, '{"a": "[ text"}']).select("parsed.a").collect()
    assert [row[0] for row in actual] == [*containers, "[ text"]


def test_extracts_raw_text_by_full_path_regardless_of_key_escaping(spark):
    expected = {
        '{"n": {"a": "[1,2]"}, "x": {"a": [1,   2]}}': (None, None, ("[1,2]",)),
        '{"n": {"a": [1,  2]}, "a": "[1,2]", "t": -0}': ("[1,2]", 0, ("[1,  2]",)),
        '{"a": [1, 2], "a": [1,2 ], "x": {"a": [ 1,2]}}': ("[1,2 ]", None, None),
        '{"\\u0061": 1e2, "\\u006e": {"a": 12345678.0}}': (
            "1e2",
            None,
            ("12345678.0",),
        ),
        '{"unknown": ' + "7" * 1_001 + ', "a": 0.50}': ("0.50", None, None),
    }
    assert dict(parse(spark, expected).collect()) == expected


def test_preserves_raw_text_of_random_values(spark):
    rng = random.Random(1)

    def generate_json(depth):
        whitespace = rng.choice(["", " ", "\n\t"])
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(
                ["-0", "-0.0", "10", "1.10", "2E+3", "true", '"[1.50, \\"}"', '"a"']
            )
        parts = [generate_json(depth - 1) for _ in range(rng.randrange(3))]
        if rng.random() < 0.5:
            return f"[{whitespace}{f',{whitespace}'.join(parts)}]"
        return (
            "{"
            + ",".join(f'"a"{whitespace}:{part}' for part in parts)
            + whitespace
            + "}"
        )

    def unquote(raw_json):
        return json.loads(raw_json) if raw_json.startswith('"') else raw_json

    triples = [[generate_json(4) for _ in range(3)] for _ in range(2_000)]
    expected = {
        f'{{"x": {ignored}, "n": {{"a": {nested}}}, "a": {top_level} }}': (
            unquote(top_level),
            None,
            (unquote(nested),),
        )
        for ignored, nested, top_level in triples
    }
    assert dict(parse(spark, expected).collect()) == expected


def test_explode_members_detects_json_types_and_keeps_last_duplicate_key(spark):
    text = """{"a": 1, "A": "1", "": "{", "o": {"a": 1}, "l": [], "b": false, "n": null,
               "x": 1e999, "a": "\\""}"""
    members_df = explode_members(make_df(spark, [(text,)], "v string"), "v")
    assert sorted(members_df.select("name", "json_type").collect()) == [
        *[("", "string"), ("A", "string"), ("a", "string"), ("b", "boolean")],
        *[("l", "array"), ("n", "null"), ("o", "object"), ("x", "number")],
    ]


def test_indent_json_matches_stdlib(spark):
    values = [
        *[{}, [], 5, None, "a, b: {c} ", "\\", [[]], [[1], [[], {"a": {}}], 2]],
        {"a": {"b": [1, {"c": None}], 'q"\\': " [,:] "}, "ü": 1.5},
        {"long": 'x\\" ' * 50_000, "many": [{"n": [n]} for n in range(5_000)]},
        *([n, {"text": "\\" * n}] for n in range(300)),
    ]
    input_format = {"indent": "\t", "separators": (" , ", " : ")}
    expected = {
        json.dumps(value, **input_format) + " ": json.dumps(value, indent=2)
        for value in values
    }
    assert evaluate_expressions(spark, expected, indent_json("v")) == expected


def test_indent_json_only_changes_whitespace(spark):
    expected = {
        None: None,
        '{"é":1E+999,"é":0.10}': '{\n  "é": 1E+999,\n  "é": 0.10\n}',
    }
    assert evaluate_expressions(spark, expected, indent_json("v")) == expected

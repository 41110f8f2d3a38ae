"""Tests for casts, CSV splitting and time arithmetic. Malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, concat_ws

from shoplake.functions import casts, clock
from shoplake.functions.csv_text import csv_fields
from tests.support import evaluate_expressions, settings

NON_NUMERIC_STRINGS = [
    *[
        "",
        " ",
        ".",
        "-",
        "1 2",
        "1.2.3",
        "12.x",
        "12,5",
        "0x1f",
        "0x1p3",
        "1d",
        "1f",
        "1e",
    ],
    *["1e400", "NaN", "Infinity", "inf", "４２", "abc", None],
]
# Maps each input string to its expected (lenient integer, exact integer, double) casts.
NUMBERS = {
    "12": (12, 12, 12.0),
    " 12 ": (12, 12, 12.0),
    "\t12\n": (12, 12, 12.0),
    "+5": (5, 5, 5.0),
    "0" * 30 + "7": (7, 7, 7.0),
    "12.7": (12, None, 12.7),
    "12.": (12, None, 12.0),
    "-3.9": (-3, None, -3.9),
    "2147483647.9": (2147483647, None, 2147483647.9),
    "2147483648": (None, None, 2147483648.0),
    ".5": (None, None, 0.5),
    "1e3": (None, None, 1000.0),
    "1.5E-1": (None, None, 0.15),
    **dict.fromkeys(NON_NUMERIC_STRINGS, (None, None, None)),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_are_independent_of_ansi_mode(spark, ansi):
    cast_exprs = (
        casts.to_integer("v"),
        casts.to_exact_integer("v"),
        casts.to_double("v"),
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expressions(spark, NUMBERS, *cast_exprs) == NUMBERS


def test_csv_lines_split_strictly(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"a,b","24""",,""': ["a,b", '24"', "", ""],
        '#1,"\\",x': ["#1", "\\", "x"],
        f'"{"long," * 20_000}"': ["long," * 20_000],
        **dict.fromkeys(['"open,1', '"a"b,1', 'a"b,1', ' "a",1']),
    }
    assert evaluate_expressions(spark, expected, csv_fields("v")) == expected


def test_hour_partitions_use_utc_in_any_time_zone(cluster_like):
    hours = {
        0: "1970/01/01/00",
        -3_600_000: "1969/12/31/23",
        1_709_247_600_000: "2024/02/29/23",
    }
    prefix = concat_ws("/", *clock.hour_parts(col("v") + 3_599_999).values())
    assert evaluate_expressions(cluster_like, hours, prefix, sql_type="bigint") == hours

    hour_starts = {text: epoch_ms for epoch_ms, text in hours.items()}
    hour_starts |= dict.fromkeys(["2026/02/29/00", "2026/01/01/24", ""])
    assert (
        evaluate_expressions(cluster_like, hour_starts, clock.parse_hour("v"))
        == hour_starts
    )

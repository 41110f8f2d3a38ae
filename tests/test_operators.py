"""Tests comparing distributed operators with plain Python results on skewed data."""

import math
import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from shoplake.operators.components import find_component_roots
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.intervals import OPEN_END, merge_close_spans, sum_covering_spans
from shoplake.operators.joins import as_of_join, join_lookup_tables
from shoplake.operators.medians import exact_medians
from shoplake.operators.ordered import with_previous, with_running_aggregates
from shoplake.operators.split import with_stratified_split
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("cluster_like")

SCHEMA = "key string, place bigint, amount bigint"


@pytest.fixture
def skewed():
    rng = random.Random(0)
    keys = ["hot"] * 10 + [*"abcdefghij", None]
    positions = sorted(rng.sample(range(-300, 300), 400))
    return [(rng.choice(keys), pos, rng.randrange(-5, 20)) for pos in positions]


def preceding_amounts(rows, key, pos):
    return [amount for k, p, amount in rows if k == key and p < pos]


def test_latest_per_key_keeps_entire_row_and_treats_null_time_as_oldest(spark):
    rows = [
        ("a", None, 9),
        ("a", -5, 8),
        ("a", 1, None),
        (None, None, 3),
        (None, None, 3),
    ]
    latest_df = latest_per_key(
        make_df(spark, rows, SCHEMA), ["key"], ["place"], copies=count("*")
    )
    assert_rows_equal(latest_df, [("a", 1, None, 3), (None, None, 3, 2)])


def test_previous_row_is_found_across_blocks(spark, skewed):
    df = make_df(spark, skewed[::-1], SCHEMA)
    block = shiftright("place", 4)
    result_df = with_previous(df, ["key"], "place", ["amount"], block)
    expected = [
        (key, pos, [None, *preceding_amounts(skewed, key, pos)][-1])
        for key, pos, _ in skewed
    ]
    assert_rows_equal(result_df.select("key", "place", "previous.amount"), expected)


@pytest.mark.parametrize("block", [None, "shiftright(place, 5)"])
def test_running_aggregates_accumulate_across_blocks(spark, skewed, block):
    df = make_df(spark, skewed[::-1], SCHEMA).withColumn("peak", col("amount"))
    result_df = with_running_aggregates(
        df, ["key"], ["place"], ["amount"], ["peak"], block and expr(block)
    )
    expected = []
    for key, pos, _ in skewed:
        preceding = preceding_amounts(skewed, key, pos)
        total = sum(preceding_amounts(skewed, key, math.inf))
        expected.append((key, pos, sum(preceding), total, max(preceding, default=None)))
    aggregates_df = result_df.select(
        "key", "place", "amount_before", "amount_total", "peak_before"
    )
    assert_rows_equal(aggregates_df, expected)


def test_medians_are_exact_across_distributions(spark):
    rng = random.Random(0)
    columns = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "tied": [rng.choice([-0.0, 0.0, 5.0]) for _ in range(501)],
        "spread": [rng.gauss(0, 1e9) for _ in range(1_000)],
        "crowded": [1e6 + rng.random() * 1e-6 for _ in range(998)]
        + [1e6 - 500, 1e6 + 500],
        "tiny": [10.0**-exponent for exponent in range(20)] + [5e-324],
        "huge": [-1.7e308, 1.6e308, 1.7e308],
    }
    missing = [None, math.nan, math.inf, -math.inf]
    rows = [
        {name: value} for name, values in columns.items() for value in values + missing
    ]
    names = [*columns, "absent"]
    df = make_df(spark, rows, ", ".join(f"{name} double" for name in names))
    expected = {name: statistics.median(values) for name, values in columns.items()}
    assert exact_medians(df, names) == expected | {"absent": None}


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    facts_df = spark.range(9_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "id * 10 AS label")
    joined_df = join_lookup_tables(
        facts_df, {"key": lookup_df}, spread_by="id", how=how
    )
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark):
    versions = [
        ("a", 10, 1, 1.0),
        ("a", 10, 2, 2.0),
        ("a", 20, 0, None),
        ("b", 5, 9, 9.0),
    ]
    versions.append((None, 0, 0, 7.0))
    expected = [("a", 9, None), ("a", 19, 2.0), ("a", 20, None), ("b", 99, 9.0)]
    expected += [("c", 99, None), (None, 99, None), *[("a", 10, 2.0)] * 200]
    facts = [(fact_id, key, time) for fact_id, (key, time, _) in enumerate(expected)]
    joined_df = as_of_join(
        make_df(spark, facts, "id int, key string, time bigint"),
        make_df(spark, versions, "key string, time bigint, lsn bigint, price double"),
        "key",
        "time",
        tiebreak="lsn",
    )
    assert_rows_equal(joined_df.select("key", "time", "version.price"), expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    leaves = range(300, 500)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in leaves),
        (1, 2),
        (2, 3),
        (3, 1),
        (5, 5),
    ]
    components = [chain, [999, *leaves], [1, 2, 3]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows_equal(
        find_component_roots(make_df(spark, edges, "a int, b int")), expected
    )


def test_covering_span_sums_keep_precision_with_extreme_value(spark):
    rng = random.Random(0)
    spans = [
        (start, start + rng.randrange(1, 40), 0.5)
        for start in rng.choices(range(70), k=60)
    ]
    spans += [(0, 3, 1e300), (33, OPEN_END, 0.25)]
    points = [*range(120), OPEN_END - 1]
    result_df = sum_covering_spans(
        make_df(spark, [(point,) for point in points], "point bigint"),
        make_df(spark, spans, "start bigint, stop bigint, amount double"),
        ["amount"],
    )
    expected_sums = [
        sum(amount for start, stop, amount in spans if start <= p < stop)
        for p in points
    ]
    assert_rows_equal(result_df, zip(points, expected_sums, strict=True))


def test_span_merge_gap_threshold_is_inclusive(spark):
    spans = [
        ("a", -25, 100, 2),
        ("a", 20, 20, 1),
        ("a", 110, 110, 1),
        ("a", 121, 121, 1),
    ]
    spans.append(("b", 115, 115, 1))
    df = make_df(spark, spans, "key string, first_ms bigint, last_ms bigint, n bigint")
    merged_df = merge_close_spans(df, "key", "n", gap_ms=10)
    assert_rows_equal(
        merged_df, [("a", -25, 110, 4), ("a", 121, 121, 1), ("b", 115, 115, 1)]
    )


def test_split_is_exact_and_depends_only_on_rows_and_seed(spark):
    def summarize_test_split(df, seed):
        test_df = with_stratified_split(df, ["id"], "label", 0.2, seed).filter(
            "split_name = 'test'"
        )
        return sorted(test_df.groupBy("label").agg(count("*"), F.sum("id")).collect())

    # Use enough rows that the hash bucket at a class's train/test cutoff has to be split.
    label_expr = "CASE WHEN id < 2 THEN 0 WHEN id < 5 THEN 1 WHEN id < 400008 THEN 2 ELSE 3 END AS label"
    df = spark.range(1_000_000).selectExpr("id", label_expr)
    summary = summarize_test_split(df, 42)
    assert [row[:2] for row in summary] == [(1, 1), (2, 80_001), (3, 119_998)]
    assert (
        summarize_test_split(df.repartition(5, "id"), 42)
        == summary
        != summarize_test_split(df, 43)
    )

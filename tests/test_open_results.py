"""Tests for queries whose output is partly approximate or implementation-defined.

Fully specified columns must match exactly; the rest are checked against bounds or invariants.
"""

import json
import re

import pytest

from shoplake.bronze import queries as bronze
from shoplake.bronze import sql as bronze_sql
from shoplake.changes import queries as changes
from shoplake.changes import sql as changes_sql
from shoplake.functions.sql import union_with_source_table
from shoplake.gold import queries as gold
from shoplake.gold import sql as gold_sql
from shoplake.ingest import queries as ingest
from shoplake.ingest import sql as ingest_sql
from shoplake.ml import queries as ml
from shoplake.ml import sql as ml_sql
from shoplake.schemas import CDC_FIELDS, CUSTOMER_FIELDS
from shoplake.silver import sql as silver_sql
from shoplake.silver.build import silver_rows
from shoplake.sources.inputs import Inputs
from shoplake.streaming import queries as streaming
from shoplake.streaming import sql as streaming_sql
from tests.support import (
    assert_is_quantile,
    assert_one_record_per_key,
    assert_rows_equal,
    assert_tables_equal,
    index_by_key,
    parse_strict_json,
)


def test_silver_deduplicates_by_key(spark, tables):
    silver_df = silver_rows(Inputs(spark, tables.path).bronze())
    assert_one_record_per_key(silver_df, tables.rows(silver_sql.ALL_RECORDS))


def test_streaming_silver_deduplicates_by_key(spark, sample):
    silver_df = streaming.stream_bronze_to_silver(spark, sample.path)
    assert_one_record_per_key(silver_df, sample.rows(silver_sql.ALL_RECORDS))


def test_published_messages_contain_customer_fields_in_order(spark, tables):
    published_df = ingest.publish_customers(spark, tables.path)
    assert_tables_equal(
        published_df.drop("message"), tables.sql(ingest_sql.PUBLISHED_VALUES)
    )
    for row in published_df.collect():
        fields = [(name, row[name]) for name in CUSTOMER_FIELDS]
        assert list(json.loads(row.message).items()) == fields


def test_compaction_preserves_all_lines(spark, tables):
    daily_df = bronze.compact_bronze(spark, tables.path)
    assert_tables_equal(
        daily_df.drop("files_after"), tables.sql(bronze_sql.COMPACTED_DAYS)
    )
    assert {day.files_after for day in daily_df.collect()} == {1}


def test_bronze_lines_contain_full_message_payloads(spark, tables):
    bronze_df = streaming.topic_to_bronze(spark, tables.path)
    assert_tables_equal(
        bronze_df.drop("data", "folder"), tables.sql(streaming_sql.LANDED_FIELDS)
    )
    messages = tables.rows(
        f"SELECT msg_value FROM ({bronze_sql.PARSED_TOPIC}) WHERE doc IS NOT NULL"
    )
    lines = bronze_df.collect()
    payloads = [(json.loads(message["msg_value"]),) for message in messages]
    assert_rows_equal([(json.loads(line.data),) for line in lines], payloads)
    assert all(
        re.fullmatch(r"customers/\d{4}/\d\d/\d\d/\d\d", line.folder) for line in lines
    )


def test_viewer_pretty_prints_json_and_handles_null_or_malformed_values(spark, tables):
    def get_indent_widths(text):
        return [len(line) - len(line.lstrip(" ")) for line in text.split("\n")]

    key_cols = ("source_table", "partition_no", "msg_offset")
    actual = index_by_key(
        streaming.view_change_topics(spark, tables.path).collect(), *key_cols
    )
    messages = index_by_key(tables.rows(union_with_source_table(CDC_FIELDS)), *key_cols)
    assert actual.keys() == messages.keys()
    for key, row in actual.items():
        value = messages[key]["msg_value"]
        assert (row.topic, row.msg_key) == (
            messages[key]["topic"],
            messages[key]["msg_key"],
        )
        try:
            payload = parse_strict_json((value or b"").decode())
        except ValueError:
            status = "empty" if value is None else "unreadable"
            assert (row.status, row.pretty_value) == (status, None)
        else:
            assert (row.status, json.loads(row.pretty_value)) == ("json", payload)
            assert get_indent_widths(row.pretty_value) == get_indent_widths(
                json.dumps(payload, indent=2)
            )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"], indirect=True)
def test_approx_kpis_differ_only_in_distinct_customer_count(spark, tables):
    estimated_df = gold.approx_customer_kpis(spark, tables.path)
    exact = tables.sql(gold_sql.CUSTOMER_KPIS)
    assert_tables_equal(
        estimated_df.drop("customers_distinct"),
        exact.drop_columns("customers_distinct"),
    )
    exact_count = exact["customers_distinct"][0].as_py()
    assert estimated_df.first().customers_distinct == pytest.approx(
        exact_count, rel=0.03, abs=2
    )


def test_approx_active_customer_counts_are_within_tolerance(spark, tables):
    estimated = index_by_key(
        bronze.approx_active_customers(spark, tables.path).collect(), "day_start_ms"
    )
    exact = index_by_key(tables.rows(bronze_sql.EXACT_ACTIVE_CUSTOMERS), "day_start_ms")
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        assert row.records == exact[day]["records"]
        for column in ("customers_day", "customers_week"):
            assert row[column] == pytest.approx(exact[day][column], rel=0.05, abs=2)


def test_capture_lag_percentiles_are_within_rank_tolerance(spark, tables):
    group_cols = ("source_table", "day_start_ms")
    estimated = index_by_key(
        changes.approx_capture_lag(spark, tables.path).collect(), *group_cols
    )
    exact = index_by_key(tables.rows(changes_sql.CAPTURE_LAGS), *group_cols)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        lags = exact[key]["lags"]
        assert (row.deliveries, row.max_lag_ms) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_ms"], lags, percentile / 100, slack=0.002
            )


def test_feature_quantiles_are_within_rank_tolerance(spark, tables):
    group_cols = ("country", "feature")
    estimated = index_by_key(
        ml.approx_feature_quantiles(spark, tables.path).collect(), *group_cols
    )
    exact = index_by_key(tables.rows(ml_sql.VALUES_BY_COUNTRY), *group_cols)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        values = exact[key]["numbers"]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for percentile in (5, 25, 50, 75, 95):
            assert_is_quantile(
                row[f"p{percentile:02}"], values, percentile / 100, slack=0.01
            )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"], indirect=True)
def test_detects_hot_keys_and_excludes_infrequent_keys(spark, tables):
    group_cols = ("source_table", "msg_key")
    reported = index_by_key(
        ingest.hot_message_keys(spark, tables.path).collect(), *group_cols
    )
    exact = index_by_key(tables.rows(ingest_sql.EXACT_KEY_COUNTS), *group_cols)
    hot_keys = {
        key
        for key, row in exact.items()
        if row["messages"] >= 0.01 * row["keyed_messages"]
    }
    assert hot_keys <= reported.keys()
    for key, row in reported.items():
        assert row.keyed_messages == exact[key]["keyed_messages"]
        assert exact[key]["messages"] >= 0.005 * row.keyed_messages
        assert (
            abs(row.estimated_messages - exact[key]["messages"])
            <= 0.005 * row.keyed_messages
        )

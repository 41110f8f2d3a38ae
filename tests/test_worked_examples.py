"""Tests on small synthetic datasets, with results hand-computed independently of the jobs and SQL."""

import json

import pytest

from shoplake.bronze import audit as bronze_audit
from shoplake.bronze.records import raw_view
from shoplake.changes import accounts, audit, orders, tables
from shoplake.changes.envelope import created_rows
from shoplake.functions.clock import DAY_MS, HOUR_MS
from shoplake.gold import breakdowns
from shoplake.gold.training_set import publish_training_set
from shoplake.ingest import topic_audit
from shoplake.ingest.exports import infer_column_types
from shoplake.ml.diagnostics import drift
from shoplake.schemas import (
    CSV_LINE_SCHEMA,
    CUSTOMER_FIELDS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    string_ddl,
)
from shoplake.silver import reconcile
from shoplake.silver.build import silver_rows
from shoplake.sources.topics import FolderTopic, union_sources
from shoplake.streaming.orders import keep_product_units, read_product_units
from shoplake.streaming.runner import AVAILABLE_NOW, await_all
from tests.support import (
    NEW_YEAR_MS,
    assert_rows_equal,
    make_cdc_event,
    customer,
    make_df,
    message,
    ms_to_datetime,
    silver,
    topic,
)


def order(order_id, product_id="lamp", quantity="1"):
    return {
        "id": order_id,
        "customer_id": "1",
        "product_id": product_id,
        "quantity": quantity,
    }


def make_lamp_product(price, name="Lamp"):
    return {"id": "lamp", "name": name, "price": price}


def make_bronze_line(customer_id, age=None, **timestamps):
    return json.dumps({**timestamps, "data": {"customer_id": customer_id, "age": age}})


def test_deduplication_keeps_last_line_per_key_including_nulls(spark):
    lines = [
        ("a/1", 1, make_bronze_line("7", 30, ts_ms=5)),
        ("b/1", 9, make_bronze_line(" 007 ", 31, ts_ms=5)),
        ("b/1", 10, make_bronze_line(7, "n/a", ts_ms=5)),
        ("b/1", 11, make_bronze_line(7, 40, kafka_ts=6)),
        ("b/1", 12, make_bronze_line("C-7", 50, ts_ms=5)),
        ("b/1", 13, make_bronze_line(8)[:-1]),
        ("b/1", 14, " "),
    ]
    bronze_df = make_df(spark, lines, LINE_SCHEMA)
    columns = ["customer_id", "ts_ms", "age"]
    assert_rows_equal(
        silver_rows(bronze_df, True).select(columns), [(7, 5, None), (7, None, 40)]
    )
    assert_rows_equal(
        silver_rows(bronze_df, True, True).select(columns), [(7, 5, None), (7, 6, 40)]
    )
    line_counts_df = bronze_audit.line_accounting(bronze_df)
    assert_rows_equal(
        line_counts_df, [("a", 1, 0, 0, 0, 1, 0), ("b", 6, 1, 1, 1, 1, 2)]
    )


@pytest.mark.parametrize("other_keys", [0, 30, 300], ids=["alone", "mixed", "ordinary"])
def test_key_conflicts_handle_edge_cases_regardless_of_key_skew(
    cluster_like, other_keys
):
    def make_record(customer_id, **fields):
        return json.dumps({"ts_ms": 5, "data": {"customer_id": customer_id, **fields}})

    # The malformed lines are synthetic test data.
    lines = [
        None,
        "",
        make_bronze_line(1)[:-1],
        make_bronze_line(None, 1),
        make_bronze_line(None, 2),
    ]
    lines += [
        make_bronze_line(1, 30),
        make_bronze_line(1, "30.5"),
        make_bronze_line(1, 31),
        make_bronze_line(1),
        make_bronze_line(1, 32, ts_ms=5),
    ]
    lines += [
        make_record(2, avg_order_value="0.0"),
        make_record(2, avg_order_value="-0.0"),
    ]
    lines += [make_record(3, country=""), make_record(3, gender="")]
    lines += [
        make_record(4, country="a"),
        make_record(4, country="A"),
        make_record(5),
        make_record(5, churn="n/a"),
    ]
    lines = [*lines, *(make_bronze_line(100 + n) for n in range(other_keys)), *lines]
    assert_rows_equal(
        reconcile.key_conflicts(make_df(cluster_like, zip(lines), "line_text string")),
        [
            (1, None, 8, 3, "age"),
            (3, 5, 4, 2, "country,gender"),
            (4, 5, 4, 2, "country"),
        ],
    )


def test_raw_view_preserves_literals_and_returns_nulls_for_malformed_lines(spark):
    lines = [
        '{"topic": "t", "ts_ms": "5", "data": {"age": 1e2, "country": [1, "a"], "churn": 0.50}}',
        '{"ts_ms": 5, "op": 7, "data": "text"}',
        '{"ts_ms": 5, "data": {"age": 30}',
        "\t",
    ]
    raw_df = raw_view(
        make_df(spark, [("a", n, line) for n, line in enumerate(lines)], LINE_SCHEMA)
    )
    assert_rows_equal(
        raw_df.select("topic", "ts_ms", "op", "age", "country", "churn"),
        [
            ("t", None, None, "1e2", '[1, "a"]', "0.50"),
            (None, 5, "7", *[None] * 3),
            [None] * 6,
        ],
    )


def test_lateness_is_counted_in_whole_hours(spark):
    timestamps = [
        NEW_YEAR_MS - 1,
        NEW_YEAR_MS - DAY_MS,
        NEW_YEAR_MS,
        NEW_YEAR_MS + HOUR_MS,
        -1,
    ]
    lines = [
        ("customers/2026/01/01/00/a", n, make_bronze_line(1, ts_ms=ts_ms))
        for n, ts_ms in enumerate(timestamps)
    ]
    hourly_df = bronze_audit.late_arrivals(make_df(spark, lines, LINE_SCHEMA))
    assert_rows_equal(hourly_df, [(NEW_YEAR_MS, 5, 1, 1, 1, 2, 24)])


def test_partition_health_counts_offset_gaps_and_out_of_order_messages(spark):
    ts_by_offset = {10: 5, 11: 9, 14: 7, 15: 8, 70_000: 9}
    messages_df = make_df(
        spark,
        [message(offset, "abc", ts_ms) for offset, ts_ms in ts_by_offset.items()],
        MESSAGE_SCHEMA,
    )
    health_df = topic_audit.partition_health(union_sources({"orders": messages_df}))
    assert_rows_equal(
        health_df, [("orders", 0, 5, 1.0, 10, 70_000, 69_986, 2, 0, 15, 2)]
    )


def test_daily_snapshots_exclude_deleted_customer_until_recreated(spark):
    versions = [
        customer(1, ts_ms=0, churn=0),
        customer(2, ts_ms=5, churn=0),
        customer(2, ts_ms=DAY_MS - 1, churn=1),
        customer(1, ts_ms=3 * DAY_MS, op="d"),
        customer(1, ts_ms=9 * DAY_MS, churn=1),
    ]
    snapshots_df = breakdowns.daily_snapshots(silver(spark, versions))
    assert_rows_equal(
        snapshots_df.select(
            "day_start_ms", "live_customers", "churn_rate", "avg_income_usd"
        ),
        [
            (0, 2, 0.5, 1500.0),
            (3 * DAY_MS, 1, 1.0, 2000.0),
            (9 * DAY_MS, 2, 1.0, 1500.0),
        ],
    )


def test_price_history_ignores_renames_and_closes_period_on_delete(spark):
    changes = [
        make_cdc_event("r", 1, make_lamp_product("9.50"), commit_ms=100),
        make_cdc_event("u", 2, make_lamp_product("9.50", "Desk lamp"), commit_ms=200),
        make_cdc_event("u", 3, make_lamp_product("9.5"), commit_ms=300),
        make_cdc_event("d", 4, before=make_lamp_product("9.5"), commit_ms=300),
        make_cdc_event("c", 5, make_lamp_product("9.5"), commit_ms=500),
    ]
    assert_rows_equal(
        tables.build_price_history(topic(spark, *reversed(changes), *changes)),
        [
            ("lamp", 1, "9.50", 100, 300, False),
            ("lamp", 2, "9.5", 300, 300, False),
            ("lamp", 3, "9.5", 500, None, True),
        ],
    )


def test_revenue_uses_price_as_of_order_time(spark):
    product_events = [
        make_cdc_event("c", 1, make_lamp_product("10"), commit_ms=100),
        make_cdc_event("u", 2, make_lamp_product("20"), commit_ms=200),
    ]
    order_events = [
        make_cdc_event("c", 1, order("before the product"), commit_ms=99),
        make_cdc_event("c", 2, order("old price", quantity="2"), commit_ms=199),
        make_cdc_event("c", 3, order("new price", quantity="3"), commit_ms=200),
        make_cdc_event("r", 4, order("snapshot row"), commit_ms=200),
        make_cdc_event("c", 5, order("no quantity", quantity="two"), commit_ms=DAY_MS),
    ]
    revenue_df = orders.revenue_by_day(
        topic(spark, *order_events), topic(spark, *product_events)
    )
    assert_rows_equal(revenue_df, [(0, 3, 2, 80.0, 40.0), (DAY_MS, 1, 0, None, None)])


def test_chain_breaks_detect_each_kind_of_missing_cdc_event(spark):
    original = order("1")
    updated = order("1", quantity="2")
    changes = [
        make_cdc_event("u", 1, original, original),
        make_cdc_event("c", 2, original),
        make_cdc_event("u", 3, updated, original),
        make_cdc_event("d", 4, before=original),
        make_cdc_event("u", 5, original, updated),
        make_cdc_event("r", 6, updated),
    ]
    assert_rows_equal(
        audit.chain_breaks(topic(spark, *changes, *changes)).select(
            "lsn", "break_kind"
        ),
        [
            (1, "no_start"),
            (2, "created_twice"),
            (4, "before_mismatch"),
            (5, "after_delete"),
        ],
    )


@pytest.mark.parametrize("other_orders", [0, 30, 300], ids=["alone", "hot", "ordinary"])
def test_chain_breaks_handle_edge_cases_regardless_of_key_skew(
    cluster_like, other_orders
):
    id_only = {"id": "1"}
    with_quantity = {"id": "1", "quantity": "1"}
    # The malformed messages are synthetic test data.
    invalid_messages = [None, "", '{"payload": {', make_cdc_event("u", 1, {"id": None})]
    changes = [
        make_cdc_event("u", 3 << 24, id_only, {**id_only, "quantity": ""}),
        make_cdc_event("c", -1, with_quantity),
        make_cdc_event("c", -1, id_only),
        make_cdc_event("u", 1, id_only, {**id_only, "quantity": None}),
        make_cdc_event("u", 4 << 24, with_quantity),
        make_cdc_event("u", 5 << 24, with_quantity),
    ]
    other_changes = [
        make_cdc_event("c", 1, {"id": f"other {n}"}) for n in range(other_orders)
    ]
    assert_rows_equal(
        audit.chain_breaks(
            topic(cluster_like, *invalid_messages, *changes, *other_changes, *changes)
        ),
        [
            ("1", 3 << 24, "u", 1, "before_mismatch"),
            ("1", 5 << 24, "u", 4 << 24, "before_mismatch"),
        ],
    )


def test_accounts_are_linked_by_historical_emails_excluding_placeholders(spark):
    # The email addresses are synthetic test data.
    account_emails = [
        ("9", "a@x.test"),
        ("10", " A@X.test "),
        ("10", "b@x.test"),
        ("11", "b@x.test"),
    ]
    account_emails += [("12", "none"), ("13", "none")]
    changes = [
        make_cdc_event("u", n, {"id": account_id, "email": email})
        for n, (account_id, email) in enumerate(account_emails)
    ]
    assert_rows_equal(
        accounts.link_accounts(topic(spark, *changes)),
        [
            ("9", "10", 3),
            ("10", "10", 3),
            ("11", "10", 3),
            ("12", "12", 1),
            ("13", "13", 1),
        ],
    )


def test_created_rows_match_plain_and_unicode_escaped_op(spark):
    escaped_event = json.dumps(make_cdc_event("c", 1, {"id": "1"})).replace(
        '"c"', f'"\\u{ord("c"):04x}"'
    )
    messages_df = topic(
        spark,
        escaped_event,
        make_cdc_event("c", 2, {"id": "2"}),
        make_cdc_event("u", 3, {"id": "c"}),
    )
    assert_rows_equal(created_rows(messages_df, ["id"]).select("id"), [("1",), ("2",)])


def test_orders_join_current_customer_and_product_or_are_reported_as_orphans(
    spark, tmp_path
):
    active_customer = {"id": "1", "name": "Ann", "email": "a@x.test"}
    deleted_customer = {"id": "2"}
    customer_events = [
        make_cdc_event("c", 1, active_customer),
        make_cdc_event("c", 2, deleted_customer),
        make_cdc_event("d", 3, before=deleted_customer),
    ]
    product_events = [
        make_cdc_event("u", 2, make_lamp_product("2.50")),
        make_cdc_event("c", 1, make_lamp_product("9")),
    ]
    order_events = [
        make_cdc_event("c", 1, order("sound", quantity="4")),
        make_cdc_event("c", 2, order("left behind", "desk") | {"customer_id": "2"}),
        make_cdc_event(
            "c", 3, order("anonymous", quantity="two") | {"customer_id": None}
        ),
        make_cdc_event("c", 4, order("cancelled", "desk")),
        make_cdc_event("d", 5, before=order("cancelled")),
    ]
    topics = [
        topic(spark, *events)
        for events in (customer_events, order_events, product_events)
    ]
    assert_rows_equal(
        orders.enrich_orders(*topics, str(tmp_path)),
        [
            ("sound", "1", "lamp", "Ann", "a@x.test", "Lamp", 4, 2.5, 10.0),
            ("left behind", "2", "desk", None, None, None, 1, None, None),
            ("anonymous", None, "lamp", None, None, "Lamp", None, 2.5, None),
        ],
    )
    assert_rows_equal(
        orders.find_orphans(*topics).select(
            "order_id", "customer_state", "product_state"
        ),
        [("left behind", "deleted", "unknown"), ("anonymous", "missing", "ok")],
    )


def test_restore_orders_returns_point_in_time_state_and_flags_later_changes(spark):
    initial_events = [
        make_cdc_event("c", n, order(order_id), commit_ms=10)
        for n, order_id in enumerate("abcd")
    ]
    later_events = [
        make_cdc_event("d", 5, before=order("d"), commit_ms=99),
        make_cdc_event("u", 6, order("b", quantity="5"), commit_ms=100),
        make_cdc_event("d", 7, before=order("c"), commit_ms=100),
        make_cdc_event("c", 8, order("e"), commit_ms=100),
    ]
    restored_df = tables.restore_orders(
        topic(spark, *later_events, *initial_events), moment_ms=100
    )
    assert_rows_equal(
        restored_df.select("id", "quantity", "later_fate"),
        [("a", "1", "untouched"), ("b", "1", "updated"), ("c", "1", "deleted")],
    )


def test_best_sellers_use_latest_country_per_customer(spark):
    customers = [
        customer(1, ts_ms=1, country="South"),
        customer(1, ts_ms=2),
        customer(2),
    ]
    purchases = [*[("1", "lamp")] * 3, ("2", "lamp"), ("2", "rug"), ("1", "desk")]
    order_events = [
        make_cdc_event("c", n, order(str(n), product_id) | {"customer_id": customer_id})
        for n, (customer_id, product_id) in enumerate([*purchases, ("9", "rug")])
    ]
    ranked_df = orders.best_sellers_by_country(
        topic(spark, *order_events), silver(spark, customers), top=2
    )
    assert_rows_equal(
        ranked_df, [("North", 1, "lamp", 4, 2, 0.75), ("North", 2, "desk", 1, 1, 1.0)]
    )


def test_journal_deduplicates_events_and_lists_changed_fields(spark, tmp_path):
    update_event = make_cdc_event(
        "u", 2, make_lamp_product("3", "Desk lamp"), make_lamp_product("2")
    )
    product_events = [
        make_cdc_event("c", 1, make_lamp_product("2")),
        update_event,
        update_event,
        make_cdc_event("u", 3, make_lamp_product("3"), make_lamp_product("3")),
    ]
    journal_df = audit.write_journal(
        topic(spark), topic(spark), topic(spark, *product_events), str(tmp_path)
    )
    assert_rows_equal(
        journal_df.select("lsn", "op", "deliveries", "changed_fields"),
        [(1, "c", 1, None), (2, "u", 2, "name,price"), (3, "u", 1, "")],
    )


def test_diff_with_source_reports_each_reconciliation_status(spark):
    source_rows = [customer(1), customer(2, age=" 99 "), customer(3)]
    string_rows = [
        {name: str(value) for name, value in row.items()} for row in source_rows
    ]
    source_df = make_df(spark, string_rows, string_ddl(CUSTOMER_FIELDS))
    report_df = reconcile.diff_with_source(
        source_df, silver(spark, map(customer, [1, 2, 4]))
    )
    assert_rows_equal(
        report_df.select("customer_id", "status"),
        [(1, "equal"), (2, "different"), (3, "only_source"), (4, "only_silver")],
    )


def test_single_nonconforming_value_widens_inferred_column_type(spark):
    csv_lines = ["id,price,note", "1,2.5,7", "2,3,n/a", "3,", "4,1,1,surplus"]
    rows = [("goods", "a.csv", n, line) for n, line in enumerate(csv_lines, start=1)]
    assert_rows_equal(
        infer_column_types(make_df(spark, rows, CSV_LINE_SCHEMA)).drop(
            "dataset", "column_no"
        ),
        [
            ("id", 0, 3, 0, 0, "bigint"),
            ("price", 1, 1, 1, 0, "double"),
            ("note", 1, 1, 0, 1, "string"),
        ],
    )


def test_drift_is_max_difference_between_distributions(spark):
    training_df = silver(spark, [customer(n, age=10 * n) for n in (1, 2, 3, 4)])
    request_records = [
        customer(0, age=35, country="South"),
        customer(0, age=50),
        customer(0, age=None),
        None,
    ]
    requests_df = make_df(
        spark, [(1, ms_to_datetime(0), request_records)] * 2, REQUEST_SCHEMA
    )
    report_df = drift(training_df, requests_df).filter("feature IN ('age', 'country')")
    assert_rows_equal(
        report_df, [("age", 4, 0, 2, 2, 0.75, None), ("country", 4, 0, 3, 1, 1 / 3, 1)]
    )


def test_product_units_are_reassigned_when_order_product_changes(spark, tmp_path):
    two_lamps = order("a", "lamp", "2")
    three_desks = order("a", "desk", "3")
    changes = [
        make_cdc_event("c", 1, two_lamps),
        *[make_cdc_event("u", 2, three_desks, two_lamps)] * 2,
    ]
    changes += [
        make_cdc_event("c", 3, order("b", "desk")),
        make_cdc_event("d", 4, before=order("b", "desk")),
    ]
    orders_topic = FolderTopic(str(tmp_path / "topic"))
    table_path = str(tmp_path / "units")
    topic(spark, *changes).write.parquet(orders_topic.path)
    await_all(keep_product_units(orders_topic.stream(spark), table_path, AVAILABLE_NOW))
    assert_rows_equal(
        read_product_units(spark, table_path), [("lamp", 2, 2, 0), ("desk", 4, 1, 3)]
    )


def test_training_set_uses_only_orders_strictly_before_label_timestamp(spark, tmp_path):
    prices_df = topic(
        spark, make_cdc_event("c", 1, make_lamp_product("10"), commit_ms=50)
    )
    commit_ms_by_order = {"unpriced": 40, "old": 899, "recent": 900, "too late": 1_000}
    order_events = [
        make_cdc_event("c", n, order(order_id, quantity=str(n)), commit_ms=commit_ms)
        for n, (order_id, commit_ms) in enumerate(commit_ms_by_order.items())
    ]
    order_events += [
        make_cdc_event("c", 9, order("padded") | {"customer_id": "01"}, commit_ms=950),
        order_events[1],
    ]
    versions = [customer(1, ts_ms=ts_ms) for ts_ms in (40, 41, 1_000, -1, None)]
    labels_df = silver(spark, [*versions, customer(3, churn=2)])
    assert_rows_equal(
        publish_training_set(
            labels_df,
            topic(spark, *order_events),
            prices_df,
            str(tmp_path),
            recent_ms=100,
        ),
        [
            (1, 40, 1, 0, 0, None, None),
            (1, 41, 1, 1, 1, None, 1),
            (1, 1_000, 1, 3, 1, 15.0, 100),
        ],
    )

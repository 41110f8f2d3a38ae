"""Tests for data quality thresholds, skipped rules, missing columns and the quality gate."""

import json
import math

import pytest

from shoplake.quality import validation
from shoplake.quality.rules import Between, RowCount, Suite, Unique
from shoplake.quality.suites import SILVER_SUITE
from tests.support import customer, make_df, silver

TIME_RULES = ("not_null:ts_ms", "between:ts_ms")


def get_non_passing_rules(df, suite=SILVER_SUITE):
    report = validation.explode_results(validation.evaluate_suite(df, suite)).collect()
    statuses = {f"{rule.rule_name}:{rule.column_name}": rule.status for rule in report}
    assert {rule.suite_passed for rule in report} == {"failed" not in statuses.values()}
    return {rule: status for rule, status in statuses.items() if status != "passed"}


@pytest.mark.parametrize(
    ("bad_rows", "failed"), [(1, []), (2, ["between:age", "in_set:op"])]
)
def test_pass_rate_threshold_is_inclusive(spark, bad_rows, failed):
    rows = [
        customer(
            n, age=121 if n < bad_rows else 120, op="x" if n < bad_rows + 4 else "d"
        )
        for n in range(100)
    ]
    assert get_non_passing_rules(silver(spark, rows)) == dict.fromkeys(failed, "failed")


def test_missing_values_pass_value_rules_and_skip_event_time_rules(spark):
    rows = [
        customer(n, gender=None, annual_income_usd=math.nan, ts_ms=None)
        for n in range(3)
    ]
    assert get_non_passing_rules(silver(spark, rows)) == dict.fromkeys(
        TIME_RULES, "skipped"
    )


def test_single_non_null_timestamp_enables_event_time_rules(spark):
    rows = [customer(1, ts_ms=-1), customer(2, ts_ms=None)]
    assert get_non_passing_rules(silver(spark, rows)) == dict.fromkeys(
        TIME_RULES, "failed"
    )


def test_missing_and_reordered_columns_fail_validation_without_raising(spark):
    df = silver(spark, [customer(1)])
    assert get_non_passing_rules(df.select(*reversed(df.columns))) == {
        "columns:*": "failed"
    }
    assert get_non_passing_rules(df.drop("age", "ts_ms")) == {
        "columns:*": "failed",
        "between:age": "failed",
        **dict.fromkeys(TIME_RULES, "skipped"),
    }


def test_supports_custom_suites(spark):
    rules = RowCount(high=3), Unique("id"), Unique("name"), Between("id", high=2)
    rows = [(1, "lamp"), (2, "lamp"), (None, None), (None, None)]
    statuses = get_non_passing_rules(
        make_df(spark, rows, "id int, name string"), Suite("products", rules)
    )
    assert statuses == {"row_count:*": "failed", "unique:name": "failed"}


def test_failed_quality_gate_still_writes_report(spark, tmp_path, caplog):
    df = silver(spark, [customer(1), customer(1, ts_ms=5), customer(2)])
    with pytest.raises(
        validation.QualityGateError, match="unique:customer_id"
    ) as exc_info:
        validation.enforce_quality(df, str(tmp_path))
    assert [(rule.considered, rule.unexpected) for rule in exc_info.value.failures] == [
        (3, 2)
    ]
    assert '"column": "customer_id"' in caplog.text
    (report_file,) = tmp_path.glob("v*/part-*")
    report = json.loads(report_file.read_text())
    assert len(report.pop("results")) == 13
    assert report == {
        "suite_name": "customers_silver_suite",
        "row_count": 3,
        "suite_passed": False,
    }

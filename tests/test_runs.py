"""Tests for pipeline runs: step ordering, retries, resuming and the quality gate."""

import json
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from shoplake.functions.sql import to_integer
from shoplake.ingest.publish import publish
from shoplake.ingest.sql import PUBLISHED_VALUES, REJECTED_ROWS, export_rows
from shoplake.plans import queries, runs, sql
from shoplake.plans.lake import Lake
from shoplake.plans.steps import StepTracker
from shoplake.schemas import CSV_LINE_SCHEMA, CUSTOMER_FIELDS, LINE_SCHEMA
from shoplake.sources.tables import read_record
from tests.support import assert_tables_equal, customer, make_df


def make_bronze(spark, customers):
    json_lines = [
        json.dumps({"ts_ms": row["ts_ms"], "op": row["op"], "data": row})
        for row in customers
    ]
    return make_df(
        spark, [("a.jsonl", n, text) for n, text in enumerate(json_lines)], LINE_SCHEMA
    )


def test_failed_step_is_retried_once_after_two_minutes(spark, tmp_path, retry_sleep):
    tracker = StepTracker(spark, str(tmp_path))
    action = Mock(side_effect=[OSError, {"rows": 1}])
    assert tracker.run("load", action) == tracker.run("load", action) == {"rows": 1}
    retry_sleep.assert_called_once_with(120)
    assert action.call_count == 2


def test_step_reruns_when_completion_marker_is_truncated(spark, tmp_path):
    (tmp_path / "load.json").write_text('{"rows"')
    assert StepTracker(spark, str(tmp_path)).run("load", lambda: {"rows": 2}) == {
        "rows": 2
    }


def test_hourly_run_reports_gold_kpis_and_meets_auc_threshold(spark, sample):
    result_df = queries.hourly_run(spark, sample.path)
    assert_tables_equal(
        result_df.drop("accuracy", "f1", "roc_auc"), sample.sql(sql.HOURLY_METRICS)
    )
    assert result_df.first().roc_auc > 0.65


def test_hourly_run_stops_after_last_retry_and_resumes_from_failed_step(
    spark, tmp_path
):
    lake = Lake.under(spark, str(tmp_path))
    bronze_df = make_bronze(spark, map(customer, range(20)))
    with patch.object(
        Lake, "publish_gold", side_effect=OSError
    ) as mock_publish, pytest.raises(OSError):
        runs.run_hourly(bronze_df, lake, "run", retry_delay_seconds=0)
    assert (mock_publish.call_count, lake.registry.versions()) == (2, [])

    result = runs.run_hourly(
        bronze_df.limit(0), lake, "run", retry_delay_seconds=0
    ).first()
    assert (result.rows_total, result.train_rows, result.test_rows) == (20, 16, 4)
    assert runs.run_hourly(bronze_df, lake, "run").first() == result
    assert lake.registry.versions() == [1]


def test_failed_quality_gate_preserves_existing_gold_and_models(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    customers = [customer(n) for n in range(20)]
    passed_report = runs.run_gated(
        make_bronze(spark, customers), lake, "first", retry_delay_seconds=0
    )
    assert [row[2:] for row in passed_report.collect()] == [
        ("done", n, None) for n in (20, 13, 1, 16)
    ]
    gold_files = set(Path(lake.gold_path).iterdir())

    customers.append(customer(0, ts_ms=5, age=200))
    failed_report = runs.run_gated(
        make_bronze(spark, customers), lake, "second", retry_delay_seconds=0
    )
    assert [row[2:] for row in failed_report.collect()] == [
        ("done", 21, None),
        ("failed", 13, "between:age,unique:customer_id"),
        *[("skipped", None, None)] * 2,
    ]
    assert (set(Path(lake.gold_path).iterdir()), lake.registry.versions()) == (
        gold_files,
        [1],
    )


def crash_before_gold(bronze_df, lake, run_id):
    with patch.object(Lake, "publish_gold", side_effect=OSError), pytest.raises(
        OSError
    ):
        runs.run_gated(bronze_df, lake, run_id)


def statuses(report):
    return [step.status for step in report.collect()]


def test_resumed_run_reuses_original_data_and_rejected_run_restarts(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    valid_df = make_bronze(spark, map(customer, range(20)))
    invalid_age_df = make_bronze(spark, [customer(n, age=900) for n in range(30)])
    crash_before_gold(valid_df, lake, "A")
    assert statuses(runs.run_gated(invalid_age_df, lake, "B"))[1] == "failed"

    assert statuses(runs.run_gated(invalid_age_df, lake, "A")) == ["done"] * 4
    assert read_record(spark, lake.gold_path).first().avg_age == 29.5
    assert lake.registry.load().preprocessing.medians["age"] < 40

    corrected_df = make_bronze(spark, [customer(n, age=50) for n in range(30)])
    assert statuses(runs.run_gated(corrected_df, lake, "B")) == ["done"] * 4
    assert read_record(spark, lake.gold_path).first().avg_age == 50


def test_stale_run_does_not_replace_newer_gold_or_serving_model(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    stale_df = make_bronze(spark, map(customer, range(20)))
    crash_before_gold(stale_df, lake, "old")
    runs.run_hourly(make_bronze(spark, map(customer, range(30))), lake, "new")
    assert statuses(runs.run_gated(stale_df, lake, "old")) == ["done"] * 4
    assert read_record(spark, lake.gold_path).first().rows_total == 30
    assert (lake.registry.versions(), lake.registry.serving_version()) == ([1, 2], 1)


def test_pipelines_with_same_run_id_do_not_share_step_state(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    versions = [customer(1, ts_ms=n) for n in range(3)]
    with patch.object(Lake, "train_model", return_value={}):
        runs.run_hourly(make_bronze(spark, versions[:1]), lake, "run")
    assert (
        runs.run_gated(make_bronze(spark, versions), lake, "run").first().row_count == 3
    )


def test_failure_after_publish_does_not_duplicate_messages(spark, tmp_path):
    def publish_and_fail(*args):
        publish(*args)
        raise OSError

    exports_df = make_df(
        spark, [("customers", "a.csv", 2, "1,200,North,Male,1,1,1,0")], CSV_LINE_SCHEMA
    )
    with patch.object(runs, "publish", publish_and_fail):
        result = runs.run_end_to_end(
            exports_df, Lake.under(spark, str(tmp_path))
        ).first()
    assert (result.loaded_rows, result.sent_rows, result.bronze_rows) == (1, 1, 1)


def test_end_to_end_run_reports_row_counts_per_layer(spark, tables, sample):
    (expected,) = tables.rows(
        f"""WITH source_customers AS ({export_rows("customers", CUSTOMER_FIELDS)})
            SELECT (SELECT count(*) FROM source_customers) AS loaded_rows,
                   (SELECT count(*) FROM ({REJECTED_ROWS})) AS rejected_rows,
                   count(*) AS sent_rows, count(*) AS bronze_rows,
                   count(DISTINCT {to_integer("customer_id", "bigint")}) AS silver_rows
            FROM ({PUBLISHED_VALUES})"""
    )
    result = queries.end_to_end_run(spark, tables.path).first()
    assert {name: result[name] for name in expected} == expected
    assert (result.skipped_rules, result.gate_passed) == (2, tables is sample)
    assert [metric is not None for metric in result[-3:]] == [result.gate_passed] * 3

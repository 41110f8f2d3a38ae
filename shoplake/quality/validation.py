"""Evaluate a validation suite, save its report and block downstream steps on failure."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from shoplake.quality.rules import Rule, Suite, ValueRule, meets_threshold
from shoplake.quality.suites import SILVER_SUITE
from shoplake.schemas import StoredSilver
from shoplake.sources.literals import literal_array
from shoplake.sources.tables import replace_record

log = logging.getLogger(__name__)

_DESCRIPTION_TYPE = (
    "struct<rule_name string, column_name string, parameters string, mostly double>"
)


class QualityGateError(Exception):
    """Raised when failed rules block downstream steps. `failures` holds their report rows."""

    def __init__(self, failures: Sequence[Row]):
        super().__init__(f"Failed quality rules: {format_failed_rules(failures)}")
        self.failures = list(failures)


def evaluate_suite(df: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate a suite into one row of `suite_name`, `row_count`, `suite_passed` and `results`.

    All rules share a single scan. Each uniqueness rule adds an aggregation over its column.
    """
    descriptions = literal_array(
        [_describe_rule(rule) for rule in suite.rules], _DESCRIPTION_TYPE
    )
    measurements = array(*(rule.measure(df) for rule in suite.rules))
    return (
        df.agg(count("*").alias("row_count"), measurements.alias("measurements"))
        .withColumn(
            "results", zip_with(descriptions, "measurements", _build_rule_result)
        )
        .select(
            lit(suite.name).alias("suite_name"),
            "row_count",
            expr("NOT array_contains(results.status, 'failed') AS suite_passed"),
            "results",
        )
    )


def explode_results(suite_result_df: DataFrame) -> DataFrame:
    """Explode the output of `evaluate_suite` into one row per rule."""
    return suite_result_df.select(inline("results"), "suite_passed")


def validate(df: DataFrame, report_path: str, suite: Suite = SILVER_SUITE) -> DataFrame:
    """Evaluate the suite, save the JSON report even on failure, and return one row per rule."""
    return explode_results(
        replace_record(evaluate_suite(df, suite), report_path, indented=True)
    )


def log_findings(results: Sequence[Row]) -> list[Row]:
    """Log failed and skipped rules with their parameters, and return the failures."""
    for result in results:
        if result.status != "passed":
            log.warning(
                "Quality rule %s %s: %s",
                result.rule_name,
                result.status,
                result.parameters,
            )
    return [result for result in results if result.status == "failed"]


def format_failed_rules(failures: Sequence[Row]) -> str:
    """Format report rows as sorted, comma-separated `rule_name:column_name` pairs."""
    return ",".join(
        sorted(f"{result.rule_name}:{result.column_name}" for result in failures)
    )


def enforce_quality(silver: StoredSilver, report_path: str) -> DataFrame:
    """Validate silver, save the report and raise `QualityGateError` if any rule fails."""
    report_df = validate(silver, report_path)
    if failures := log_findings(report_df.collect()):
        raise QualityGateError(failures)
    return report_df


def count_rule_violations(
    df: DataFrame, group_columns: Sequence[str], rules: Sequence[ValueRule]
) -> DataFrame:
    """Compute `column_name`, `mostly`, `considered`, `unexpected` by group and rule in one pass."""
    counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.mostly).alias("mostly"),
            rule.considered(df).alias("considered"),
            rule.unexpected(df).alias("unexpected"),
        )
        for rule in rules
    ]
    grouped_df = df.groupBy(*group_columns).agg(array(*counts).alias("counts"))
    return grouped_df.select(*group_columns, inline("counts"))


def _describe_rule(rule: Rule) -> dict:
    return {
        "rule_name": rule.name,
        "column_name": rule.column,
        "parameters": json.dumps(rule.parameters()),
        "mostly": rule.mostly,
    }


def _build_rule_result(rule: Column, measured: Column) -> Column:
    passes = meets_threshold(
        measured["considered"], measured["unexpected"], rule["mostly"]
    )
    status = coalesce(measured["verdict"], when(passes, "passed").otherwise("failed"))
    return (
        rule.withField("considered", measured["considered"])
        .withField("unexpected", measured["unexpected"])
        .withField("status", status)
    )

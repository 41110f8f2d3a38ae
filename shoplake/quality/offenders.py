"""Silver rule violations broken down by row, value, country and customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shoplake.functions.values import name_count, matching_condition_names, nan_to_null
from shoplake.operators.ordered import top_per_group
from shoplake.quality.rules import good_share
from shoplake.quality.suites import SILVER_SUITE
from shoplake.quality.validation import count_rule_violations
from shoplake.schemas import (
    CUSTOMER_ATTRIBUTES,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_TYPES,
    Silver,
)
from shoplake.sources.tables import replace_tables


def quarantine_rows(silver: Silver, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split silver into clean and quarantine tables and return each row's destination.

    Rows that violate a value rule are quarantined, with the failing columns in `broken_columns`.
    """
    failed_columns = matching_condition_names(
        {rule.column: rule.offends(silver) for rule in SILVER_SUITE.value_rules}
    )
    flagged_df = silver.select(*SILVER_COLUMNS, failed_columns.alias("broken_columns"))
    clean_df, quarantined_df = replace_tables(
        {
            clean_path: flagged_df.filter("broken_columns = ''").drop("broken_columns"),
            quarantine_path: flagged_df.filter("broken_columns != ''"),
        }
    )
    return (
        clean_df.selectExpr(
            *SILVER_KEY, "'clean' AS destination", "'' AS broken_columns"
        )
        .union(quarantined_df.selectExpr(*SILVER_KEY, "'quarantine'", "broken_columns"))
        .withColumn("broken_count", name_count("broken_columns"))
    )


def commonest_offenders(silver: Silver, top: int = 20) -> DataFrame:
    """Rank the most frequent invalid values for each value rule, to guide upstream fixes."""
    value_columns = ["text_value", "number_value"]
    violations = [
        when(rule.offends(silver), _column_value_struct(rule.column))
        for rule in SILVER_SUITE.value_rules
    ]
    counts_df = (
        silver.select(inline(array(*violations)))
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", *value_columns)
        .agg(count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("offenders")
    )
    return (
        top_per_group(
            counts_df, ["column_name"], [desc("row_count"), *value_columns], top
        )
        .join(totals_df, "column_name")
        .withColumn("offender_share", col("row_count") / col("offenders"))
        .select("column_name", "rank_no", *value_columns, "row_count", "offender_share")
    )


def failures_by_country(silver: Silver) -> DataFrame:
    """Return value rule failures per country, which table-level pass rates can mask."""
    counts_df = count_rule_violations(silver, ["country"], SILVER_SUITE.value_rules)
    return (
        counts_df.withColumn(
            "good_share", good_share(col("considered"), col("unexpected"))
        )
        .filter("good_share < mostly")
        .select(
            "country", "column_name", "considered", "unexpected", "good_share", "mostly"
        )
    )


def repeated_customers(silver: Silver) -> DataFrame:
    """Return customers with multiple silver rows and their number of distinct attribute states."""
    attributes = [
        nan_to_null(name, SILVER_TYPES[name]).alias(name)
        for name in CUSTOMER_ATTRIBUTES
    ]
    states_df = silver.groupBy("customer_id", *attributes).agg(
        count("*").alias("row_count"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        expr("bool_or(op <=> 'd') AS has_delete"),
    )
    customers_df = states_df.groupBy("customer_id").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("distinct_states"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        bool_or("has_delete").alias("has_delete"),
    )
    return customers_df.filter("row_count > 1")


def _column_value_struct(column: str) -> Column:
    is_string = SILVER_TYPES[column] == "string"
    text_value, number_value = (
        (col(column), lit(None)) if is_string else (lit(None), col(column))
    )
    return struct(
        lit(column).alias("column_name"),
        text_value.cast("string").alias("text_value"),
        number_value.cast("double").alias("number_value"),
    )

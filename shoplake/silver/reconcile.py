"""Silver reconciliation: key conflicts in bronze and differences from the source table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, dense_rank, expr, lit

from shoplake.functions.values import finite, matching_condition_names
from shoplake.operators.skew import split_hot_keys
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_TYPES,
    SILVER_KEY,
    BronzeLines,
    Silver,
    SourceCustomers,
)
from shoplake.silver.build import parse_silver_records, cast_customer_fields
from shoplake.silver.versions import get_current_customers


def key_conflicts(bronze: BronzeLines) -> DataFrame:
    """Find silver keys with conflicting bronze records and list the columns that differ.

    Records are shuffled once, by key. Only records with a hot key are pre-aggregated by payload,
    which distributes them across tasks.
    """
    payload_cols = (*CUSTOMER_ATTRIBUTES, "op")
    conflict_conditions = {
        name: expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in payload_cols
    }

    def summarize_by_key(
        df: DataFrame, record_count: Column, variant_count: Column
    ) -> DataFrame:
        return df.groupBy(*SILVER_KEY).agg(
            record_count.alias("records"),
            variant_count.cast("bigint").alias("variants"),
            matching_condition_names(conflict_conditions).alias("differing_columns"),
        )

    non_hot_df, hot_df = split_hot_keys(
        parse_silver_records(bronze).select(*SILVER_KEY, *payload_cols), SILVER_KEY
    )
    rank_window = Window.partitionBy(*SILVER_KEY).orderBy(*payload_cols)
    key_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_df = non_hot_df.withColumns(
        {
            "variant": dense_rank().over(rank_window),
            "records": count("*").over(key_window),
        }
    ).filter("records > 1")
    hot_counts_df = hot_df.groupBy(*SILVER_KEY, *payload_cols).agg(
        count("*").alias("copies")
    )
    return (
        summarize_by_key(
            duplicates_df, record_count=count("*"), variant_count=F.max("variant")
        )
        .union(
            summarize_by_key(
                hot_counts_df, record_count=F.sum("copies"), variant_count=count("*")
            )
        )
        .filter("variants > 1")
    )


def diff_with_source(source: SourceCustomers, silver: Silver) -> DataFrame:
    """Reconcile source customers with current silver rows, flagging missing and mismatched ones.

    Both sides are unioned and grouped by all customer fields. This matches identical rows without
    a join and pre-aggregates duplicates of a hot key before the shuffle.
    """
    finite_amounts = {
        name: finite(name)
        for name, dtype in CUSTOMER_TYPES.items()
        if dtype == "double"
    }
    current_df = (
        get_current_customers(silver)
        .withColumns(finite_amounts)
        .select(*CUSTOMER_FIELDS)
    )
    typed_source_df = source.select(*cast_customer_fields()).filter(
        "customer_id IS NOT NULL"
    )
    variant_counts_df = (
        typed_source_df.withColumn("is_live", lit(False))
        .unionByName(current_df.withColumn("is_live", lit(True)))
        .groupBy(*CUSTOMER_FIELDS)
        .agg(
            expr("count_if(NOT is_live) AS copies"), bool_or("is_live").alias("is_live")
        )
    )
    customer_counts_df = variant_counts_df.groupBy("customer_id").agg(
        F.sum("copies").alias("source_rows"),
        expr("sum(if(is_live, copies, 0)) AS matching_rows"),
        bool_or("is_live").alias("in_silver"),
    )
    status = expr("""CASE WHEN NOT in_silver THEN 'only_source'
                WHEN source_rows = 0 THEN 'only_silver'
                WHEN matching_rows = source_rows THEN 'equal'
                ELSE 'different' END""")
    return customer_counts_df.withColumn("status", status).drop("in_silver")

"""The ten customer KPIs, computed over all of silver and by segment.

All rows are included: every customer version, deletes and out-of-range values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    try_divide,
)

from shoplake.functions.values import finite
from shoplake.schemas import Silver
from shoplake.sources.tables import replace_record, replace_table

KPI_TYPES = {
    "rows_total": "bigint",
    "customers_distinct": "bigint",
    "churned_customers": "bigint",
    "churn_rate": "double",
    "avg_age": "double",
    "avg_income_usd": "double",
    "avg_total_orders": "double",
    "avg_order_value_mean": "double",
    "min_ts_ms": "bigint",
    "max_ts_ms": "bigint",
}
_MEAN_KPIS = [name for name, sql_type in KPI_TYPES.items() if sql_type == "double"]
PARTIAL_KPI_TYPES = {
    **{
        name: sql_type for name, sql_type in KPI_TYPES.items() if name not in _MEAN_KPIS
    },
    **{f"{name}_sum": "double" for name in _MEAN_KPIS},
    **{f"{name}_count": "bigint" for name in _MEAN_KPIS},
}

# 2 ** 16 registers give the estimated customer count a standard error of 0.4 percent.
_HLL_LG_CONFIG_K = 16
# Indexed by Spark's grouping id for a cube over country and gender.
_GROUPING_LEVELS = ["country_gender", "country", "gender", "total"]


def kpi_aggregates() -> list[Column]:
    """Return aggregate expressions for the nine KPIs that need no distinct count.

    Means skip null and non-finite values. Churn values other than 0 or 1 are excluded from both the
    numerator and the denominator of the churn rate.
    """
    means = [avg(value).alias(name) for name, value in _mean_inputs().items()]
    return [*_count_min_max_aggregates(), *means]


def partial_kpi_aggregates() -> list[Column]:
    """Return the KPI aggregates with each mean as a sum and a count for `add_up_figures` to merge."""
    sums = [
        F.sum(value).cast("double").alias(f"{name}_sum")
        for name, value in _mean_inputs().items()
    ]
    counts = [
        count(value).alias(f"{name}_count") for name, value in _mean_inputs().items()
    ]
    return [*_count_min_max_aggregates(), *sums, *counts]


def add_up_figures(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates with the `PARTIAL_KPI_TYPES` schema into a single row."""
    merge_funcs = dict.fromkeys(PARTIAL_KPI_TYPES, F.sum) | {
        "min_ts_ms": F.min,
        "max_ts_ms": F.max,
    }
    return parts.agg(*(merge(name).alias(name) for name, merge in merge_funcs.items()))


def finalize_kpis(totals: DataFrame) -> DataFrame:
    """Compute the ten KPIs from a row with the `PARTIAL_KPI_TYPES` schema."""
    means = {name: try_divide(f"{name}_sum", f"{name}_count") for name in _MEAN_KPIS}
    return totals.withColumns(means).select(*KPI_TYPES)


def customer_kpis(silver: Silver, estimate_customers: bool = False) -> DataFrame:
    """Compute the ten KPIs as a single row.

    The exact distinct customer count runs as a subquery, so ids are shuffled without a set of
    partial aggregates for each. With `estimate_customers`, a HyperLogLog sketch is used instead and
    no ids are shuffled.
    """
    if estimate_customers:
        approx_count = hll_sketch_estimate(
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)
        )
        kpis = silver.agg(*kpi_aggregates(), approx_count.alias("customers_distinct"))
    else:
        exact_count = silver.agg(count_distinct("customer_id")).scalar()
        kpis = silver.agg(*kpi_aggregates()).withColumn(
            "customers_distinct", exact_count
        )
    return kpis.select(*KPI_TYPES)


def publish_kpis(
    silver: Silver, gold_path: str, estimate_customers: bool = False
) -> DataFrame:
    """Overwrite the gold JSON record with the ten KPIs and return the stored record."""
    return replace_record(customer_kpis(silver, estimate_customers), gold_path)


def segment_kpis(silver: Silver) -> DataFrame:
    """Compute the KPIs by country and gender, with subtotals for each and a grand total.

    `grouping_level` distinguishes a subtotal from a group whose country or gender is null. As in
    `customer_kpis`, the distinct customer count is computed separately from the other KPIs.
    """

    def aggregate_by_segment(*aggregates: Column) -> DataFrame:
        level = get(lit(_GROUPING_LEVELS), grouping_id().cast("int"))
        # Wrap the join keys in a struct to make the join below null-safe.
        segment = struct(level.alias("grouping_level"), "country", "gender").alias(
            "segment"
        )
        return silver.cube("country", "gender").agg(segment, *aggregates)

    customer_counts = aggregate_by_segment(
        count_distinct("customer_id").alias("customers_distinct")
    )
    return (
        aggregate_by_segment(*kpi_aggregates())
        .join(customer_counts, "segment")
        .select("segment.*", *KPI_TYPES)
    )


def publish_segment_kpis(silver: Silver, table_path: str) -> DataFrame:
    """Overwrite the gold table of KPIs by country and gender, including subtotals."""
    return replace_table(segment_kpis(silver), table_path)


def _count_min_max_aggregates() -> list[Column]:
    return [
        count("*").alias("rows_total"),
        expr("sum(int(churn <=> 1)) AS churned_customers"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    ]


def _mean_inputs() -> dict[str, Column]:
    return {
        "churn_rate": expr("if(churn IN (0, 1), churn, NULL)"),
        "avg_age": col("age"),
        "avg_income_usd": finite("annual_income_usd"),
        "avg_total_orders": col("total_orders"),
        "avg_order_value_mean": finite("avg_order_value"),
    }

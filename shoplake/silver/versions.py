"""Jobs that derive current state and churn transitions from silver's customer version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shoplake.functions.clock import DAY_MS, HOUR_MS, period_start
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.ordered import with_previous
from shoplake.schemas import Silver
from shoplake.sources.tables import replace_table

NOT_DELETED = "op IS DISTINCT FROM 'd'"


def get_current_customers(
    silver: Silver, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return each customer's latest row, unless it is a delete. Null timestamps sort as oldest.

    If `columns` is given, only those columns, the key and `op` are selected. `aggregates` are
    computed over all of the customer's rows.
    """
    if columns:
        silver = silver.select("customer_id", *columns, "op", "ts_ms")
    return latest_per_key(silver, ["customer_id"], ["ts_ms"], **aggregates).filter(
        NOT_DELETED
    )


def store_live_customers(silver: Silver, table_path: str) -> DataFrame:
    """Replace the table of current customers, each with its version count and first event time."""
    current_df = get_current_customers(
        silver, version_count=count("*"), first_ts_ms=F.min("ts_ms")
    )
    return replace_table(current_df, table_path)


def churn_transitions(silver: Silver) -> DataFrame:
    """Count daily transitions between customer versions: churned, reactivated or unchanged.

    Deletes and versions without a valid timestamp or churn label are excluded. `churn_hazard` is
    the fraction of transitions from the active state that end in churn.
    """
    valid_df = silver.filter(f"ts_ms >= 0 AND churn IN (0, 1) AND {NOT_DELETED}")
    hour_start = period_start("ts_ms", HOUR_MS)
    return (
        with_previous(valid_df, ["customer_id"], "ts_ms", ["churn"], block=hour_start)
        .filter("previous IS NOT NULL")
        .groupBy(period_start("ts_ms", DAY_MS).alias("day_start_ms"))
        .agg(
            expr("count_if(previous.churn = 0 AND churn = 1) AS churned"),
            expr("count_if(previous.churn = 1 AND churn = 0) AS came_back"),
            expr("count_if(previous.churn = 0 AND churn = 0) AS stayed_active"),
            expr("count_if(previous.churn = 1 AND churn = 1) AS stayed_churned"),
        )
        .withColumn(
            "churn_hazard", expr("try_divide(churned, churned + stayed_active)")
        )
    )

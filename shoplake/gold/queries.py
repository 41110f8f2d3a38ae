"""Gold jobs that read a directory of input tables and write any output to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.gold import breakdowns, kpis, training_set
from shoplake.silver.build import silver_rows
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten customer KPIs as the gold JSON record and return that record."""
    return kpis.publish_kpis(
        Inputs(spark, data_dir).silver(), new_scratch_path(spark, "gold")
    )


def approx_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten KPIs in a single scan, using an approximate distinct customer count."""
    return kpis.customer_kpis(Inputs(spark, data_dir).silver(), estimate_customers=True)


def kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs by country and gender, with subtotals and a grand total."""
    silver = Inputs(spark, data_dir).silver()
    return kpis.publish_segment_kpis(silver, new_scratch_path(spark, "segments"))


def kpis_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the end-of-day metrics for live customers."""
    silver = Inputs(spark, data_dir).silver()
    return breakdowns.publish_daily_snapshots(silver, new_scratch_path(spark, "daily"))


def churn_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and order metrics for live customers by income decile."""
    return breakdowns.income_deciles(Inputs(spark, data_dir).silver())


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every churn label in bronze with features from its prior orders."""
    inputs = Inputs(spark, data_dir)
    silver = silver_rows(inputs.bronze(), last_line_wins=True, use_message_time=True)
    topics = inputs.messages("order_cdc"), inputs.messages("product_cdc")
    return training_set.publish_training_set(
        silver, *topics, new_scratch_path(spark, "training-set")
    )

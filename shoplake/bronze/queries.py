"""Bronze job entry points. Inputs are read from `data_dir`; writes go to a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.bronze import audit, files
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path


def bronze_backfill_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze from the customers topic and return line counts per hourly partition."""
    messages = Inputs(spark, data_dir).messages("customer_topic")
    return files.backfill_by_hour(messages, new_scratch_path(spark, "bronze"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into a few files per day and return daily compaction stats."""
    bronze = Inputs(spark, data_dir).read("bronze_lines")
    return files.compact(bronze, new_scratch_path(spark, "compacted"))


def bronze_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept, superseded and unusable lines in each bronze folder."""
    return audit.line_accounting(Inputs(spark, data_dir).bronze())


def bronze_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the early, on-time and late lines for each landing hour."""
    return audit.late_arrivals(Inputs(spark, data_dir).bronze())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers in bronze, per day and per trailing week."""
    return audit.active_customers(
        Inputs(spark, data_dir).bronze(), new_scratch_path(spark, "summaries")
    )

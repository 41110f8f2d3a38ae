"""Data quality jobs that read a directory of input tables and write to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.quality import offenders, profile, validation
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver against its thirteen rules, log failures and return the saved report."""
    silver = Inputs(spark, data_dir).stored_silver()
    report_df = validation.validate(silver, new_scratch_path(spark, "report"))
    validation.log_findings(report_df.collect())
    return report_df.drop("parameters")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, distinct count and min/max of each silver column."""
    return profile.profile_columns(Inputs(spark, data_dir).silver())


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that violate the uniqueness rule."""
    return offenders.repeated_customers(Inputs(spark, data_dir).silver())


def quarantine_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into clean and quarantine tables and return each row's destination."""
    clean_path = new_scratch_path(spark, "clean")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return offenders.quarantine_rows(
        Inputs(spark, data_dir).silver(), clean_path, quarantine_path
    )


def unexpected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent invalid values for each value rule."""
    return offenders.commonest_offenders(Inputs(spark, data_dir).silver())


def quality_failures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value rules that fail for each country."""
    return offenders.failures_by_country(Inputs(spark, data_dir).silver())

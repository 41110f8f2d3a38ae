"""Silver jobs that read a directory of input tables and write to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.silver import build, reconcile, standing, versions
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.versioned import VersionedTable


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast source customers to silver types and list the columns nulled by the cast."""
    return build.conversion_losses(Inputs(spark, data_dir).source_customers())


def silver_rebuild_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver deterministically, keeping the last record written for each key.

    A missing event time falls back to the message timestamp.
    """
    return build.rebuild_silver(
        Inputs(spark, data_dir).bronze(),
        new_scratch_path(spark, "silver"),
        last_line_wins=True,
        use_message_time=True,
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into a versioned copy of silver and return the action taken for each key."""
    inputs = Inputs(spark, data_dir)
    return standing.upsert_bronze(_get_cached_silver(inputs), inputs.bronze())


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the customers deleted at the source from a versioned copy of silver."""
    inputs = Inputs(spark, data_dir)
    return standing.erase_deleted(
        _get_cached_silver(inputs), inputs.messages("customer_cdc")
    )


def live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest record for each non-deleted customer."""
    silver = Inputs(spark, data_dir).silver()
    return versions.store_live_customers(silver, new_scratch_path(spark, "live"))


def churn_transitions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the four state transitions between active and churned."""
    return versions.churn_transitions(Inputs(spark, data_dir).silver())


def silver_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver keys whose deduplicated row depends on which bronze record is kept."""
    return reconcile.key_conflicts(Inputs(spark, data_dir).bronze())


def source_silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source table with silver and report whether each customer matches."""
    inputs = Inputs(spark, data_dir)
    return reconcile.diff_with_source(inputs.source_customers(), inputs.silver())


def _get_cached_silver(inputs: Inputs) -> VersionedTable:
    table = VersionedTable(inputs.spark, new_scratch_path(inputs.spark, "silver"))
    standing.store_standing_silver(inputs.silver(), table)
    return table

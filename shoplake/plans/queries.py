"""Pipeline entry points. Each reads the tables in `data_dir` and writes to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.ml.promotion import retrain_and_promote
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.training import register_final_model
from shoplake.plans import runs
from shoplake.plans.lake import Lake
from shoplake.silver import standing
from shoplake.sources.inputs import Inputs
from shoplake.sources.scratch import new_scratch_path
from shoplake.streaming.queries import stream_latest_customers


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze-to-gold pipeline, register a model, and return the KPIs and model metrics."""
    return runs.run_hourly(Inputs(spark, data_dir).bronze(), _new_lake(spark))


def gated_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from bronze with the quality gate, and return the status of each step."""
    return runs.run_gated(Inputs(spark, data_dir).bronze(), _new_lake(spark))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the customers export through every layer, and return each layer's row count."""
    return runs.run_end_to_end(Inputs(spark, data_dir).exports(), _new_lake(spark))


def promote_churn_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "RetentionModel",
    experiment: str = "retention_review",
) -> DataFrame:
    """Train on silver before and after the bronze upsert; serve the better model on the topic."""
    inputs = Inputs(spark, data_dir)
    lake = _new_lake(spark)
    registry = ModelRegistry(spark, lake.registry_path, model_name, experiment)
    register_final_model(
        standing.store_standing_silver(inputs.silver(), lake.silver), registry
    )
    updated_silver_df = standing.upsert_bronze(lake.silver, inputs.bronze())
    return retrain_and_promote(
        updated_silver_df, stream_latest_customers(spark, data_dir), registry
    )


def _new_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, new_scratch_path(spark, "lake"))

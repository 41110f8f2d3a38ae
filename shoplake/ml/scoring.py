"""Churn model inference: request scoring, prediction explanations and spend at risk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, posexplode

from shoplake.functions.values import finite
from shoplake.ml.features import distinct_request_records, select_labelled_rows
from shoplake.ml.model import ChurnModel
from shoplake.ml.registry import ModelRegistry
from shoplake.quality.suites import REQUEST_SUITE
from shoplake.quality.validation import validate
from shoplake.schemas import FEATURES, LABEL, RECORD_SCHEMA, Requests, Silver
from shoplake.silver.versions import get_current_customers
from shoplake.sources.tables import replace_table


def answer_requests(
    requests: Requests,
    registry: ModelRegistry,
    table_path: str,
    version: int | None = None,
) -> DataFrame:
    """Score all request records, with the serving model by default, and write the predictions."""
    scored_df = registry.load(version).score(distinct_request_records(requests))
    return replace_table(scored_df.drop("sent_ms", *FEATURES), table_path)


def answer_payload(
    payload: str, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Score the records in a single JSON payload of the form {"dataframe_records": [...]}."""
    schema = f"dataframe_records array<struct<{RECORD_SCHEMA}>>"
    request = from_json(lit(payload), schema, {"mode": "FAILFAST"})
    records = registry.spark.range(1).select(posexplode(request["dataframe_records"]))
    return (
        registry.load(version)
        .score(records.select("pos", "col.*"))
        .orderBy("pos")
        .drop("pos")
    )


def explain_requests(
    requests: Requests, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Return each feature's contribution to churn risk for every scoring record.

    Contributions are in log odds relative to a baseline customer and sum to the total difference.
    """
    scored_df = registry.load(version).score(
        distinct_request_records(requests), explain=True
    )
    return scored_df.drop("sent_ms", "prediction", *FEATURES)


def check_requests(requests: Requests, report_path: str) -> DataFrame:
    """Validate scoring records against the silver value rules, then write and return the report."""
    return validate(distinct_request_records(requests), report_path, REQUEST_SUITE)


def publish_spend_at_risk(silver: Silver, table_path: str) -> DataFrame:
    """Score current, non-churned customers and write their past spend weighted by churn risk."""
    model = ChurnModel.fit(select_labelled_rows(silver))
    active_df = get_current_customers(silver).filter(f"{LABEL} IS DISTINCT FROM 1")
    past_spend = col("total_orders") * finite("avg_order_value")
    scored_df = model.score(active_df).select(
        "customer_id",
        past_spend.alias("past_spend"),
        "churn_probability",
        (past_spend * col("churn_probability")).alias("spend_at_risk"),
    )
    return replace_table(scored_df, table_path)

"""Pipeline entry points. A scheduler triggers them, usually at the top of every hour."""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame

from shoplake.gold.kpis import KPI_TYPES
from shoplake.ingest.exports import load_tables
from shoplake.ingest.publish import publish
from shoplake.ml.training import RESULT_SCHEMA
from shoplake.plans.lake import Lake
from shoplake.plans.steps import RETRY_DELAY_SECONDS, StepTracker
from shoplake.schemas import CUSTOMER_FIELDS, BronzeLines, CsvLines, ddl, string_ddl
from shoplake.sources.lines import read_lines
from shoplake.sources.literals import literal_df
from shoplake.sources.storage import join_path
from shoplake.sources.tables import read_table
from shoplake.sources.topics import FolderTopic
from shoplake.sources.versioned import is_committed
from shoplake.streaming.landing import land_topic
from shoplake.streaming.runner import AVAILABLE_NOW, await_all

_VALIDATION_STEP = "validate_silver"
_STEP_SCHEMA = "step_no int, step_name string, status string, row_count bigint, failed_rules string"
_LAYER_SCHEMA = (
    "loaded_rows bigint, rejected_rows bigint, sent_rows bigint, bronze_rows bigint, "
    "silver_rows bigint, skipped_rules int, gate_passed boolean, churn_rate double, "
    "avg_income_usd double, roc_auc double"
)


def run_hourly(
    bronze: BronzeLines,
    lake: Lake,
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Rebuild silver, publish gold and register a model, without a quality gate.

    A failed step is retried once; a second failure aborts the run. Rerunning with the same
    `run_id` (default: the current UTC hour) resumes from that step. Returns the gold KPIs and
    model metrics as a single row.
    """
    tracker = _get_current_attempt_steps(lake, "hourly", run_id, retry_delay_seconds)
    silver_result = tracker.run("bronze_to_silver", lambda: lake.build_silver(bronze))
    result = _build_gold_and_train_model(lake, tracker, silver_result["silver_version"])
    return literal_df(lake.spark, [result], f"{ddl(KPI_TYPES)}, {RESULT_SCHEMA}")


def run_gated(
    bronze: BronzeLines,
    lake: Lake,
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the hourly pipeline with a quality gate after silver and return each step's status.

    A gate failure is reported rather than raised: existing gold tables and models are unchanged,
    and the next call with the same `run_id` restarts from bronze.
    """
    result = _run_through_validation(
        bronze,
        lake,
        _get_current_attempt_steps(lake, "gated", run_id, retry_delay_seconds),
    )
    passed = result["gate_passed"]
    downstream_status = "done" if passed else "skipped"
    steps = [
        ("bronze_to_silver", "done", result["silver_rows"]),
        ("validate_silver", "done" if passed else "failed", result["rules"]),
        ("silver_to_gold", downstream_status, 1 if passed else None),
        ("train_churn_model", downstream_status, result.get("train_rows")),
    ]
    report_rows = (
        {
            "step_no": step_no,
            "step_name": name,
            "status": status,
            "row_count": row_count,
            "failed_rules": result["failed_rules"] if status == "failed" else None,
        }
        for step_no, (name, status, row_count) in enumerate(steps, start=1)
    )
    return literal_df(lake.spark, report_rows, _STEP_SCHEMA)


def run_end_to_end(
    exports: CsvLines,
    lake: Lake,
    run_id: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Ingest the customers export into bronze via a table and topic, then run the gated pipeline.

    Layers upstream of silver are stored in the run directory. Returns a single row with each
    layer's row count, the quality gate result and, if it passed, gold KPIs and model metrics.
    """
    spark = lake.spark
    tracker = _get_current_attempt_steps(
        lake, "end-to-end", run_id, retry_delay_seconds
    )
    tables_path = join_path(tracker.folder, "tables")
    bronze_path = join_path(tracker.folder, "bronze")
    topic = FolderTopic(join_path(tracker.folder, "topic"))

    def load_customers() -> dict:
        tables = load_tables(exports, tables_path, ["customers"])
        return {"loaded_rows": tables["customers"].count()}

    def publish_customers() -> dict:
        rejects_path = join_path(tracker.folder, "rejects")
        schema = string_ddl(CUSTOMER_FIELDS)
        # Avoid duplicate messages if a previous attempt failed after publishing.
        if not is_committed(spark, topic.path):
            source_df = read_table(spark, join_path(tables_path, "customers"), schema)
            publish(source_df, topic, rejects_path)
        rejected_df = read_table(spark, rejects_path, schema)
        return {
            "rejected_rows": rejected_df.count(),
            "sent_rows": topic.read(spark).count(),
        }

    def ingest_to_bronze() -> dict:
        messages = topic.stream(spark)
        unreadable_path = join_path(tracker.folder, "unreadable")
        await_all(
            land_topic(messages, bronze_path, unreadable_path, trigger=AVAILABLE_NOW)
        )
        return {"bronze_rows": read_lines(spark, bronze_path).count()}

    result = tracker.run("load_csv_tables", load_customers)
    result |= tracker.run("publish_customers", publish_customers)
    result |= tracker.run("topic_to_bronze", ingest_to_bronze)
    result |= _run_through_validation(read_lines(spark, bronze_path), lake, tracker)
    return literal_df(spark, [result], _LAYER_SCHEMA)


def _get_current_attempt_steps(
    lake: Lake, pipeline: str, run_id: str | None, retry_delay_seconds: float
) -> StepTracker:
    """Return the tracker for the run's first attempt that has not failed the quality gate."""
    run_id = run_id or f"{datetime.now(UTC):%Y-%m-%dT%H}"
    attempt_paths = (
        join_path(lake.runs_path, pipeline, run_id, str(attempt))
        for attempt in count(1)
    )
    trackers = (
        StepTracker(lake.spark, path, retry_delay_seconds) for path in attempt_paths
    )
    return next(
        tracker
        for tracker in trackers
        if not (tracker.outcome(_VALIDATION_STEP) or {}).get("failed_rules")
    )


def _run_through_validation(
    bronze: DataFrame, lake: Lake, tracker: StepTracker
) -> dict:
    result = tracker.run("bronze_to_silver", lambda: lake.build_silver(bronze))
    silver_version = result["silver_version"]
    result |= tracker.run(
        _VALIDATION_STEP, lambda: lake.validate_silver(silver_version)
    )
    result["gate_passed"] = result["failed_rules"] is None
    if result["gate_passed"]:
        result |= _build_gold_and_train_model(lake, tracker, silver_version)
    return result


def _build_gold_and_train_model(
    lake: Lake, tracker: StepTracker, silver_version: int
) -> dict:
    kpis = tracker.run("silver_to_gold", lambda: lake.publish_gold(silver_version))
    return kpis | tracker.run(
        "train_churn_model", lambda: lake.train_model(silver_version)
    )

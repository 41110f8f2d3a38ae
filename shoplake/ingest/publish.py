"""Publish the all-string customers table as strictly typed JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnull, lit, struct, to_json

from shoplake.functions.casts import strict_cast
from shoplake.functions.values import (
    evaluate_once,
    name_count,
    matching_condition_names,
)
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMER_TYPES,
    Messages,
    SourceCustomers,
    ddl,
)
from shoplake.sources.tables import replace_table
from shoplake.sources.topics import Topic

CUSTOMERS_TOPIC = "customers"

# Messages keep the id as the original source string; the other fields use their silver types.
MESSAGE_TYPES = {**CUSTOMER_TYPES, "customer_id": "string"}
_NUMERIC_FIELDS = [
    name for name, sql_type in MESSAGE_TYPES.items() if sql_type != "string"
]


def customer_messages(source: SourceCustomers) -> DataFrame:
    """Build a (topic, msg_value) message for each row whose five numeric fields can all be cast."""
    payload = to_json("typed", {"ignoreNullFields": "false"})
    accepted = _validate_rows(source).filter("failed_columns = ''")
    return accepted.select(
        lit(CUSTOMERS_TOPIC).alias("topic"), payload.alias("msg_value")
    )


def rejected_rows(source: SourceCustomers) -> DataFrame:
    """Return the source rows that fail validation, unchanged, with the names of the failed columns."""
    rejected = _validate_rows(source).filter("failed_columns != ''").drop("typed")
    return rejected.withColumn("failure_count", name_count("failed_columns"))


def publish(source: SourceCustomers, topic: Topic, rejects_path: str) -> DataFrame:
    """Send the valid customer rows to the topic, and write and return the rejected rows.

    An invalid row does not fail the job. Sending cannot be rolled back, so it runs last, and the job
    finishes once every message is written.
    """
    rejected = replace_table(rejected_rows(source), rejects_path)
    topic.send(customer_messages(source))
    return rejected


def decode_published(messages: Messages) -> DataFrame:
    """Return each published message as a JSON string alongside its eight parsed fields."""
    json_messages = messages.select(
        "topic", col("msg_value").cast("string").alias("message")
    )
    decoded = evaluate_once(
        json_messages, "fields", from_json("message", ddl(MESSAGE_TYPES))
    )
    return decoded.select("topic", "message", "fields.*")


def _validate_rows(source: DataFrame) -> DataFrame:
    typed_fields = struct(
        *(
            strict_cast(name, sql_type).alias(name)
            for name, sql_type in MESSAGE_TYPES.items()
        )
    )
    failed_columns = matching_condition_names(
        {name: isnull(f"typed.{name}") for name in _NUMERIC_FIELDS}
    )
    df = evaluate_once(source.select(*CUSTOMER_FIELDS), "typed", typed_fields)
    return df.withColumn("failed_columns", failed_columns)

"""Parse bronze lines with an explicit schema.

Bronze has two record formats: `{topic, ts_ms, op, data}` from CDC, and `{topic, kafka_ts, data}`
from ingesting a plain topic. One schema covers both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    json_object_keys,
    regexp_extract,
    when,
)

from shoplake.functions.json_text import parse_objects
from shoplake.functions.values import evaluate_once, is_blank
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    NON_DOUBLE_FIELDS,
    BronzeLines,
    string_struct,
)

_RAW_TYPE = f"struct<topic string, ts_ms bigint, op string, data {string_struct(CUSTOMER_FIELDS)}>"
# Ingestion writes the raw message payload as the last field of the line.
_LANDED_MESSAGE_PATTERN = r'(?s)"kafka_ts":-?\d+,"data":(.*)\}\z'


def with_parsed_record(
    lines: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Add a parsed `record` column, null unless the line is a single, complete JSON object.

    `record.data` holds the given customer fields as strings; fewer fields make parsing cheaper.
    """
    record_type = f"struct<ts_ms bigint, kafka_ts bigint, op string, data {string_struct(fields)}>"
    verbatim_paths = [
        "op",
        *(f"data.{name}" for name in fields if name in NON_DOUBLE_FIELDS),
    ]
    return parse_objects(lines, "line_text", record_type, "record", verbatim_paths)


def event_time() -> Column:
    """Return `ts_ms`, falling back to `kafka_ts`. Negative values are placeholders and ignored."""
    timestamps = (col("record.ts_ms"), col("record.kafka_ts"))
    return coalesce(*(when(ts >= 0, ts) for ts in timestamps))


def raw_view(bronze: BronzeLines) -> DataFrame:
    """Flatten every non-blank bronze line into columns without casting.

    Values are preserved verbatim. A malformed line yields a row of nulls.
    """
    field_paths = [f"data.{name}" for name in CUSTOMER_FIELDS]
    lines = bronze.filter(~is_blank("line_text"))
    records = parse_objects(
        lines, "line_text", _RAW_TYPE, "record", ["topic", "op", *field_paths]
    )
    return records.select("record.topic", "record.ts_ms", "record.op", "record.data.*")


def landed_messages(bronze: BronzeLines) -> DataFrame:
    """Return each line ingested from a topic, with its folder and raw message payload."""
    fields = ("customer_id", "country")
    record_type = f"struct<topic string, kafka_ts bigint, data {string_struct(fields)}>"
    verbatim_paths = [f"data.{name}" for name in fields]
    records = parse_objects(bronze, "line_text", record_type, "record", verbatim_paths)
    return evaluate_once(
        records, "data", regexp_extract("line_text", _LANDED_MESSAGE_PATTERN, 1)
    ).select(
        "record.topic",
        "record.kafka_ts",
        "record.data.*",
        array_size(array_distinct(json_object_keys("data"))).alias("field_count"),
        "data",
        parent_folder("file_path").alias("folder"),
    )


def parent_folder(file_path: str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(file_path, r"(?s)\A(.*)/", 1)

"""Build the typed silver table from raw bronze lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct

from shoplake.bronze.records import with_parsed_record
from shoplake.functions.casts import lenient_cast
from shoplake.functions.values import evaluate_once, matching_condition_names
from shoplake.operators.dedupe import deduplicate_by_key, latest_per_key
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMER_TYPES,
    LINE_POSITION,
    SILVER_COLUMNS,
    SILVER_KEY,
    BronzeLines,
    SourceCustomers,
)
from shoplake.sources.tables import replace_table


def cast_customer_fields(
    prefix: str = "", fields: Sequence[str] = CUSTOMER_FIELDS
) -> list[Column]:
    """Cast the string columns `<prefix><field>` to their silver types."""
    return [
        lenient_cast(prefix + name, CUSTOMER_TYPES[name]).alias(name) for name in fields
    ]


def parse_silver_records(
    lines_df: DataFrame, use_message_time: bool = False
) -> DataFrame:
    """Parse lines with a valid customer ID into silver columns, followed by the line position.

    Deletes and out-of-range values are retained for the quality gate to validate. With
    `use_message_time`, a missing `ts_ms` falls back to `kafka_ts`. Also supports streaming input.
    """
    timestamp_columns = (
        ["record.ts_ms", "record.kafka_ts"] if use_message_time else ["record.ts_ms"]
    )
    position_columns = [name for name in LINE_POSITION if name in lines_df.columns]
    typed_df = with_parsed_record(lines_df).select(
        *cast_customer_fields("record.data."),
        "record.op",
        coalesce(*timestamp_columns).alias("ts_ms"),
        *position_columns,
    )
    return typed_df.filter("customer_id IS NOT NULL")


def silver_rows(
    bronze: BronzeLines, last_line_wins: bool = False, use_message_time: bool = False
) -> DataFrame:
    """Parse bronze and deduplicate by customer and event time, treating null times as equal.

    By default, an arbitrary record is kept per key. With `last_line_wins`, the last record
    written is kept, which makes the result deterministic.
    """
    records_df = parse_silver_records(bronze, use_message_time)
    if last_line_wins:
        return latest_per_key(records_df, SILVER_KEY, LINE_POSITION).select(
            *SILVER_COLUMNS
        )
    return deduplicate_by_key(records_df.select(*SILVER_COLUMNS), SILVER_KEY)


def rebuild_silver(
    bronze: BronzeLines,
    silver_path: str,
    last_line_wins: bool = False,
    use_message_time: bool = False,
) -> DataFrame:
    """Fully refresh the silver table from bronze, dropping lines that cannot be parsed."""
    return replace_table(
        silver_rows(bronze, last_line_wins, use_message_time), silver_path
    )


def conversion_losses(source: SourceCustomers) -> DataFrame:
    """Cast source customers to silver types and list the columns nulled by the cast in each row."""
    cast_failures = {
        name: isnotnull(name) & isnull(f"typed.{name}") for name in CUSTOMER_FIELDS
    }
    typed_df = evaluate_once(source, "typed", struct(*cast_customer_fields()))
    return typed_df.select(
        "typed.*", matching_condition_names(cast_failures).alias("lost_columns")
    )

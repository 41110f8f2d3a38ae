"""Schemas for every layer, and DataFrame type aliases that document which layer a job expects."""

from collections.abc import Iterable, Mapping
from typing import Annotated

from pyspark.sql import DataFrame


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def string_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL schema string with every column typed as string."""
    return ddl(dict.fromkeys(column_names, "string"))


def string_struct(field_names: Iterable[str]) -> str:
    """Build a DDL struct type with every field typed as string."""
    return f"struct<{string_ddl(field_names)}>"


# The eight customer fields in table order, with their silver types.
CUSTOMER_TYPES = {
    "customer_id": "bigint",
    "age": "int",
    "country": "string",
    "gender": "string",
    "annual_income_usd": "double",
    "total_orders": "int",
    "avg_order_value": "double",
    "churn": "int",
}
CUSTOMER_FIELDS = tuple(CUSTOMER_TYPES)
CUSTOMER_ATTRIBUTES = CUSTOMER_FIELDS[1:]
# Fields whose silver value depends on JSON number notation: 1e2 does not parse as an integer.
NON_DOUBLE_FIELDS = tuple(
    name for name, sql_type in CUSTOMER_TYPES.items() if sql_type != "double"
)

# Columns of the three source tables that have a CDC topic.
CONTACT_FIELDS = ("id", "name", "email")
ORDER_FIELDS = ("id", "customer_id", "product_id", "quantity")
PRODUCT_FIELDS = ("id", "name", "price")
CDC_FIELDS = {
    "customer_cdc": CONTACT_FIELDS,
    "order_cdc": ORDER_FIELDS,
    "product_cdc": PRODUCT_FIELDS,
}

SILVER_TYPES = {**CUSTOMER_TYPES, "op": "string", "ts_ms": "bigint"}
SILVER_COLUMNS = tuple(SILVER_TYPES)
SILVER_KEY = ("customer_id", "ts_ms")
SILVER_SCHEMA = ddl(SILVER_TYPES)

# The churn model's features in table order, and its label.
FEATURES = (
    "age",
    "country",
    "gender",
    "annual_income_usd",
    "total_orders",
    "avg_order_value",
)
LABEL = "churn"

LINE_POSITION = ("file_path", "line_no")
LINE_SCHEMA = "file_path string, line_no bigint, line_text string"
CSV_LINE_SCHEMA = f"dataset string, {LINE_SCHEMA}"

MESSAGE_POSITION = ("partition_no", "msg_offset")
MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_no int, topic string, msg_ts timestamp, "
    "msg_key string, msg_value binary"
)

RECORD_SCHEMA = ddl({name: CUSTOMER_TYPES[name] for name in FEATURES})
REQUEST_SCHEMA = f"request_id bigint, sent_at timestamp, dataframe_records array<struct<{RECORD_SCHEMA}>>"

CsvLines = Annotated[DataFrame, "lines of CSV exports, one file or folder per dataset"]
CsvFiles = Annotated[
    DataFrame, "lines of CSV files with every header, named in source_table"
]
SourceCustomers = Annotated[DataFrame, "the all-text customers table"]
Messages = Annotated[DataFrame, "the messages of a topic"]
MultiTopicMessages = Annotated[
    DataFrame, "the messages of several topics, named in source_table"
]
MessageStream = Annotated[DataFrame, "a topic, read as a stream"]
MultiTopicStream = Annotated[
    DataFrame, "several topics as one stream, named in source_table"
]
BronzeLines = Annotated[DataFrame, "lines of bronze JSON files"]
BronzeStream = Annotated[DataFrame, "lines of bronze JSON files, read as a stream"]
Silver = Annotated[DataFrame, "the silver table"]
StoredSilver = Annotated[
    DataFrame, "the silver table with the columns that its files have"
]
SilverStream = Annotated[DataFrame, "the silver table, read as a stream"]
LatestCustomers = Annotated[DataFrame, "the latest state of each customer"]
Requests = Annotated[DataFrame, "scoring requests"]
RequestStream = Annotated[DataFrame, "scoring requests, read as a stream"]

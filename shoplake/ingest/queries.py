"""Ingest jobs that read a directory of input tables and write output to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.ingest import by_header, exports, publish, topic_audit
from shoplake.schemas import CUSTOMER_FIELDS
from shoplake.sources.database import Database
from shoplake.sources.inputs import CDC_TABLES, Inputs
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.topics import FolderTopic, union_sources


def load_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three CSV exports into string-typed tables and return their union."""
    lines = Inputs(spark, data_dir).exports()
    return exports.load_exports(lines, new_scratch_path(spark, "tables"))


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports and uploads using header-derived schemas and return every field value."""
    files = Inputs(spark, data_dir).csv_files()
    return by_header.load_by_header(files, new_scratch_path(spark, "tables"))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines rejected during loading, with their location and error type."""
    return exports.malformed_lines(Inputs(spark, data_dir).exports())


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each exported column, with value counts by type."""
    return exports.infer_column_types(Inputs(spark, data_dir).exports())


def database_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customers table in a database and read its eight columns back.

    Connects to `spark.shoplake.jdbc.url`. If unset, a local session uses an embedded database.
    """
    database = Database.from_session(spark) or Database.embedded(spark)
    database.replace_table(
        Inputs(spark, data_dir).read("source_customers"), "customers"
    )
    return database.extract(spark, "customers", CUSTOMER_FIELDS)


def publish_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source customers to a folder-backed topic and return the published messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    customers = Inputs(spark, data_dir).source_customers()
    publish.publish(customers, topic, new_scratch_path(spark, "rejects"))
    return publish.decode_published(topic.read(spark))


def publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source customers that cannot be published, with their invalid fields."""
    return publish.rejected_rows(Inputs(spark, data_dir).source_customers())


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types seen on the customers topic."""
    return topic_audit.field_census(Inputs(spark, data_dir).messages("customer_topic"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, skew and out-of-order messages for each partition of the four topics."""
    inputs = Inputs(spark, data_dir)
    topics = {table: inputs.read(table) for table in ("customer_topic", *CDC_TABLES)}
    return topic_audit.partition_health(union_sources(topics))


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for roughly 1% or more of a CDC topic's messages."""
    inputs = Inputs(spark, data_dir)
    topics = {table: inputs.read(table) for table in CDC_TABLES}
    return topic_audit.heavy_keys(union_sources(topics))

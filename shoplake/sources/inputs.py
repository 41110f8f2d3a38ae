"""Readers for the input tables, each a `<table>.parquet` file or directory in one data directory.

csv_lines           raw lines of the customers, products and orders CSV exports
csv_uploads         raw lines of manually edited CSV files with inconsistent headers
source_customers    the source database's customers table, with all columns as strings
customer_topic      messages from the `customers` topic
bronze_lines        raw lines of the bronze JSON files
customer_profiles   a silver table
scoring_requests    requests to the churn model, each with a list of records
customer_cdc, order_cdc, product_cdc    messages from the three CDC topics
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.sources import storage
from shoplake.sources.tables import stream_table
from shoplake.sources.topics import union_sources

CDC_TABLES = tuple(schemas.CDC_FIELDS)
TABLE_SCHEMAS = {
    "csv_lines": schemas.CSV_LINE_SCHEMA,
    "csv_uploads": schemas.CSV_LINE_SCHEMA,
    "source_customers": schemas.string_ddl(schemas.CUSTOMER_FIELDS),
    "customer_topic": schemas.MESSAGE_SCHEMA,
    "bronze_lines": schemas.LINE_SCHEMA,
    "customer_profiles": schemas.SILVER_SCHEMA,
    "scoring_requests": schemas.REQUEST_SCHEMA,
    **dict.fromkeys(CDC_TABLES, schemas.MESSAGE_SCHEMA),
}

_MIN_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = 128 << 10


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return storage.join_path(self.data_dir, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the table from the beginning with its declared schema."""
        return stream_table(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def silver(self) -> DataFrame:
        """Read the silver table with its declared schema."""
        return self.read("customer_profiles")

    def stored_silver(self) -> DataFrame:
        """Read the silver table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path("customer_profiles"))

    def exports(self) -> DataFrame:
        """Read the CSV export lines, partitioned for parallel parsing."""
        return self._for_parsing("csv_lines", schemas.LINE_POSITION)

    def csv_files(self) -> DataFrame:
        """Union the CSV export and upload lines, tagged with their `source_table`."""
        return union_sources(
            {table: self.read(table) for table in ("csv_lines", "csv_uploads")}
        )

    def source_customers(self) -> DataFrame:
        """Read the string-typed customers table, partitioned for parallel casting."""
        return self._for_parsing("source_customers")

    def bronze(self, streaming: bool = False) -> DataFrame:
        """Read the bronze lines, partitioned for parallel parsing."""
        return self._for_parsing("bronze_lines", schemas.LINE_POSITION, streaming)

    def messages(self, table: str, streaming: bool = False) -> DataFrame:
        """Read a topic's messages, partitioned for parallel parsing."""
        return self._for_parsing(table, schemas.MESSAGE_POSITION, streaming)

    def change_topics(self) -> list[DataFrame]:
        """Read the customer, order and product CDC topics, in that order."""
        return [self.messages(table) for table in CDC_TABLES]

    def all_changes(self, streaming: bool = False) -> DataFrame:
        """Union the messages from the three CDC topics, tagged with their `source_table`."""
        return union_sources(
            {table: self.messages(table, streaming) for table in CDC_TABLES}
        )

    def _for_parsing(
        self, table: str, partition_cols: tuple[str, ...] = (), streaming: bool = False
    ) -> DataFrame:
        """Read the table, repartitioning a single file too small to scan on half of the cores.

        Text compresses about 10x, so even a small file takes seconds to parse. Directories and
        larger files are parsed in their scan tasks, without a shuffle.
        """
        df = self.stream(table) if streaming else self.read(table)
        if not storage.is_file(self.spark, self.path(table)):
            return df
        file_bytes = storage.size_bytes(self.spark, self.path(table))
        parse_tasks = min(
            self.spark.sparkContext.defaultParallelism, file_bytes // _PARSE_TASK_BYTES
        )
        scan_tasks = 1 + file_bytes // _MIN_SCAN_TASK_BYTES
        return (
            df.repartition(parse_tasks, *partition_cols)
            if parse_tasks > 2 * scan_tasks
            else df
        )

"""Parallel JDBC reads and writes for database tables that store every column as a string."""

import os
import tempfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from shoplake.session import is_local

SETTINGS_PREFIX = "spark.shoplake.jdbc."
PARTITION_COLUMN = "EXTRACT_SLICE"
_LOAD_ATTEMPTS = 2


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum concurrent connections per job."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database named by `spark.shoplake.jdbc.url`, if set.

        `spark.shoplake.jdbc.connections` limits the connections. Other settings under that prefix,
        such as `user` and `password`, become connection properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for trial runs and tests. Requires a local session."""
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach."
            )
        derby_dir = tempfile.mkdtemp(prefix="shoplake-derby-")
        log_file = os.path.join(derby_dir, "derby.log")
        spark._jvm.java.lang.System.setProperty("derby.stream.error.file", log_file)
        return cls(f"jdbc:derby:{derby_dir}/shop;create=true")

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop, recreate and load the table, casting every column to string.

        An extra string column assigns rows to partitions round-robin, so `extract` can read in
        parallel even if the data is skewed toward one customer. A task lost just after its commit
        inserts duplicates when retried; a row count check detects this and the load is rerun.
        """
        row_index = monotonically_increasing_id() + spark_partition_id()
        string_df = df.select(
            *(df[name].cast("string") for name in df.columns),
            (row_index % self.connections).cast("string").alias(PARTITION_COLUMN),
        )
        writer = string_df.write.mode("overwrite").options(
            numPartitions=self.connections,
            batchsize=10_000,
            createTableColumnTypes=f"{PARTITION_COLUMN} VARCHAR(10)",
        )
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, properties=dict(self.properties))
            count_df = self._read(
                df.sparkSession, f"(SELECT COUNT(*) AS n FROM {table}) counted"
            )
            if count_df.first()[0] == expected_count:
                return
        raise RuntimeError(
            f"Table {table} does not hold the {expected_count} rows written to it."
        )

    def extract(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the given columns from the table, using one connection per predicate.

        Each row must match exactly one predicate. By default, tables written by `replace_table`
        are partitioned on `PARTITION_COLUMN`, and other tables on the last digit of `columns[0]`.
        """
        if predicates is None:
            predicates = self._slices(spark, table, columns[0])
        df = self._read(spark, table, list(predicates))
        return df.select(*columns).coalesce(self.connections)

    def _slices(self, spark: SparkSession, table: str, id_column: str) -> list[str]:
        """Build the JDBC partition predicates. The last one is a catch-all for unmatched rows."""
        if PARTITION_COLUMN in self._read(spark, table).columns:
            column = self._quoted(spark, PARTITION_COLUMN)
            predicates = [
                f"{column} = '{index}'" for index in range(1, self.connections)
            ]
        else:
            column = self._quoted(spark, id_column)
            predicates = [f"{column} LIKE '%{digit}'" for digit in range(1, 10)]
        return [
            *predicates,
            f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
        ]

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

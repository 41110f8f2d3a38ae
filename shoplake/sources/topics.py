"""Message topics backed by Kafka or a directory of Parquet files, both with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from shoplake.schemas import MESSAGE_SCHEMA
from shoplake.sources import storage
from shoplake.sources.tables import stream_table

_KAFKA_SCHEME = "kafka://"
_ROWS_PER_TASK = 1 << 33
_OFFSET_BLOCK_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic or, for reads, a comma-separated topic list. Requires Spark's Kafka connector.

    `options`, such as credentials or `maxOffsetsPerTrigger`, are passed through to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading the topic from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return from_kafka_columns(
            spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream. Progress is tracked in the query's checkpoint."""
        return from_kafka_columns(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each `msg_value` without a key, at least once, blocking until all are written."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("msg_value").alias("value")).write.save(
            format="kafka", **options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic archived as Parquet. `options`, like `maxFilesPerTrigger`, rate-limit its stream."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream. Progress is tracked in the query's checkpoint."""
        return stream_table(spark, self.path, MESSAGE_SCHEMA, **self.options)

    def send(self, messages: DataFrame) -> None:
        """Append keyless (topic, msg_value) rows at new offsets, one topic partition per task."""
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        messages.select(
            (row_index + self._next_offset(messages.sparkSession)).alias("msg_offset"),
            spark_partition_id().alias("partition_no"),
            "topic",
            current_timestamp().alias("msg_ts"),
            lit(None).cast("string").alias("msg_key"),
            col("msg_value").cast("binary"),
        ).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not storage.exists(spark, self.path):
            return 0
        return self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0


Topic = KafkaTopic | FolderTopic


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, options or {})
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {location}")
    return KafkaTopic(servers, name, options or {})


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_no"),
        "topic",
        col("timestamp").alias("msg_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def offset_block() -> Column:
    """Bucket a partition's offsets into blocks of up to 65,536 messages for parallel sorting."""
    return shiftright("msg_offset", _OFFSET_BLOCK_BITS)


def union_sources(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, tagging each with its name in `source_table`."""
    tagged_dfs = [
        df.select(lit(name).alias("source_table"), "*")
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)

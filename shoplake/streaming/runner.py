"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from shoplake.sources import storage

Trigger = Mapping[str, str | bool]
BatchHandler = Callable[[DataFrame, int], None]

EVERY_30_SECONDS: Trigger = {"processingTime": "30 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_CHECKPOINT = "_checkpoint"
# Jobs with unbounded lateness never evict keys, so their state outgrows the default in-memory store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume the query that writes to `output_path`.

    The checkpoint is stored in the output directory so the two are always moved or reset together.
    """
    writer = writer.option(
        "checkpointLocation", storage.join_path(output_path, _CHECKPOINT)
    )
    with _temporary_defaults(
        spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        },
    ):
        return writer.trigger(**trigger).start()


def start_foreach_batch(
    df: DataFrame, batch_handler: BatchHandler, output_path: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume an update-mode query that passes each batch and its ID to `batch_handler`."""
    writer = df.writeStream.outputMode("update").foreachBatch(batch_handler)
    return start(df.sparkSession, writer, output_path, trigger)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

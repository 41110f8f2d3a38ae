"""Append-only streaming sinks. Each batch is written exactly once, even if it is replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources import storage
from shoplake.sources.versioned import is_committed, write_committed
from shoplake.streaming.runner import Trigger, start, start_foreach_batch


def append_rows(
    stream: DataFrame, path: str, trigger: Trigger, sink_format: str = "parquet"
) -> StreamingQuery:
    """Write an append-only stream to a built-in Spark sink, such as parquet, json or console.

    Readers of a file sink see only the files in its metadata log, so a directory that already
    contains data from another writer is rejected.
    """
    names = storage.list_names(stream.sparkSession, path)
    if "_spark_metadata" not in names and any(map(storage.is_visible, names)):
        raise ValueError(
            f"{path} holds files that a stream's log would hide; use a new folder."
        )
    writer = stream.writeStream.outputMode("append").format(sink_format)
    writer = writer.options(path=path, truncate=False)
    return start(stream.sparkSession, writer, path, trigger)


def append_batches(stream: DataFrame, path: str, trigger: Trigger) -> StreamingQuery:
    """Append the output of an update-mode stream to a Parquet table, partitioned by batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dir = storage.join_path(path, f"batch={batch_id}")
        if is_committed(batch.sparkSession, batch_dir):
            drain_batch(batch)
        else:
            write_committed(batch, batch_dir)

    return start_foreach_batch(stream, write_batch, path, trigger)


def drain_batch(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since its operators must still commit their state."""
    batch.write.format("noop").mode("append").save()

"""Buffered ingestion of a topic into bronze, flushed by row count, by age and on shutdown.

A single query reads and validates each message once, then stages it in `_landing/` under bronze:

    held-<batch>/               buffered messages of a micro-batch, awaiting a flush
    lines-<first>/              staged output files of the flush starting at batch <first>
    flushed-<first>-<last>      commit marker for a fully written flush

A flush interrupted before its commit marker is rewritten. One interrupted after the marker has its
remaining files moved on restart. Each line therefore reaches bronze exactly once, in a complete file.
"""

import time
from functools import partial
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shoplake.bronze.files import PARTITION_COLUMNS, bronze_lines, is_valid_message
from shoplake.concurrency import run_concurrently
from shoplake.schemas import MESSAGE_SCHEMA, MessageStream
from shoplake.sources import storage
from shoplake.sources.tables import read_folders
from shoplake.sources.versioned import is_committed, write_committed
from shoplake.streaming.runner import Trigger, start_foreach_batch

EVERY_SECOND: Trigger = {"processingTime": "1 second"}

_BUFFER_SCHEMA = f"{MESSAGE_SCHEMA}, is_landable boolean"


class _MessageBuffer:
    """A durable buffer of micro-batches read from the topic but not yet flushed to bronze."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        unreadable_path: str,
        flush_rows: int,
    ):
        self._spark = spark
        self._bronze_path = bronze_path
        self._folder = storage.join_path(bronze_path, "_landing")
        self._unreadable_path = unreadable_path
        self._flush_rows = flush_rows
        self._own = storage.OwnFolders(spark)
        self._lock = Lock()
        self._flushed = max(self._numbers("flushed"), default=(-1, -1))
        self._publish()
        pending_ids = (
            batch_id
            for (batch_id,) in self._numbers("held")
            if batch_id > self._flushed[1]
        )
        self._rows = {
            n: self._count(n)
            for n in pending_ids
            if is_committed(spark, self._path("held", n))
        }
        self._held_since = time.monotonic()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer the batch unless it is a replay, and flush if the row threshold is reached."""
        with self._lock:
            if batch_id > self._flushed[1] and batch_id not in self._rows:
                self._held_since = self._held_since if self._rows else time.monotonic()
                validated_df = batch_df.withColumn("is_landable", is_valid_message())
                write_committed(validated_df, self._claim("held", batch_id))
                self._rows[batch_id] = self._count(batch_id)
            if sum(self._rows.values()) >= self._flush_rows:
                self._flush()

    def flush_after(self, max_age_seconds: float) -> None:
        """Flush if the oldest batch has been buffered for at least `max_age_seconds`."""
        with self._lock:
            if self._rows and time.monotonic() - self._held_since >= max_age_seconds:
                self._flush()

    def _flush(self) -> None:
        first_id = min(self._rows)
        last_id = max(self._rows)
        batch_paths = [self._path("held", batch_id) for batch_id in self._rows]
        messages = read_folders(self._spark, batch_paths, _BUFFER_SCHEMA)
        lines_df = bronze_lines(
            messages.filter("is_landable"), folder_time=current_timestamp()
        )
        invalid_df = messages.filter("NOT is_landable").drop("is_landable")
        text_options = {"file_format": "text", "maxRecordsPerFile": self._flush_rows}
        quarantine_path = storage.join_path(self._unreadable_path, f"batch={first_id}")
        writes = [
            partial(
                write_committed,
                lines_df,
                self._claim("lines", first_id),
                PARTITION_COLUMNS,
                **text_options,
            ),
            partial(write_committed, invalid_df, quarantine_path),
        ]
        run_concurrently(self._spark, writes)
        storage.write_text(self._spark, self._claim("flushed", first_id, last_id), "")
        cleanup_paths = [
            *batch_paths,
            self._path("lines", first_id),
            self._path("flushed", *self._flushed),
        ]
        self._flushed, self._rows = (first_id, last_id), {}
        self._publish()
        for path in cleanup_paths:
            self._own.remove(path)

    def _publish(self) -> None:
        storage.move_files(
            self._spark, self._path("lines", self._flushed[0]), self._bronze_path
        )

    def _count(self, batch_id: int) -> int:
        return read_folders(
            self._spark, [self._path("held", batch_id)], _BUFFER_SCHEMA
        ).count()

    def _numbers(self, prefix: str) -> list[tuple[int, ...]]:
        names = storage.list_names(self._spark, self._folder)
        parts = (name.split("-") for name in names)
        return [
            tuple(map(int, batch_ids))
            for name_prefix, *batch_ids in parts
            if name_prefix == prefix
        ]

    def _claim(self, prefix: str, *batch_ids: int) -> str:
        self._own.claim(self._path(prefix, *batch_ids))
        return self._path(prefix, *batch_ids)

    def _path(self, prefix: str, *batch_ids: int) -> str:
        return storage.join_path(self._folder, "-".join([prefix, *map(str, batch_ids)]))


class LandingQuery(StreamingQuery):
    """An ingestion query that is considered terminated only after its final flush.

    Spark runs no batches while the topic is idle, so a background thread enforces the age limit.
    """

    def __init__(
        self, query: StreamingQuery, buffer: _MessageBuffer, flush_seconds: float
    ):
        super().__init__(query._jsq)
        self._failure: Exception | None = None
        self._watcher = Thread(
            target=self._watch, args=(buffer, flush_seconds), daemon=True
        )
        self._watcher.start()

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """Wait for the final flush and return whether it completed, re-raising any failure."""
        self._watcher.join(timeout)
        is_terminated = not self._watcher.is_alive()
        if is_terminated and self._failure:
            raise self._failure
        return is_terminated

    def stop(self) -> None:
        """Stop the query and flush any buffered messages."""
        super().stop()
        self._watcher.join()

    def _watch(self, buffer: _MessageBuffer, flush_seconds: float) -> None:
        try:
            while not super().awaitTermination(timeout=1):
                buffer.flush_after(flush_seconds)
            buffer.flush_after(0)
        except Exception as error:
            self._failure = error
            super().stop()


def land_topic(
    messages: MessageStream,
    bronze_path: str,
    unreadable_path: str,
    flush_rows: int = 1_000_000,
    flush_seconds: float = 30,
    trigger: Trigger = EVERY_SECOND,
) -> LandingQuery:
    """Ingest a topic into bronze as JSON Lines, partitioned by topic and UTC write hour.

    By default the topic is polled every second. The buffer is flushed when it reaches `flush_rows`
    messages (also the maximum per file), when a message has waited `flush_seconds`, and on shutdown.
    Messages that are not a single valid JSON object are quarantined in `unreadable_path`.
    """
    spark = messages.sparkSession
    if storage.exists(spark, storage.join_path(bronze_path, "_spark_metadata")):
        raise ValueError(
            f"A stream's log in {bronze_path} would hide new files; use a new folder."
        )
    buffer = _MessageBuffer(spark, bronze_path, unreadable_path, flush_rows)
    return LandingQuery(
        start_foreach_batch(messages, buffer.add, bronze_path, trigger),
        buffer,
        flush_seconds,
    )

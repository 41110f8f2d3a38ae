"""Tables maintained incrementally by merging in each micro-batch of a stream exactly once.

    <batch>/_bucket=<n>/     the merged rows of each bucket the batch updated
    <batch>/buckets.json     manifest mapping every bucket to the batch with its current data

Rows are hash-partitioned into buckets by key, and a batch rewrites only the buckets its keys map
to. The manifest is written last and commits the batch, so readers never see a partial update.
"""

import json
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from shoplake.session import get_shuffle_partitions
from shoplake.sources import storage
from shoplake.sources.tables import read_folders
from shoplake.sources.versioned import write_committed
from shoplake.streaming.runner import Trigger, start_foreach_batch
from shoplake.streaming.sinks import drain_batch

_BUCKET = "_bucket"
_MANIFEST_FILE = "buckets.json"


class _Manifest(NamedTuple):
    """Table snapshot as of `batch_id`. `holders` maps each bucket to its batch, or None if empty."""

    batch_id: int
    holders: Sequence[int | None]

    def folders(self, path: str, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the directories of the given buckets (default: all), skipping empty buckets."""
        buckets = range(len(self.holders)) if buckets is None else buckets
        return [
            storage.join_path(path, str(self.holders[bucket]), f"{_BUCKET}={bucket}")
            for bucket in buckets
            if self.holders[bucket] is not None
        ]


@dataclass(frozen=True)
class IncrementalTable:
    """Definition of an incrementally maintained table and its merge logic.

    `merge` reduces rows of `schema` with the same `keys` to fewer rows of that schema, e.g. the
    latest record or a sum. Merging partial results must equal merging all rows at once.

    The bucket count is fixed to the stream's initial number of shuffle partitions. Bucketing uses
    the same hash as the shuffle, so each merge task writes one bucket without a second shuffle.
    """

    schema: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    reader_grace_seconds: float = 3600

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return read_folders(
            spark, _read_latest_manifest(spark, path).folders(path), self.schema
        )

    def follow(self, stream: DataFrame, path: str, trigger: Trigger) -> StreamingQuery:
        """Start or resume merging the stream into the table at `path`."""
        return start_foreach_batch(
            stream, TableWriter(self, stream.sparkSession, path).store, path, trigger
        )


class TableWriter:
    """Writes the micro-batches of one stream to an incremental table.

    It also deletes the buckets it wrote once they have been superseded for the table's
    `reader_grace_seconds`. Buckets left by earlier runs are never deleted.
    """

    def __init__(self, table: IncrementalTable, spark: SparkSession, path: str):
        self._table = table
        self._spark = spark
        self._path = path
        self._layout = _read_latest_manifest(spark, path)
        self._own = storage.OwnFolders(spark)
        self._outdated_since: dict[str, float] = {}

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into the table, unless `batch_id` is already committed."""
        if self._layout.batch_id >= batch_id:
            drain_batch(batch)
            return
        batch.persist()
        try:
            old_manifest, self._layout = self._layout, self._rewrite_buckets(
                batch, batch_id
            )
        finally:
            batch.unpersist()
        self._retire(self._in_use(old_manifest) - self._in_use(self._layout))

    def _rewrite_buckets(self, batch: DataFrame, batch_id: int) -> _Manifest:
        table = self._table
        old_manifest = self._layout
        path = self._path
        bucket_col = _bucket_id(table.keys, len(old_manifest.holders))
        affected_buckets = {
            row[0] for row in batch.select(bucket_col).distinct().collect()
        }
        batch_ids = [
            batch_id if n in affected_buckets else old_id
            for n, old_id in enumerate(old_manifest.holders)
        ]
        new_manifest = _Manifest(batch_id, batch_ids)
        batch_dir = storage.join_path(path, str(batch_id))
        for new_dir in (batch_dir, *new_manifest.folders(path, affected_buckets)):
            self._own.claim(new_dir)
        existing_df = read_folders(
            batch.sparkSession,
            old_manifest.folders(path, affected_buckets),
            table.schema,
        )
        merged_df = table.merge(batch.unionByName(existing_df))
        write_committed(merged_df.withColumn(_BUCKET, bucket_col), batch_dir, [_BUCKET])
        manifest_json = json.dumps(new_manifest._asdict())
        storage.write_text(
            self._spark, storage.join_path(batch_dir, _MANIFEST_FILE), manifest_json
        )
        return new_manifest

    def _in_use(self, layout: _Manifest) -> set[str]:
        batch_ids = {layout.batch_id, *layout.holders} - {None}
        batch_dirs = (
            storage.join_path(self._path, str(batch_id)) for batch_id in batch_ids
        )
        return {*batch_dirs, *layout.folders(self._path)}

    def _retire(self, stale_dirs: Iterable[str]) -> None:
        now = time.monotonic()
        self._outdated_since.update(dict.fromkeys(stale_dirs, now))
        for stale_dir, stale_since in list(self._outdated_since.items()):
            if now - stale_since >= self._table.reader_grace_seconds:
                self._own.remove(stale_dir)
                del self._outdated_since[stale_dir]


def _bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(F.hash(*keys), lit(num_buckets)) if keys else lit(0)


def _read_latest_manifest(spark: SparkSession, path: str) -> _Manifest:
    names = list(filter(storage.is_visible, storage.list_names(spark, path)))
    if not all(map(str.isdecimal, names)):
        raise ValueError(
            f"{path} holds something else than the batches of a running table."
        )
    batch_names = sorted(names, key=int, reverse=True)
    manifests = (
        storage.read_json(spark, storage.join_path(path, name, _MANIFEST_FILE))
        for name in batch_names
    )
    latest = next(filter(None, manifests), None)
    return (
        _Manifest(**latest)
        if latest
        else _Manifest(-1, [None] * get_shuffle_partitions(spark))
    )

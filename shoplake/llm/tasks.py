"""Helpers for processing Arrow batches in Spark tasks and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.llm.arrays import lengths_to_bounds, run_start_mask
from shoplake.sources import storage
from shoplake.sources.scratch import materialize, materialize_bucketed, new_scratch_path

Columns = Mapping[str, object]

# A function's intermediate arrays can take up to about 40 times the size of its input text.
SLICE_BYTES = 2 << 20

_PACKAGE = __name__.partition(".")[0]
_PACKAGE_ARCHIVE = f"{_PACKAGE}-tasks.zip"
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A task can write this many buckets without sorting, which is enough for a typical input split.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings from column names to lists or arrays."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of whole rows, each with about `slice_bytes` bytes of `text`."""
    return map_batches(
        rows, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` bytes of `text` each."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


def store(rows: DataFrame, label: str, bucket_by: str | None = None) -> DataFrame:
    """Materialize `rows` to a shared scratch table and clean up the resulting shuffle files.

    Spark would otherwise keep those files until garbage collection, so an operator's peak disk
    usage would be the sum over its steps rather than the maximum. With `bucket_by`, downstream
    steps can group the table by that column without a shuffle.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        if bucket_by:
            return materialize_bucketed(rows, label, bucket_by)
        return materialize(rows, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    if any(file.endswith(_PACKAGE_ARCHIVE) for file in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source.read_bytes())
    path = storage.join_path(new_scratch_path(spark, "package"), _PACKAGE_ARCHIVE)
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry

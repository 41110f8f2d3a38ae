"""Write pages as WARC records in ZIP packages (WACZ), and read them without extraction.

`read_index` turns the packages' ZIP directories and indexes into a DataFrame of byte ranges, which
can be filtered like any other. `read_records` then fetches only those ranges, and multiple tasks
can read one package in parallel. Tasks access the files through `pyarrow.fs`.
"""

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from shoplake.llm import wacz
from shoplake.llm.tasks import Columns, map_batches, store
from shoplake.llm.zip_directory import read_range
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.session import get_shuffle_partitions
from shoplake.sources import storage

MIN_REVISIT_BYTES = 100
PACKAGE_RECORDS = 100_000

_MANIFEST = "manifest"
# Records that start in the same chunk of a package are fetched in a single read.
_READ_CHUNK_BYTES = 4 << 20
_ENTRY_BATCH_SIZE = 10_000
_CORRUPTION_ERRORS = (ValueError, zlib.error)
_ENTRY_FIELDS = {
    "package": "string",
    "url": "string",
    "offset": "long",
    "length": "long",
}
_RECORD_FIELDS = {
    **dict.fromkeys(("record_type", "record_id", "refers_to", "date"), "string"),
    "page_id": "long",
    "payload": "binary",
}
_ERROR_FIELDS = {"error": "string"}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = PACKAGE_RECORDS,
) -> DataFrame:
    """Write one record for each row of `pages` (page_id, url, html) to a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    page_id becomes a response record and the others become revisits of it. Rows that share that id
    are also responses, and a null id never counts as the smallest. A null html becomes an empty
    payload, and a null url becomes `urn:page:<id>`.

    Returns the manifest (package, n_records), which is stored in the folder. Each task attempt
    writes its own files, and only files from the successful attempt are listed.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    normalized = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits = _find_revisits(normalized.filter(length("payload") >= min_revisit_bytes))
    joined = normalized.withColumn("key", struct("page_id", "digest")).join(
        revisits, "key", "left"
    )
    captured_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_packages,
        folder=folder,
        captured_at=captured_utc,
        package_records=package_records,
    )
    manifest = map_batches(joined.drop("key"), write, "package string, n_records long")
    manifest.write.parquet(storage.join_path(folder, _MANIFEST))
    return list_packages(pages.sparkSession, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return `package` paths from the folder's manifest, falling back to all its `.wacz` files."""
    manifest_path = storage.join_path(folder, _MANIFEST)
    if storage.exists(spark, manifest_path):
        return spark.read.parquet(manifest_path)
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.wacz"
    )
    return files.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: package, url, and `offset` and `length` in the package.

    A corrupt package or index line produces a row with the reason in `error`.
    """
    paths = packages.select("package").repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    )
    return map_batches(paths, _read_indexes, _to_ddl(_ENTRY_FIELDS | _ERROR_FIELDS))


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given rows of `read_index`.

    Adds record_type, record_id, refers_to, date, page_id and payload, which is empty for a revisit.
    For a corrupt record these are null and `error` is set.
    """
    chunk_key = (col("package"), floor(col("offset") / _READ_CHUNK_BYTES))
    partitioned = entries.select(*_ENTRY_FIELDS, *_ERROR_FIELDS).repartition(
        get_shuffle_partitions(entries.sparkSession), *chunk_key
    )
    partitioned = partitioned.sortWithinPartitions("package", "offset")
    return map_batches(
        partitioned,
        _read_ranges,
        _to_ddl(_ENTRY_FIELDS | _RECORD_FIELDS | _ERROR_FIELDS),
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record that each revisit refers to.

    Other records get their own values. It is null for a revisit whose response is not in `records`.
    """
    records = store(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).withColumn("original", struct(*columns))
    lookup = originals.select(col("record_id").alias("refers_to"), "original")
    lookup = lookup.dropDuplicates(["refers_to"])
    revisits = records.filter(is_revisit)
    hot_keys = find_hot_keys(revisits, "refers_to")["refers_to"]
    return originals.unionByName(
        salted_join(revisits, lookup, "refers_to", hot_keys, "record_id")
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map the (page_id, digest) `key` of each duplicate page to its `original_id`."""
    digests = store(pages.select("page_id", "digest"), "digests")
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original_id"))
    hot_keys = find_hot_keys(digests, "digest")["digest"]
    joined = salted_join(digests, originals, "digest", hot_keys, spread_by="page_id")
    duplicates = joined.filter(~col("page_id").eqNullSafe(col("original_id")))
    revisits = duplicates.select(
        struct("page_id", "digest").alias("key"), "original_id"
    )
    return store(revisits.distinct(), "revisits")


def _write_packages(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    package_records: int,
) -> Iterator[Columns]:
    pages = _rows(batches)
    for first_page in pages:
        package = storage.join_path(folder, f"{uuid.uuid4().hex}.wacz")
        filesystem, path = _resolve_filesystem(package)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path, buffer_size=_READ_CHUNK_BYTES) as file:
            package_pages = chain([first_page], islice(pages, package_records - 1))
            count = wacz.write_package(file, package_pages, captured_at)
        yield {"package": [package], "n_records": [count]}


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    entries = (
        row | entry
        for row in _rows(batches)
        for entry in _iter_index_entries(row["package"])
    )
    while entry_batch := list(islice(entries, _ENTRY_BATCH_SIZE)):
        yield _rows_to_columns(entry_batch, _ENTRY_FIELDS | _ERROR_FIELDS)


def _iter_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        try:
            yield from wacz.iter_index_entries(file)
        except _CORRUPTION_ERRORS as error:
            yield {"error": str(error)}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def get_chunk_key(entry: dict) -> tuple | None:
        return (
            None
            if entry["error"]
            else (entry["package"], entry["offset"] // _READ_CHUNK_BYTES)
        )

    for key, entries in groupby(_rows(batches), get_chunk_key):
        records = list(entries) if key is None else _read_chunk(list(entries))
        yield _rows_to_columns(records, _ENTRY_FIELDS | _RECORD_FIELDS | _ERROR_FIELDS)


def _read_chunk(entries: list[dict]) -> list[dict]:
    start = entries[0]["offset"]
    end = max(entry["offset"] + entry["length"] for entry in entries)
    with _open_package(entries[0]["package"]) as file:
        data = read_range(file, start, end - start)
    for entry in entries:
        pos = entry["offset"] - start
        try:
            entry.update(wacz.parse_record(data[pos : pos + entry["length"]]))
        except _CORRUPTION_ERRORS as error:
            entry["error"] = str(error)
    return entries


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_columns(rows: list[dict], column_names: Iterable[str]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in column_names}


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def _open_package(package: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(package)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))

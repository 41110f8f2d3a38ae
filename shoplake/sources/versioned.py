"""Versioned tables that support atomic overwrites.

Overwriting a directory in place loses data if the job fails, and readers see an empty table during
the write. These tables write each snapshot to a new numbered directory instead. A version is
committed once Spark writes its `_SUCCESS` marker and is immutable afterwards, so readers see either
the old or the new snapshot, never a partial write. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import storage
from shoplake.sources.literals import literal_df

_VERSION_NAME = re.compile(r"v\d{9}")


def write_committed(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Write `rows` to `folder` with a `_SUCCESS` marker, overwriting any incomplete attempt."""
    (
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(partitionOverwriteMode="static", **options)
        .save(folder, file_format, "overwrite", list(partition_by))
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return storage.exists(spark, storage.join_path(folder, "_SUCCESS"))


class VersionedTable:
    """A table stored as numbered versions under `root`. The latest committed one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own = storage.OwnFolders(spark)

    def current(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions_desc = reversed(self._numbers())
        return next(
            (n for n in versions_desc if is_committed(self.spark, self.folder(n))), None
        )

    def folder(self, version: int | None = None) -> str:
        """Return the path of a version, defaulting to the current one."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"{self.root} has no committed version.")
        return storage.join_path(self.root, f"v{version:09d}")

    def read(self, schema: str | None = None, version: int | None = None) -> DataFrame:
        """Read a version stored as Parquet, defaulting to the current one."""
        folder = self.folder(version)
        return self.spark.read.load(folder, "parquet", schema, recursiveFileLookup=True)

    def size_bytes(self) -> int:
        """Return the total size of the current version's files."""
        return storage.size_bytes(self.spark, self.folder())

    def write(
        self, rows: DataFrame, labels: Sequence[str] = (), **options: object
    ) -> int:
        """Write `rows` as a new version using `write_committed` and return the version number.

        Raises ValueError if `root` contains anything other than versions, so that a misconfigured
        path cannot damage unrelated data.
        """
        names = list(
            filter(storage.is_visible, storage.list_names(self.spark, self.root))
        )
        if unexpected := [name for name in names if not _VERSION_NAME.fullmatch(name)]:
            raise ValueError(
                f"Cannot write to {self.root}: {unexpected[0]} is no version of a table."
            )
        version = 1 + max((int(name[1:]) for name in names), default=0)
        self._own.claim(self.folder(version))
        write_committed(rows, self.folder(version), labels, **options)
        return version

    def commit(self, rows: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as a new version and read them back from storage.

        The `labels` columns hold commit metadata, such as each row's merge action. They are stored
        as partition directories and appear in the returned DataFrame, but not in the table schema.
        """
        folder = self.folder(self.write(rows, labels))
        if labels and not any(
            map(storage.is_visible, storage.list_names(self.spark, folder))
        ):
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            rows.drop(*labels).limit(0).write.parquet(folder, "append")
        committed_df = self.spark.read.schema(rows.schema).parquet(folder)
        return committed_df.select(*rows.columns) if labels else committed_df

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        current = self.current() or 0
        return [
            self.folder(version) for version in self._numbers() if version < current
        ]

    def drop_superseded(self, keep: int = 0) -> list[str]:
        """Delete superseded versions written by this instance and return the remaining paths.

        The latest `keep` superseded versions are always retained.
        """
        folders = self.superseded()
        removed = {
            folder for folder in folders[::-1][keep:] if self._own.remove(folder)
        }
        return [folder for folder in folders if folder not in removed]

    def _numbers(self) -> list[int]:
        names = storage.list_names(self.spark, self.root)
        return [int(name[1:]) for name in names if _VERSION_NAME.fullmatch(name)]


def list_superseded(table: VersionedTable) -> DataFrame:
    """List the paths and sizes of superseded versions for an external retention job to delete.

    The library itself never deletes data written by a previous run.
    """
    folders = [
        {"folder": folder, "size_bytes": storage.size_bytes(table.spark, folder)}
        for folder in table.superseded()
    ]
    return literal_df(table.spark, folders, "folder string, size_bytes bigint")

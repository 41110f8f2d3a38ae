"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

import json
from collections.abc import Callable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes; works for URIs too."""
    return "/".join([folder.rstrip("/"), *parts])


def is_visible(name: str) -> bool:
    """Return whether Spark treats a file or directory with this name as data."""
    return not name.startswith((".", "_"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    return sorted(file_sizes(spark, folder))


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name in `folder` to its size in bytes, using one non-recursive listing."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_paths(rows: DataFrame) -> list[str]:
    """List a DataFrame's input files, avoiding the JVM call per file that `inputFiles` makes."""
    string_utils = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    uris = string_utils.join("\n", rows._jdf.inputFiles())
    return [unquote(uri).replace(":///", ":/", 1) for uri in uris.splitlines()]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def reads_from(rows: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under the path."""
    fs, hadoop_path = _resolve(rows.sparkSession, path)
    prefix = join_path(fs.makeQualified(hadoop_path).toString(), "")
    return any(f"{file}/".startswith(prefix) for file in input_paths(rows))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, returning None if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except ValueError:
        return None


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small UTF-8 file. Raises FileExistsError if it exists, unless `overwrite` is set."""
    write_bytes(spark, path, text.encode("utf-8"), overwrite)


def write_bytes(
    spark: SparkSession, path: str, data: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Raises FileExistsError if it exists, unless `overwrite` is set."""
    fs, hadoop_path = _resolve(spark, path)
    try:
        stream = fs.create(hadoop_path, overwrite)
    except Py4JJavaError as error:
        if not overwrite and fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise
    try:
        stream.write(data)
    finally:
        stream.close()


def move_files(spark: SparkSession, src_dir: str, dst_dir: str) -> None:
    """Recursively move data files to `dst_dir`, preserving relative paths and never overwriting."""
    for name in filter(is_visible, list_names(spark, src_dir)):
        src_path = join_path(src_dir, name)
        dst_path = join_path(dst_dir, name)
        if not is_file(spark, src_path):
            move_files(spark, src_path, dst_path)
            continue
        fs, dst_hadoop_path = _resolve(spark, dst_path)
        fs.mkdirs(dst_hadoop_path.getParent())
        if exists(spark, dst_path) or not fs.rename(
            _resolve(spark, src_path)[1], dst_hadoop_path
        ):
            raise OSError(f"Cannot move {src_path} to {dst_path}.")


class OwnFolders:
    """Tracks the directories created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> None:
        """Track a directory unless it already exists. Call this just before writing to it."""
        if not exists(self._spark, folder):
            self._created.add(folder)

    def remove(self, folder: str) -> bool:
        """Delete the directory if this run created it, and return whether it was deleted."""
        if folder not in self._created:
            return False
        self._created.remove(folder)
        fs, hadoop_path = _resolve(self._spark, folder)
        return fs.delete(hadoop_path, True)

    def hand_over(
        self, is_needed: Callable[[str], bool], new_owner: "OwnFolders"
    ) -> None:
        """Transfer ownership of directories that are still needed to another tracker in this run."""
        needed_dirs = set(filter(is_needed, self._created))
        self._created -= needed_dirs
        new_owner._created |= needed_dirs

    def remove_all(self) -> None:
        """Delete all tracked directories."""
        for folder in sorted(self._created):
            self.remove(folder)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

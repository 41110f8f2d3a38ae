"""Read bronze files and CSV exports as DataFrames of (file_path, line_no, line_text).

Jobs use `line_no` to order lines within a file and to identify the CSV header (line 1).
Exact line numbers would require a second pass over files that are split across tasks, so
`line_no` increases monotonically within each file but is not consecutive.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
)

from shoplake.sources import storage

_ROWS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files under `folder`.

    `file_path` is relative to `folder`, with partition column names stripped:
    `topic=customers/year=2026/...` becomes `customers/2026/...`, matching the plain layout.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(
        _relative_path(spark, folder).alias("file_path"),
        _line_number().alias("line_no"),
        col("value").alias("line_text"),
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the files arriving under `folder` as rows of `line_text`."""
    raw_df = spark.readStream.options(**options).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return raw_df.select(col("value").alias("line_text"))


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `<dataset>.csv` files or `<dataset>/` directories of CSV files in `folder`.

    Every file must start with a header. Only the header of each dataset's first file is kept.
    """
    return _read_datasets(spark, folder, _read_first_header)


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_exports`, but keep every file's header and set `source_table` to `folder`."""
    return _read_datasets(spark, folder, _read_all_headers).withColumn(
        "source_table", lit(folder)
    )


def _read_datasets(
    spark: SparkSession,
    folder: str,
    read_headers: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    names = list(filter(storage.is_visible, storage.list_names(spark, folder)))
    if not names:
        raise FileNotFoundError(f"{folder} holds no exports.")
    dataset_paths = {
        name.removesuffix(".csv"): storage.join_path(folder, name) for name in names
    }
    dataset_dfs = [
        _read_data_lines(spark, path)
        .union(read_headers(spark, path))
        .withColumn("dataset", lit(dataset))
        for dataset, path in dataset_paths.items()
    ]
    return reduce(DataFrame.unionByName, dataset_dfs)


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read data lines unparsed, using the CSV reader only to skip each file's header.

    Strict field parsing happens downstream. A line containing the unit separator is captured
    intact in the corrupt record column, `unsplit`.
    """
    raw_df = spark.read.csv(
        path,
        schema="line string, unsplit string",
        header=True,
        sep="\x1f",
        quote="",
        columnNameOfCorruptRecord="unsplit",
        recursiveFileLookup=True,
    )
    return raw_df.select(
        "_metadata.file_path",
        _line_number().alias("line_no"),
        coalesce("unsplit", "line", lit("")).alias("line_text"),
    )


def _read_first_header(spark: SparkSession, path: str) -> DataFrame:
    file_paths = storage.input_paths(spark.read.text(path, recursiveFileLookup=True))
    return (
        spark.read.text(min(file_paths, default=path))
        .filter("_metadata.file_block_start = 0")
        .select("_metadata.file_path", lit(1), "value")
        .limit(1)
    )


def _read_all_headers(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path", monotonically_increasing_id().alias("place"), "value"
        )
        .groupBy("file_path")
        .agg(lit(1), min_by("value", "place"))
    )


def _line_number() -> Column:
    """Build a line number greater than 1, ordered by split offset, then row index in the task."""
    split_start = col("_metadata.file_block_start").cast("decimal(19, 0)")
    return (
        split_start * _ROWS_PER_TASK
        + monotonically_increasing_id() % _ROWS_PER_TASK
        + 2
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    root_pattern = (
        rf"\A[^/]*+(?://[^/]*+)?(?:/[^/]++){{{storage.depth(spark, folder)}}}/"
    )
    relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
    normalized_path = regexp_replace(relative_path, r"(?<![^/])\w++=", "")
    # A slash in a partition value is encoded twice: in the directory name and again in the URI.
    return replace(normalized_path, lit("%252F"), lit("/"))

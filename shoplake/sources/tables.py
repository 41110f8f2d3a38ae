"""Read Parquet tables and JSON records, and overwrite them by committing a new version."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake.concurrency import run_concurrently
from shoplake.sources import storage
from shoplake.sources.literals import literal_df
from shoplake.sources.versioned import VersionedTable


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a plain, append-only or versioned Parquet table, inferring the schema if omitted."""
    table = VersionedTable(spark, path)
    if version := table.current():
        return table.read(schema, version)
    return spark.read.load(path, "parquet", schema, recursiveFileLookup=True)


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read all Parquet files under `folders`. Returns an empty DataFrame if `folders` is empty."""
    if not folders:
        return literal_df(spark, [], schema)
    return spark.read.load(list(folders), "parquet", schema, recursiveFileLookup=True)


def read_record(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a JSON record, such as the gold output or a quality report."""
    return spark.read.json(VersionedTable(spark, path).folder(), schema, multiLine=True)


def stream_table(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or an append-only directory of Parquet files."""
    if storage.is_file(spark, path):
        # The file stream source requires a directory or glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.options(**options).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at `path` and return its rows as stored."""
    return VersionedTable(rows.sparkSession, path).commit(rows)


def replace_tables(dfs_by_path: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Replace several Parquet tables concurrently and return the stored tables in input order."""
    spark = next(iter(dfs_by_path.values())).sparkSession
    writes = [partial(replace_table, df, path) for path, df in dfs_by_path.items()]
    return run_concurrently(spark, writes)


def write_record(
    record: DataFrame, table: VersionedTable, indented: bool = False
) -> int:
    """Write one JSON record, including null fields, as the table's next version."""
    return table.write(
        record, file_format="json", ignoreNullFields=False, pretty=indented
    )


def replace_record(record: DataFrame, path: str, indented: bool = False) -> DataFrame:
    """Replace the JSON record at `path` and return it as stored."""
    write_record(record, VersionedTable(record.sparkSession, path), indented)
    return read_record(record.sparkSession, path, record.schema)

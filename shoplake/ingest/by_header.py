"""Load any CSV export as an all-string table whose schema is derived from its headers.

No schema is declared up front: a new dataset becomes a new table, and new, missing or reordered
columns are matched by name. A file with an invalid header is quarantined in full.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from shoplake.functions.csv_text import csv_fields
from shoplake.functions.values import evaluate_once
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.schemas import LINE_POSITION, CsvFiles
from shoplake.sources.literals import literal_df
from shoplake.sources.scratch import materialize
from shoplake.sources.storage import join_path
from shoplake.sources.tables import replace_tables

QUARANTINE_TABLE = "set-aside"

_LINEAGE_COLUMNS = ("source_table", *LINE_POSITION)
_CELL_SCHEMA = (
    "source_table string, file_path string, line_no bigint, table_name string, "
    "column_name string, field_value string"
)
_HEADER_ERROR_SQL = """
    CASE WHEN names IS NULL THEN 'broken_header'
         WHEN array_contains(names, '') THEN 'empty_name'
         WHEN size(array_distinct(names)) < size(names) THEN 'repeated_name' END
"""
_LINE_ERROR_SQL = """
    CASE WHEN header_fault IS NOT NULL THEN header_fault
         WHEN names IS NULL THEN 'no_header'
         WHEN line_no = 1 THEN NULL
         WHEN fields IS NULL THEN 'broken_quoting'
         WHEN size(fields) > size(names) THEN 'surplus_fields' END
"""


def load_by_header(files: CsvFiles, folder: str) -> DataFrame:
    """Overwrite one all-string table per dataset, taking its columns from the file headers.

    Column names are trimmed and their ASCII letters lowercased. Each table is written under `folder`
    using the dataset name, or a hash of it if the name is not path-safe. The first column, `_line`,
    holds each row's lineage. Malformed lines, and all lines of a file without a valid header, go to
    the quarantine table `set-aside` with their error reason.

    Returns the stored values in long format, with one row per loaded line and table column.
    """
    file_key = to_json(array("source_table", "dataset", "file_path"))
    lines = files.withColumns({"file": file_key, "table": _table_name()})
    headers = materialize(_parse_headers(lines), "headers")
    validated = materialize(
        _validate_lines(lines, headers), "lines", partition_by=["table"]
    )
    table_columns = _columns_by_table(headers)
    dataset_by_table = dict(validated.select("table", "dataset").distinct().collect())
    valid_lines = validated.filter("fault IS NULL AND line_no != 1")
    tables = {
        table: _table_rows(
            valid_lines.filter(col("table") == table), table_columns.get(table, [])
        )
        for table in dataset_by_table
    }
    invalid_lines = validated.filter("fault IS NOT NULL")
    tables[QUARANTINE_TABLE] = invalid_lines.select(
        "dataset", *_LINEAGE_COLUMNS, "line_text", "fault"
    )
    *stored_tables, _ = replace_tables(
        {join_path(folder, name): df for name, df in tables.items()}
    )
    cells = (
        _unpivot_to_cells(df, dataset)
        for df, dataset in zip(stored_tables, dataset_by_table.values(), strict=True)
        if len(df.columns) > 1
    )
    return reduce(
        DataFrame.union, cells, literal_df(files.sparkSession, [], _CELL_SCHEMA)
    )


def _table_name() -> Column:
    is_path_safe = col("dataset").rlike(r"\A[a-z][a-z0-9_]{0,99}\z")
    hashed_name = concat(lit("dataset-"), sha2("dataset", 256))
    return when(is_path_safe, col("dataset")).otherwise(hashed_name)


def _parse_headers(lines: DataFrame) -> DataFrame:
    def normalize_name(name: Column) -> Column:
        return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)

    text = regexp_replace("line_text", "\\A\N{BYTE ORDER MARK}", "")
    headers = evaluate_once(
        lines.filter("line_no = 1"),
        "names",
        transform(csv_fields(text), normalize_name),
    )
    return headers.select(
        "file", "table", "names", expr(_HEADER_ERROR_SQL).alias("header_fault")
    )


def _columns_by_table(headers: DataFrame) -> dict[str, list[str]]:
    """Return each table's column names, ordered by their lowest position in any valid header."""
    positions = (
        headers.filter("header_fault IS NULL")
        .select("table", posexplode("names").alias("place", "name"))
        .groupBy("table", "name")
        .agg(F.min("place").alias("place"))
    )
    ordered_names = sort_array(collect_list(struct("place", "name")))["name"]
    return dict(positions.groupBy("table").agg(ordered_names).collect())


def _validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each line once into a `values` map; invalid lines get `fault` and `line_text` instead."""
    content_lines = lines.filter(
        ~col("line_text").rlike(r"\A[ \t]*+\z") | (col("line_no") == 1)
    )
    hot_keys = find_hot_keys(lines, "file")["file"]
    with_headers = salted_join(
        content_lines, headers.drop("table"), "file", hot_keys, spread_by="line_no"
    )
    parsed = evaluate_once(with_headers, "fields", csv_fields("line_text"))
    return parsed.withColumn("fault", expr(_LINE_ERROR_SQL)).selectExpr(
        "dataset",
        *_LINEAGE_COLUMNS,
        "fault",
        "if(fault IS NULL, map_from_entries(arrays_zip(names, fields)), NULL) AS values",
        "if(fault IS NULL, NULL, line_text) AS line_text",
        "table",
    )


def _table_rows(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the lineage struct and one column per header name.

    Spark column names are case-insensitive, so underscores are appended to resolve collisions. Each
    column keeps its exact header name in its metadata.
    """
    columns = {"_line": struct(*_LINEAGE_COLUMNS).alias("_line")}
    for name in names:
        stored_name = name
        while stored_name.upper().lower() in columns:
            stored_name += "_"
        value = nullif(try_element_at("values", lit(name)), lit(""))
        columns[stored_name.upper().lower()] = value.alias(
            stored_name, metadata={"header": name}
        )
    return lines.select(*columns.values())


def _unpivot_to_cells(table: DataFrame, dataset: str) -> DataFrame:
    names = [field.metadata["header"] for field in table.schema.fields[1:]]
    cells = [
        struct(lit(name).alias("column_name"), col(f"value_{i}").alias("field_value"))
        for i, name in enumerate(names)
    ]
    renamed = table.toDF("line", *(f"value_{i}" for i in range(len(names))))
    return renamed.select("line.*", lit(dataset), inline(array(*cells)))

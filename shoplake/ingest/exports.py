"""Load CSV exports of the source database as all-string tables and infer their column types."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from shoplake.functions.casts import to_double, to_exact_integer
from shoplake.functions.csv_text import csv_fields, field_or_null
from shoplake.functions.values import evaluate_once, is_blank
from shoplake.schemas import (
    CUSTOMER_FIELDS,
    LINE_POSITION,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    CsvLines,
)
from shoplake.sources.database import Database
from shoplake.sources.scratch import materialize
from shoplake.sources.storage import join_path
from shoplake.sources.tables import replace_tables

EXPORT_COLUMNS = {
    "customers": CUSTOMER_FIELDS,
    "products": PRODUCT_FIELDS,
    "orders": ORDER_FIELDS,
}
DATASETS = tuple(EXPORT_COLUMNS)
MALFORMED_TABLE = "malformed_lines"

_VALUE_TYPES = ("integer", "decimal", "other")


def export_rows(exports: CsvLines, dataset: str) -> DataFrame:
    """Return the dataset's well-formed lines as string columns, followed by each line's position.

    Values are unchanged, including whitespace. Empty fields and missing trailing fields are null.
    """
    return _table_rows(_validate_lines(exports, [dataset]), dataset)


def malformed_lines(exports: CsvLines, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Return the malformed lines with their error reason: broken_quoting or surplus_fields."""
    return _malformed_rows(_validate_lines(exports, datasets))


def load_tables(
    exports: CsvLines, folder: str, datasets: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite the dataset tables and the malformed lines table, and return the dataset tables.

    The exports are read and parsed once, then materialized and partitioned by destination so that
    each table reads only its own partition.
    """
    validated = materialize(
        _validate_lines(exports, datasets), "lines", partition_by=["destination"]
    )
    tables = {
        name: _table_rows(validated, name).drop(*LINE_POSITION) for name in datasets
    }
    tables[MALFORMED_TABLE] = _malformed_rows(validated)
    *stored_tables, _ = replace_tables(
        {join_path(folder, name): df for name, df in tables.items()}
    )
    return dict(zip(datasets, stored_tables, strict=True))


def load_exports(
    exports: CsvLines, folder: str, database: Database | None = None
) -> DataFrame:
    """Load the customers, products and orders exports into all-string tables, overwriting them.

    The tables are written under `folder`, and also to `database` if one is given. Returns the union
    of the three stored tables, with a `table_name` column identifying each row's table.
    """
    tables = load_tables(exports, folder, DATASETS)
    if database is not None:
        for name, df in tables.items():
            database.replace_table(df, name)
    return _union_by_name(
        tables[name].select(lit(name).alias("table_name"), "*") for name in DATASETS
    )


def infer_column_types(exports: CsvLines) -> DataFrame:
    """Infer each CSV column's type from all its values, and count the values of each type.

    Column names come from the header of the dataset's first file. Lines with more fields than that
    header are ignored.
    """
    columns = (
        exports.filter("line_no = 1")
        .groupBy("dataset")
        .agg(csv_fields(min_by("line_text", "file_path")).alias("names"))
        .selectExpr(
            "dataset",
            "size(names) AS width",
            "posexplode(names) AS (index, column_name)",
        )
    )
    type_counts = [
        expr(f"sum(if(kind = '{kind}', n, 0)) AS {kind}_values")
        for kind in _VALUE_TYPES
    ]
    column_stats = (
        columns.join(_count_value_types(exports), ["dataset", "index"], "left")
        .withColumn("n", expr("if(line_width <= width, count, 0)"))
        .groupBy("dataset", "index", "column_name")
        .agg(F.sum("n").alias("fields"), *type_counts)
    )
    # Every line has a first field, so the highest per-column field count equals the line count.
    line_count = F.max("fields").over(Window.partitionBy("dataset"))
    return column_stats.withColumn("lines", line_count).selectExpr(
        "dataset",
        "index + 1 AS column_no",
        "column_name",
        "lines - integer_values - decimal_values - other_values AS missing_values",
        "integer_values",
        "decimal_values",
        "other_values",
        """CASE WHEN other_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
                WHEN decimal_values > 0 THEN 'double'
                ELSE 'bigint' END AS inferred_type""",
    )


def _count_value_types(exports: DataFrame) -> DataFrame:
    """Count the values of each type per column, grouped by the number of fields in the line.

    This lets the header be joined to the aggregated counts, which avoids shuffling the raw lines.
    """
    value_type = (
        when(col("value") == "", "missing")
        .when(to_exact_integer("value", "bigint").isNotNull(), "integer")
        .when(to_double("value").isNotNull(), "decimal")
        .otherwise("other")
    )
    return (
        _data_lines(exports)
        .selectExpr(
            "dataset",
            "size(fields) AS line_width",
            "posexplode(fields) AS (index, value)",
        )
        .groupBy("dataset", "index", "line_width", value_type.alias("kind"))
        .count()
    )


def _data_lines(exports: DataFrame) -> DataFrame:
    lines = exports.filter((col("line_no") != 1) & ~is_blank("line_text"))
    return evaluate_once(lines, "fields", csv_fields("line_text"))


def _validate_lines(exports: DataFrame, datasets: Sequence[str]) -> DataFrame:
    dataset = col("dataset")
    column_count = coalesce(
        *(when(dataset == name, len(EXPORT_COLUMNS[name])) for name in datasets)
    )
    error_reason = when(isnull("fields"), "broken_quoting")
    error_reason = error_reason.when(size("fields") > column_count, "surplus_fields")
    lines = _data_lines(exports.filter(dataset.isin(*datasets))).withColumn(
        "fault", error_reason
    )
    return lines.withColumns(
        {
            "line_text": when(isnotnull("fault"), col("line_text")),
            "destination": when(isnull("fault"), dataset).otherwise(MALFORMED_TABLE),
        }
    )


def _table_rows(validated: DataFrame, dataset: str) -> DataFrame:
    names = EXPORT_COLUMNS[dataset]
    columns = [
        field_or_null("fields", index).alias(name) for index, name in enumerate(names)
    ]
    return validated.filter(col("destination") == dataset).select(
        *columns, *LINE_POSITION
    )


def _malformed_rows(validated: DataFrame) -> DataFrame:
    malformed = validated.filter(col("destination") == MALFORMED_TABLE)
    return malformed.select("dataset", *LINE_POSITION, "line_text", "fault")


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

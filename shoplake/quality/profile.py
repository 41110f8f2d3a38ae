"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    length,
    lit,
    struct,
)

from shoplake.functions.values import nan_to_null
from shoplake.schemas import StoredSilver

# Integers use a separate field because large IDs lose precision as doubles.
_VALUE_FIELD_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_VALUE_FIELD_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "float": "real",
    "double": "real",
}


def profile_columns(silver: StoredSilver) -> DataFrame:
    """Compute each column's completeness, exact distinct count, min, max and maximum length.

    The table is scanned once, unpivoted into (column, value) rows and counted by value. A
    zero-count placeholder per column ensures every column appears even if the table is empty.
    """
    column_names = array(*map(lit, silver.columns))
    cells = array(
        *(
            _cell_struct(i, name, sql_type)
            for i, (name, sql_type) in enumerate(silver.dtypes)
        )
    )
    placeholders_df = silver.sparkSession.range(
        len(silver.columns), numPartitions=1
    ).selectExpr("int(id) AS column_no", "0L AS count")
    value_counts_df = (
        silver.select(inline(cells))
        .groupBy("column_no", *_VALUE_FIELD_TYPES)
        .count()
        .unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("number", coalesce(col("whole").cast("double"), "real"))
        .withColumn("present", expr("if(number IS NULL AND text IS NULL, 0, count)"))
    )
    return value_counts_df.groupBy(
        get(column_names, "column_no").alias("column_name")
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum("present").alias("non_null_count"),
        expr("coalesce(try_divide(sum(present), sum(count)), 0) AS non_null_ratio"),
        expr("count_if(present > 0) AS distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(length("text")).alias("max_length"),
    )


def _cell_struct(column_no: int, name: str, sql_type: str) -> Column:
    values = dict.fromkeys(_VALUE_FIELD_TYPES, lit(None))
    values[_VALUE_FIELD_BY_TYPE.get(sql_type, "text")] = nan_to_null(name, sql_type)
    fields = [
        values[field].cast(field_type).alias(field)
        for field, field_type in _VALUE_FIELD_TYPES.items()
    ]
    return struct(lit(column_no).alias("column_no"), *fields)

"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from shoplake.sources.inputs import TABLE_SCHEMAS

NEW_YEAR_MS = 1_767_225_600_000


class Tables:
    """A folder of Parquet input tables, exposed as DuckDB views."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (path := folder / f"{name}.parquet").exists():
                self._connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{path}'"
                )

    @classmethod
    def create(cls, folder: Path, **tables: Sequence[Mapping]) -> "Tables":
        for name, rows in tables.items():
            write_rows(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
        return cls(folder)

    def sql(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).arrow().read_all()

    def rows(self, statement: str) -> list[dict]:
        return self.sql(statement).to_pylist()


def arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def evaluate_expressions(
    spark: SparkSession,
    values: Iterable,
    *expressions: Column,
    sql_type: str = "string",
) -> dict:
    """Load the values into column `v` and return the expression results keyed by input value."""
    df = make_df(spark, [(value,) for value in values], f"v {sql_type}").select(
        "v", *expressions
    )
    return {row[0]: row[1:] if len(expressions) > 1 else row[1] for row in df.collect()}


def write_rows(path: Path, rows: Iterable[Mapping | tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def customer(customer_id: int, **changed) -> dict:
    """Build a silver row that passes all quality rules, then apply any field overrides."""
    return {
        "customer_id": customer_id,
        "age": 20 + customer_id % 50,
        "country": "North",
        "gender": "Female",
        "annual_income_usd": 1000.0 * customer_id,
        "total_orders": customer_id % 7,
        "avg_order_value": 25.0,
        "churn": customer_id % 2,
        "op": "c",
        "ts_ms": NEW_YEAR_MS,
    } | changed


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, SILVER_SCHEMA)


def message(
    offset: int,
    value: object,
    timestamp_ms: float = NEW_YEAR_MS,
    partition: int = 0,
    key: str | None = None,
) -> dict:
    """Build a message row, serializing the value as JSON unless it is a string, bytes or None."""
    if value is not None and not isinstance(value, bytes):
        value = (value if isinstance(value, str) else json.dumps(value)).encode()
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "topic": "customers",
        "msg_ts": ms_to_datetime(timestamp_ms),
        "msg_key": key,
        "msg_value": value,
    }


def topic(spark: SparkSession, *values: object) -> DataFrame:
    """Build a DataFrame of messages with sequential offsets in a single topic partition."""
    return make_df(
        spark, [message(*entry) for entry in enumerate(values)], MESSAGE_SCHEMA
    )


def make_cdc_event(
    op: str,
    lsn: int,
    after: dict | None = None,
    before: dict | None = None,
    commit_ms: int = NEW_YEAR_MS,
) -> dict:
    """Build a CDC event envelope to use as a message value."""
    source = {"ts_ms": commit_ms, "lsn": lsn}
    return {"payload": {"before": before, "after": after, "source": source, "op": op}}


def parse_strict_json(text: str) -> object:
    """Parse JSON like `json.loads`, but raise ValueError for NaN and Infinity."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def ms_to_datetime(epoch_ms: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=epoch_ms)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(_to_tuples(actual_table), _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows (including duplicates) match, ignoring order and float rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_one_record_per_key(silver_df: DataFrame, records: Sequence[Mapping]) -> None:
    """Assert that silver has exactly one row per bronze key, each matching a bronze record."""
    rows_by_key = index_by_key(silver_df.collect(), "customer_id", "ts_ms")
    assert rows_by_key.keys() == {
        (record["customer_id"], record["ts_ms"]) for record in records
    }
    assert set(map(tuple, rows_by_key.values())) <= {
        tuple(record.values()) for record in records
    }


def index_by_key(rows: Sequence, *key: str) -> dict:
    """Index rows by their key columns, asserting that the keys are unique."""
    rows_by_key = {tuple(row[name] for name in key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_is_quantile(
    estimate: float, values: list[float], quantile: float, slack: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + slack) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - slack) * len(values) - 1
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value) if not isinstance(value, float | list) else "" for value in row
    ]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact, rounded


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

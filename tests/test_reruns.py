"""Tests that write jobs are idempotent and modify only the intended data."""

import json
import shutil
from pathlib import Path

import pytest

from shoplake.bronze import files
from shoplake.changes import sql as changes_sql
from shoplake.changes import tables
from shoplake.functions.clock import HOUR_MS
from shoplake.gold.kpis import KPI_TYPES, publish_kpis
from shoplake.ingest.exports import MALFORMED_TABLE, load_exports
from shoplake.operators import merge
from shoplake.schemas import (
    CSV_LINE_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCT_FIELDS,
)
from shoplake.silver import sql as silver_sql
from shoplake.silver import standing
from shoplake.sources.database import Database
from shoplake.sources.inputs import Inputs
from shoplake.sources.lines import read_lines
from shoplake.sources.tables import read_table
from shoplake.sources.versioned import VersionedTable, list_superseded
from tests.support import (
    NEW_YEAR_MS,
    assert_rows_equal,
    assert_tables_equal,
    make_cdc_event,
    customer,
    make_df,
    message,
    silver,
    topic,
)


@pytest.fixture(params=["small table", "few keys into a large table", "many keys"])
def any_table_size(request, monkeypatch):
    """Patch the size thresholds to run the same data through all three merge strategies."""
    if request.param != "small table":
        monkeypatch.setattr(merge, "SMALL_TABLE_BYTES", 0)
    if request.param == "many keys":
        monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)


def test_load_exports_is_idempotent(spark, tmp_path):
    # The two malformed lines are synthetic test data.
    csv_lines = ["id,name,price", "1,lamp", "2,desk,9,extra", '3,"chair']
    rows = [
        ("products", "p.csv", line_no, text)
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    exports_df = make_df(spark, rows, CSV_LINE_SCHEMA)
    database = Database.embedded(spark)
    load_exports(exports_df, str(tmp_path))
    loaded_df = load_exports(exports_df, str(tmp_path), database)
    assert_rows_equal(
        loaded_df.select("table_name", *PRODUCT_FIELDS),
        [("products", "1", "lamp", None)],
    )
    assert_rows_equal(
        database.extract(spark, "products", PRODUCT_FIELDS), [("1", "lamp", None)]
    )
    malformed_df = read_table(spark, str(tmp_path / MALFORMED_TABLE)).select(
        "line_text", "fault"
    )
    assert_rows_equal(
        malformed_df,
        [(csv_lines[2], "surplus_fields"), (csv_lines[3], "broken_quoting")],
    )


def test_backfill_overwrites_only_affected_hourly_partitions(spark, tmp_path):
    def backfill(*hours):
        timestamps = [NEW_YEAR_MS + hour * HOUR_MS for hour in hours]
        messages = [
            message(n, {"n": n}, sent_ms) for n, sent_ms in enumerate(timestamps)
        ]
        return files.backfill_by_hour(
            make_df(spark, messages, MESSAGE_SCHEMA), str(tmp_path)
        )

    backfill(0, 0, 1, 1)
    hourly_counts_df = backfill(1).select("hour_prefix", "line_count")
    assert_rows_equal(hourly_counts_df, [("2026/01/01/00", 2), ("2026/01/01/01", 1)])
    lines_df = read_lines(spark, str(tmp_path))
    (line,) = lines_df.filter("file_path LIKE 'customers/2026/01/01/01/%'").collect()
    expected = {
        "topic": "customers",
        "kafka_ts": NEW_YEAR_MS + HOUR_MS,
        "data": {"n": 0},
    }
    assert json.loads(line.line_text) == expected


def test_backfill_supports_arbitrary_topic_names(spark, tmp_path):
    names = ["", "007", "../a b/c=d", 'say "hi"', "[x]"]
    messages = [message(n, {}) | {"topic": name} for n, name in enumerate(names)]
    result_df = files.backfill_by_hour(
        make_df(spark, messages, MESSAGE_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(
        result_df.select("topic", "line_count"), [(name, 1) for name in names]
    )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert {json.loads(line.line_text)["topic"] for line in lines} == set(names)


def test_compaction_is_idempotent_and_splits_large_daily_partition(
    cluster_like, tmp_path
):
    partition_dir = "customers/2026/01/05"
    lines = [
        (f"{partition_dir}/{n % 24:02}/a.jsonl", n, f" line {n % 50} ü\t")
        for n in range(300)
    ]
    bronze_df = make_df(cluster_like, lines, LINE_SCHEMA)
    for _ in range(2):
        (day_stats,) = files.compact(bronze_df, str(tmp_path), file_bytes=500).collect()
    assert 1 < day_stats.files_after < day_stats.files_before == 24
    assert max(file.stat().st_size for file in tmp_path.rglob("part-*")) < 2 * 500
    compacted_df = read_lines(cluster_like, str(tmp_path)).filter(
        f"file_path LIKE '{partition_dir}/%'"
    )
    assert_rows_equal(compacted_df.select("line_text"), [line[2:] for line in lines])


def test_publish_kpis_writes_single_record_with_explicit_nulls(spark, tmp_path):
    df = silver(spark, [customer(n, ts_ms=None) for n in range(20)])
    for _ in range(2):
        publish_kpis(df, str(tmp_path))
    (file,) = Path(VersionedTable(spark, str(tmp_path)).folder()).glob("part-*")
    record = json.loads(file.read_text())
    assert (list(record), record["rows_total"], record["min_ts_ms"]) == (
        list(KPI_TYPES),
        20,
        None,
    )


@pytest.mark.usefixtures("any_table_size")
def test_upsert_is_idempotent(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward.path)
    table = VersionedTable(spark, str(tmp_path))
    standing.store_standing_silver(inputs.silver(), table)
    expected = awkward.sql(silver_sql.UPSERTED_SILVER)
    assert_tables_equal(standing.upsert_bronze(table, inputs.bronze()), expected)
    standing.upsert_bronze(table, inputs.bronze())
    assert_tables_equal(table.read(), expected.drop_columns("merge_action"))


@pytest.mark.usefixtures("any_table_size")
def test_merge_orders_is_idempotent(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward.path)
    table = VersionedTable(spark, str(tmp_path))
    tables.store_exported_orders(inputs.read("csv_lines"), table)
    expected = awkward.sql(changes_sql.MERGED_ORDERS)
    assert_tables_equal(
        tables.merge_orders(table, inputs.messages("order_cdc")), expected
    )
    tables.merge_orders(table, inputs.messages("order_cdc"))
    assert_tables_equal(table.read(), expected.drop_columns("merge_action"))


def test_erasure_is_idempotent_and_purges_rows_from_all_files(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward.path)
    table = VersionedTable(spark, str(tmp_path))
    standing.store_standing_silver(inputs.silver(), table)
    for _ in range(2):
        standing.erase_deleted(table, inputs.messages("customer_cdc"))
    all_files_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert all_files_df.count() < inputs.silver().count()
    assert_tables_equal(all_files_df, awkward.sql(silver_sql.SILVER_AFTER_ERASURE))


def test_later_run_lists_exact_directories_still_containing_erased_rows(
    spark, tmp_path
):
    df = silver(spark, [customer(1), customer(2)])
    standing.store_standing_silver(df, VersionedTable(spark, str(tmp_path)))
    table = VersionedTable(spark, str(tmp_path))
    standing.erase_deleted(
        table, topic(spark, make_cdc_event("d", 1, before={"id": "1"}))
    )
    for superseded in list_superseded(table).collect():
        shutil.rmtree(superseded.folder)
    all_files_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_rows_equal(all_files_df.select("customer_id"), [(2,)])


def test_deleted_order_is_reinserted_by_new_create_but_not_late_update(spark, tmp_path):
    def merge_and_read(*events):
        table = VersionedTable(spark, str(tmp_path))
        tables.merge_orders(table, topic(spark, *events))
        return [(row.id, row.lsn) for row in read_table(spark, str(tmp_path)).collect()]

    export_df = make_df(spark, [("orders", "a.csv", 2, "1,7,lamp,1")], CSV_LINE_SCHEMA)
    tables.store_exported_orders(export_df, VersionedTable(spark, str(tmp_path)))
    assert merge_and_read(make_cdc_event("d", 9, before={"id": "1"})) == []
    assert merge_and_read(make_cdc_event("u", 5, {"id": "1"})) == []
    assert merge_and_read(make_cdc_event("c", 12, {"id": "1"})) == [("1", 12)]
    assert merge_and_read(make_cdc_event("d", 9, before={"id": "1"})) == [("1", 12)]

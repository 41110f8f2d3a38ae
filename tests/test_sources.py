"""Test file, topic, database and table sources. Malformed lines and host names are synthetic."""

from itertools import product
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from shoplake.schemas import MESSAGE_SCHEMA
from shoplake.session import object_store_settings
from shoplake.sources.database import Database
from shoplake.sources.lines import read_csv_files, read_exports, read_lines
from shoplake.sources.scratch import (
    materialize,
    new_scratch_path,
    run_with_cleanup,
    working_tables,
)
from shoplake.sources.storage import exists
from shoplake.sources.tables import (
    read_record,
    read_table,
    replace_record,
    replace_table,
)
from shoplake.sources.topics import FolderTopic, from_kafka_columns, open_topic
from shoplake.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, make_df, message, ms_to_datetime, settings


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    root = tmp_path / "raw data"
    texts = [f"line {n}" for n in range(500)]
    write(root / "customers/2026/01/05/13/part-000000.jsonl", "\n".join(texts))
    write(
        root / "topic=customers/year=2026/month=01/day=05/hour=14/a.txt", "x\ry\n\nz\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = sorted(read_lines(spark, str(root)).collect())
    assert [line.line_text for line in lines] == [*texts, "x\ry", "", "z"]
    assert {line.file_path for line in lines} == {
        "customers/2026/01/05/13/part-000000.jsonl",
        "customers/2026/01/05/14/a.txt",
    }


def test_read_exports_returns_raw_lines_with_one_header_per_dataset(spark, tmp_path):
    edge_cases = ['1, "a" ,\\', "id,name,price", "#2,\x1f,x", '"open']
    write(
        tmp_path / "all exports/products.csv",
        "\r\n".join(["id,name,price", *edge_cases]),
    )
    write(tmp_path / "all exports/orders/a.csv", "id,quantity\n1,2\n")
    write(tmp_path / "all exports/orders/b.csv", "other,names\n3,4\n")
    exports_df = read_exports(spark, str(tmp_path / "all exports"))
    lines = exports_df.orderBy("file_path", "line_no").collect()
    assert [(line.dataset, line.line_no == 1, line.line_text) for line in lines] == [
        *[
            ("orders", True, "id,quantity"),
            ("orders", False, "1,2"),
            ("orders", False, "3,4"),
        ],
        *[
            ("products", True, "id,name,price"),
            *(("products", False, text) for text in edge_cases),
        ],
    ]


def test_read_csv_files_keeps_header_of_each_file(spark, tmp_path):
    write(tmp_path / "orders/a.csv", "id,quantity\n" + "1,2\n" * 400)
    write(tmp_path / "orders/b.csv", "other,names\n3,4\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = (
            read_csv_files(spark, str(tmp_path))
            .orderBy("file_path", "line_no")
            .collect()
        )
    assert [(line.line_no == 1, line.line_text) for line in lines] == [
        *[(True, "id,quantity"), *[(False, "1,2")] * 400],
        *[(True, "other,names"), (False, "3,4")],
    ]


def test_table_can_be_overwritten_from_itself_without_breaking_readers(spark, tmp_path):
    path = str(tmp_path / "my table")
    original_df = replace_table(spark.range(3), path)
    assert replace_table(original_df.filter("id > 0"), path).count() == 2
    assert (original_df.count(), read_table(spark, path).count()) == (3, 2)


def test_replace_rejects_non_table_path(spark, tmp_path):
    write(tmp_path / "silver" / "notes.txt", "keep")
    for replace in (replace_table, replace_record):
        for path in (tmp_path, tmp_path / "silver" / "notes.txt"):
            with pytest.raises(ValueError, match="no version of a table"):
                replace(spark.range(1), str(path))
    assert (tmp_path / "silver" / "notes.txt").read_text() == "keep"


def test_partially_written_table_can_be_replaced(spark, tmp_path):
    write(tmp_path / "v000000001" / "part-00000.parquet", "")
    assert replace_table(spark.range(3), str(tmp_path)).count() == 3


@pytest.mark.parametrize(
    "access", [(replace_table, read_table), (replace_record, read_record)]
)
def test_failed_replace_leaves_previous_data_readable(spark, tmp_path, access):
    replace, read = access
    replace(spark.range(1, numPartitions=1), str(tmp_path))
    failing_df = spark.range(3).selectExpr("if(id = 2, raise_error('stop'), id) AS id")
    with pytest.raises(SparkRuntimeException):
        replace(failing_df, str(tmp_path))
    assert_rows_equal(read(spark, str(tmp_path)), [(0,)])


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.commit(
            table.read().selectExpr("if(id = 2, raise_error('stop'), id) AS id")
        )
    (tmp_path / "v000000007").mkdir()
    assert_rows_equal(read_table(spark, str(tmp_path)), [(0,), (1,), (2,)])

    filtered_df = table.read().filter("id = 1").withColumn("action", lit("kept"))
    assert_rows_equal(table.commit(filtered_df, labels=["action"]), [(1, "kept")])
    assert_rows_equal(read_table(spark, str(tmp_path)), [(1,)])


def test_drop_superseded_removes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(2))
    table.commit(spark.range(3))
    assert table.drop_superseded() == [str(tmp_path / "v000000001")]
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v000000001",
        "v000000003",
    ]


def test_commit_rejects_unversioned_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path), "append")
    with pytest.raises(ValueError, match="no version of a table"):
        VersionedTable(spark, str(tmp_path)).commit(spark.range(2))


def test_scratch_path_uses_checkpoint_dir_and_cluster_requires_explicit_config(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "a")
    with pytest.raises(RuntimeError, match="spark.shoplake.jdbc.url"):
        Database.embedded(cluster_session)


def test_working_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1), "outside")
    with working_tables(spark):
        inner_df = materialize(spark.range(2), "inside")
        assert inner_df.count() == 2
    assert not any(exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 1


def test_run_with_cleanup_keeps_only_result_dependencies_until_outer_scope_exits(spark):
    tables = []

    def run_steps():
        tables.append(materialize(spark.range(3), "first"))
        tables.append(materialize(tables[0].filter("id > 0"), "second"))
        return tables[1].filter("id > 1")

    def tables_exist():
        return [exists(spark, table.inputFiles()[0]) for table in tables]

    with working_tables(spark):
        assert (run_with_cleanup(spark, run_steps).count(), tables_exist()) == (
            1,
            [False, True],
        )
    assert tables_exist() == [False, False]


def test_folder_topic_offsets_continue_across_sends(spark, tmp_path):
    topic = open_topic(str(tmp_path / "topic"))
    numbers_df = spark.range(10, numPartitions=2)
    for _ in range(2):
        topic.send(
            numbers_df.selectExpr("'customers' AS topic", "string(id) AS msg_value")
        )
    assert isinstance(topic, FolderTopic)
    offsets_df = topic.read(spark).select("partition_no", "msg_offset")
    assert_rows_equal(offsets_df, product(range(2), range(10)))


def test_kafka_topic_reads_from_earliest_offset_with_caller_options():
    topic = open_topic(
        "kafka://one:9092,two:9092/orders,products", {"maxOffsetsPerTrigger": "50"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders,products",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_send_passes_keyless_values_and_topic_to_connector(spark):
    topic = open_topic("kafka://one:9092/customers", {"kafka.acks": "all"})
    messages_df = make_df(
        spark, [message(0, {"a": 1}, key="7"), message(1, "ü")], MESSAGE_SCHEMA
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as save:
        topic.send(messages_df)
    (writer,), options = save.call_args
    assert [row.asDict() for row in writer._df.collect()] == [
        {"value": b'{"a": 1}'},
        {"value": "ü".encode()},
    ]
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092",
        "topic": "customers",
        "kafka.acks": "all",
    }


def test_kafka_columns_are_mapped_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = make_df(
        spark, [(b"7", b"{}", "customers", 2, 40, ms_to_datetime(5))], schema
    )
    actual_df = from_kafka_columns(kafka_df)
    expected_df = make_df(
        spark, [message(40, {}, 5, partition=2, key="7")], MESSAGE_SCHEMA
    )
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_replaced_database_table_is_extracted_in_balanced_partitions(spark):
    database = Database.embedded(spark)
    df = make_df(spark, [(7, "guest")] * 80, "customer_id int, name string")
    for _ in range(2):
        database.replace_table(df, "people")
    extracted_df = database.extract(spark, "people", df.columns)
    assert_rows_equal(extracted_df, [("7", "guest")] * 80)
    assert (
        extracted_df.groupBy(spark_partition_id())
        .count()
        .filter("count > 16")
        .isEmpty()
    )


def test_externally_created_database_table_is_fully_extracted(spark):
    database = Database.embedded(spark)
    ids = [(text,) for text in [*map(str, range(25)), "7 ", "C-1x", "", None]]
    make_df(spark, ids, "customer_id string").write.jdbc(database.url, "people")
    assert_rows_equal(database.extract(spark, "people", ["customer_id"]), ids)


def test_jdbc_settings_are_read_from_session_conf(spark):
    # These are dummy credentials.
    session = spark.newSession()
    assert Database.from_session(session) is None
    jdbc_conf = {
        "url": "jdbc:x",
        "user": "shop",
        "password": "made-up",
        "connections": "2",
    }
    for key, value in jdbc_conf.items():
        session.conf.set(f"spark.shoplake.jdbc.{key}", value)
    database = Database.from_session(session)
    assert database == Database("jdbc:x", {"user": "shop", "password": "made-up"}, 2)
    assert "made-up" not in repr(database)


def test_object_store_settings_omit_credentials_by_default():
    assert object_store_settings("http://store:9000") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }

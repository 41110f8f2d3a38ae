"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
import random
import time
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplake.bronze.records import landed_messages
from shoplake.functions.clock import HOUR_MS, MINUTE_MS
from shoplake.gold.kpis import KPI_TYPES
from shoplake.gold.sql import CUSTOMER_KPIS
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.sql import REQUEST_RECORDS
from shoplake.ml.training import register_final_model
from shoplake.schemas import CDC_FIELDS, MESSAGE_SCHEMA, PRODUCT_FIELDS, ddl
from shoplake.silver.sql import ALL_RECORDS
from shoplake.sources.inputs import TABLE_SCHEMAS, Inputs
from shoplake.sources.lines import read_lines
from shoplake.sources.tables import read_record, read_table
from shoplake.sources.topics import FolderTopic, union_sources
from shoplake.streaming import (
    customers,
    feeds,
    landing,
    late_cutoff,
    orders,
    signups,
    sql,
)
from shoplake.streaming.runner import AVAILABLE_NOW, await_all
from shoplake.streaming.running_table import IncrementalTable, TableWriter
from tests.support import (
    assert_one_record_per_key,
    assert_rows_equal,
    assert_tables_equal,
    make_cdc_event,
    message,
    write_rows,
)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def interrupted(spark, awkward, tmp_path):
    """Run a job on a random half of the rows, simulate a crash, then resume with the rest."""

    def run(job, *tables: str) -> str:
        output_dir = tmp_path / "output"
        inputs = Inputs(spark, str(tmp_path))
        rows_by_table = {
            table: awkward.rows(f"SELECT * FROM {table}") for table in tables
        }
        for table_rows in rows_by_table.values():
            random.Random(0).shuffle(table_rows)
        for half in range(2):
            for table in tables:
                file = Path(inputs.path(table)) / f"{half}.parquet"
                write_rows(file, rows_by_table[table][half::2], TABLE_SCHEMAS[table])
            await_all(
                job(*map(inputs.stream, tables), str(output_dir), trigger=AVAILABLE_NOW)
            )
            delete_last_commit(output_dir)
        return str(output_dir)

    return run


@pytest.mark.parametrize(
    ("job", "read", "expected"),
    [
        (
            customers.keep_latest_customers,
            customers.read_latest_customers,
            sql.LATEST_CUSTOMERS,
        ),
        (
            customers.keep_hourly_quality,
            customers.read_hourly_quality,
            sql.HOURLY_QUALITY,
        ),
    ],
    ids=["latest", "quality"],
)
def test_customer_table_recovers_from_crash(
    spark, awkward, interrupted, job, read, expected
):
    assert_tables_equal(
        read(spark, interrupted(job, "customer_topic")), awkward.sql(expected)
    )


@pytest.mark.parametrize(
    ("job", "read", "expected"),
    [
        (orders.mirror_orders, orders.read_order_mirror, sql.ORDER_MIRROR),
        (orders.keep_product_units, orders.read_product_units, sql.PRODUCT_UNITS),
        (orders.keep_order_sessions, orders.read_order_sessions, sql.ORDER_SESSIONS),
    ],
    ids=["mirror", "units", "sessions"],
)
def test_order_table_recovers_from_crash(
    spark, awkward, interrupted, job, read, expected
):
    assert_tables_equal(
        read(spark, interrupted(job, "order_cdc")), awkward.sql(expected)
    )


def test_signup_matches_recover_from_crash_without_duplicate_events(
    spark, awkward, interrupted
):
    table_path = interrupted(signups.match_signup_orders, "customer_cdc", "order_cdc")
    assert_tables_equal(read_table(spark, table_path), awkward.sql(sql.SIGNUP_ORDERS))
    events_df = spark.read.parquet(
        f"{table_path}/_seen/*", recursiveFileLookup=True
    ).select("event")
    assert events_df.count() == events_df.distinct().count()


def test_signup_batch_recovers_from_failure_between_event_and_match_writes(
    spark, tmp_path
):
    signup = make_cdc_event("c", 1, {"id": "7"}, commit_ms=-1)
    order = make_cdc_event("c", 1, {"id": "a", "customer_id": "7"}, commit_ms=5)
    streams = make_stream(spark, tmp_path / "one", signup), make_stream(
        spark, tmp_path / "two", order
    )
    table_path = str(tmp_path / "matches")
    with patch.object(signups, "write_committed", side_effect=OSError):
        with pytest.raises(StreamingQueryException):
            await_all(signups.match_signup_orders(*streams, table_path, AVAILABLE_NOW))
    await_all(signups.match_signup_orders(*streams, table_path, AVAILABLE_NOW))
    assert_rows_equal(read_table(spark, table_path), [("7", -1, "a", 5, 6)])


def test_change_counts_recover_from_crash(spark, awkward, interrupted):
    def job(*args, trigger):
        *streams, path = args
        messages_df = union_sources(dict(zip(CDC_FIELDS, streams, strict=True)))
        return orders.keep_change_counts(messages_df, path, trigger)

    counts_df = orders.read_change_counts(spark, interrupted(job, *CDC_FIELDS))
    assert_tables_equal(counts_df, awkward.sql(sql.CHANGE_COUNTS))


def test_unpack_changes_recovers_from_crash(spark, awkward, interrupted):
    def job(messages_df, path, trigger):
        return feeds.unpack_changes(messages_df, PRODUCT_FIELDS, path, trigger=trigger)

    after_images_df = read_table(spark, interrupted(job, "product_cdc"))
    assert_tables_equal(after_images_df, awkward.sql(sql.PRODUCT_AFTER_IMAGES))


def test_topic_viewer_recovers_from_crash(spark, awkward, interrupted):
    def job(messages_df, path, trigger):
        return feeds.view_topics(
            union_sources({"products": messages_df}), path, "parquet", trigger
        )

    offsets_df = read_table(spark, interrupted(job, "product_cdc")).select(
        "partition_no", "msg_offset"
    )
    assert_tables_equal(
        offsets_df, awkward.sql("SELECT partition_no, msg_offset FROM product_cdc")
    )


def test_silver_recovers_from_crash(spark, awkward, interrupted):
    silver_df = read_table(spark, interrupted(customers.follow_bronze, "bronze_lines"))
    assert_one_record_per_key(silver_df, awkward.rows(ALL_RECORDS))


def test_gold_recovers_from_crash(spark, awkward, interrupted, tmp_path):
    gold_path = str(tmp_path / "gold")

    def job(silver_df, path, trigger):
        return customers.keep_gold_record(silver_df, gold_path, path, trigger)

    state_path = interrupted(job, "customer_profiles")
    assert_tables_equal(
        read_record(spark, gold_path, ddl(KPI_TYPES)), awkward.sql(CUSTOMER_KPIS)
    )
    # The state store holds only the first and latest batch timestamps for each customer.
    state_df = spark.read.load(f"{state_path}/_checkpoint", "statestore")
    assert [dtype for _, dtype in state_df.select("value.*").dtypes] == [
        "timestamp"
    ] * 2


def test_scoring_recovers_from_crash(spark, awkward, interrupted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    register_final_model(
        Inputs(spark, awkward.path).silver().select("age", "churn"), registry
    )

    def job(requests_df, path, trigger):
        return customers.score_request_stream(
            requests_df, registry, path, trigger=trigger
        )

    scores_df = read_table(spark, interrupted(job, "scoring_requests"))
    columns = ["request_id", "record_no", "sent_ms"]
    assert_tables_equal(
        scores_df.select(columns), awkward.sql(REQUEST_RECORDS).select(columns)
    )


def test_landing_recovers_from_crash_without_data_loss(
    spark, awkward, interrupted, tmp_path
):
    dead_letter_path = str(tmp_path / "unreadable")

    def job(messages_df, path, trigger):
        return landing.land_topic(
            messages_df, path, dead_letter_path, flush_rows=50, trigger=trigger
        )

    lines_df = read_lines(spark, interrupted(job, "customer_topic"))
    assert_tables_equal(
        landed_messages(lines_df).drop("data", "folder"), awkward.sql(sql.LANDED_FIELDS)
    )
    assert (
        max(row["count"] for row in lines_df.groupBy("file_path").count().collect())
        == 50
    )
    dead_letter_count = read_table(spark, dead_letter_path).count()
    assert lines_df.count() + dead_letter_count == len(
        awkward.sql("SELECT * FROM customer_topic")
    )


class LandingTopic:
    """Test helper that sends numbered messages to a folder topic and lands them in bronze."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0

    def send(self, count):
        messages = [message(n, {"n": n}) for n in range(self.sent, self.sent + count)]
        write_rows(self.folder / "next.parquet", messages, MESSAGE_SCHEMA)
        (self.folder / "topic").mkdir(exist_ok=True)
        self.sent += count
        (self.folder / "next.parquet").rename(
            self.folder / "topic" / f"{self.sent}.parquet"
        )

    def land(self, **options):
        topic, bronze, dead_letter = (
            str(self.folder / name) for name in ("topic", "bronze", "aside")
        )
        return landing.land_topic(
            FolderTopic(topic).stream(self.spark), bronze, dead_letter, **options
        )

    def landed(self):
        lines = read_lines(self.spark, str(self.folder / "bronze")).collect()
        return sorted(json.loads(line.line_text)["data"]["n"] for line in lines)


def test_landing_flushes_at_row_threshold_and_on_stop_without_rereading(
    spark, tmp_path
):
    topic = LandingTopic(spark, tmp_path)
    topic.send(0)
    query = topic.land(
        flush_rows=50, flush_seconds=3_600, trigger={"processingTime": "0 seconds"}
    )
    for batch_size, expected_count in ((49, 0), (1, 50), (49, 50)):
        topic.send(batch_size)
        query.processAllAvailable()
        assert topic.landed() == list(range(expected_count))
    query.stop()
    assert topic.landed() == list(range(99))
    assert sum(batch.numInputRows for batch in query.recentProgress) == 99
    assert len(list((tmp_path / "bronze" / "_landing").glob("[!.]*"))) == 1


def test_landing_flushes_partial_buffer_on_timeout_when_topic_is_idle(spark, tmp_path):
    topic = LandingTopic(spark, tmp_path)
    topic.send(49)
    query = topic.land(flush_rows=50, flush_seconds=1)
    deadline = time.monotonic() + 60
    while not topic.landed() and time.monotonic() < deadline:
        time.sleep(0.2)
    assert (topic.landed(), query.isActive) == (list(range(49)), True)
    query.stop()


@pytest.mark.parametrize("step", ["write_text", "is_file"])
def test_flush_failure_before_or_after_marker_creates_no_duplicates(
    spark, tmp_path, step
):
    topic = LandingTopic(spark, tmp_path)
    topic.send(10)
    query = topic.land(flush_seconds=3_600)
    query.processAllAvailable()
    with patch(f"shoplake.sources.storage.{step}", side_effect=OSError), pytest.raises(
        OSError
    ):
        query.stop()
        await_all(query)
    topic.send(5)
    await_all(topic.land(trigger=AVAILABLE_NOW))
    assert topic.landed() == list(range(15))


def test_batch_rewrites_only_affected_buckets_and_read_does_not_shuffle(
    spark, tmp_path, capsys
):
    def sum_units(df):
        return df.groupBy("id").agg(F.sum("units").alias("units"))

    def make_units_df(*range_args):
        return spark.range(*range_args).selectExpr("id", "1L AS units")

    table = IncrementalTable("id bigint, units bigint", ["id"], sum_units, 0)
    path = str(tmp_path)
    TableWriter(table, spark, path).store(make_units_df(1_000), 0)
    writer = TableWriter(table, spark, path)
    for batch_id in (1, 1, 2, 3, 3):
        writer.store(make_units_df(7, 8), batch_id)
    writer.store(make_units_df(0), 4)
    assert_rows_equal(
        table.read(spark, path), [(n, 4 if n == 7 else 1) for n in range(1_000)]
    )
    table.read(spark, path).explain()
    assert "Exchange" not in capsys.readouterr().out
    # Superseded bucket files are deleted, except for the one written by an earlier run.
    files_per_batch = Counter(file.parts[-3] for file in tmp_path.glob("*/*/part-*"))
    assert files_per_batch == {"0": 8, "3": 1}


@pytest.fixture
def deliver(cluster_like, tmp_path):
    """Send (partition, offset, minute) messages; return {hour: (is_closed, n_on_time, n_late)}."""
    spark = cluster_like
    topic_dir = tmp_path / "topic"
    output_dir = tmp_path / "hours"

    def send(*arrivals):
        messages = [
            message(offset, {"churn": 1}, minute * MINUTE_MS, partition)
            for partition, offset, minute in arrivals
        ]
        write_rows(topic_dir / f"{arrivals[0][1]}.parquet", messages, MESSAGE_SCHEMA)
        stream = FolderTopic(str(topic_dir)).stream(spark)
        await_all(
            late_cutoff.close_hours(
                stream, str(output_dir), 60, 300, trigger=AVAILABLE_NOW
            )
        )
        delete_last_commit(output_dir)
        return {
            hour.hour_start_ms
            // HOUR_MS: (hour.is_closed, hour.messages, hour.late_messages)
            for hour in late_cutoff.read_hourly_figures(
                spark, str(output_dir)
            ).collect()
        }

    return send


def test_closed_hourly_window_is_final_and_evicted_from_state(spark, deliver, tmp_path):
    # Partition 0 passes the first window's allowed lateness, but partition 1 keeps it open.
    hours = deliver((0, 1, 10), (0, 2, 120), (0, 3, 59), (1, 1, 20))
    assert hours == {0: (False, 2, 1), 2: (False, 1, 0)}
    # Partition 1 lags far behind, but holds back the watermark as long as it is active.
    hours = deliver((1, 4, 30), (0, 4, 430))
    assert hours == {0: (False, 3, 1), 2: (False, 1, 0), 7: (False, 1, 0)}
    # Partition 1 exceeds the idle timeout.
    hours = deliver((0, 5, 740), (2, 5, 425))
    assert hours == {
        0: (True, 3, 1),
        2: (True, 1, 0),
        7: (False, 2, 0),
        12: (False, 1, 0),
    }
    # A new partition cannot reopen a closed window.
    hours = deliver((3, 6, 40), (2, 6, 435))
    assert hours == {
        0: (True, 3, 2),
        2: (True, 1, 0),
        7: (False, 3, 0),
        12: (False, 1, 0),
    }
    # Partition 0 retains its watermark across a batch in which it had no messages.
    assert deliver((0, 7, 430)) == hours | {7: (False, 3, 1)}

    late_df = late_cutoff.read_late_messages(spark, str(tmp_path / "hours"))
    assert_rows_equal(
        late_df.select("partition_no", "msg_offset"), [(0, 3), (3, 6), (0, 7)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "hours" / "state" / "0" / "open")).count()
        == 2
    )


def test_outlier_timestamp_does_not_make_on_time_messages_late(deliver):
    hours_per_year = 365 * 24
    deliver((0, 1, 10), (0, 2, 60 * hours_per_year), (1, 1, 20))
    deliver((0, 3, 60 * hours_per_year))
    # A future timestamp must not advance the watermark, however many messages carry it.
    deliver(*((2, offset, 500 * 60 * hours_per_year) for offset in range(100, 300)))
    hours = deliver((0, 4, 30), *((1, offset, 40) for offset in range(4, 14)))
    assert hours == {
        0: (False, 13, 0),
        hours_per_year: (False, 2, 0),
        500 * hours_per_year: (False, 200, 0),
    }


def make_stream(spark, folder, *values):
    messages = [message(*offset_and_value) for offset_and_value in enumerate(values)]
    write_rows(folder / "0.parquet", messages, MESSAGE_SCHEMA)
    return FolderTopic(str(folder)).stream(spark)


def test_unpack_changes_to_console_can_skip_deletes_and_tombstones(spark, tmp_path):
    product = {"id": "desk-lamp"}
    values = [
        make_cdc_event("c", 1, product),
        make_cdc_event("d", 2, before=product),
        None,
    ]
    stream = make_stream(spark, tmp_path / "topic", *values)
    sink_path = str(tmp_path / "sink")
    query = feeds.unpack_changes(
        stream, ["id"], sink_path, "console", True, AVAILABLE_NOW
    )
    await_all(query)
    progress = json.loads(query.lastProgress.json)
    assert (progress["numInputRows"], progress["sink"]["numOutputRows"]) == (3, 1)


def test_streams_reject_output_paths_where_spark_metadata_would_hide_files(
    spark, tmp_path
):
    stream = make_stream(spark, tmp_path / "topic", {})
    (tmp_path / "used" / "customers").mkdir(parents=True)
    with pytest.raises(ValueError, match="use a new folder"):
        feeds.unpack_changes(stream, ["id"], str(tmp_path / "used"))
    (tmp_path / "logged" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="use a new folder"):
        landing.land_topic(stream, str(tmp_path / "logged"), str(tmp_path / "aside"))
    assert spark.streams.active == []


def test_query_failure_stops_other_queries(spark, tmp_path):
    stream = make_stream(spark, tmp_path / "topic", {})
    healthy_query = feeds.unpack_changes(stream, ["id"], str(tmp_path / "healthy"))
    failing_df = stream.selectExpr("binary(raise_error(topic)) AS msg_value")
    with pytest.raises(StreamingQueryException):
        await_all(
            healthy_query,
            feeds.unpack_changes(failing_df, ["id"], str(tmp_path / "broken")),
        )
    assert not healthy_query.isActive
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

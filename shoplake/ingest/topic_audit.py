"""Audits of message topics: schema drift, partition health and hot keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    unix_millis,
    zeroifnull,
)

from shoplake.functions.json_members import explode_members
from shoplake.functions.json_text import utf8_text
from shoplake.operators.ordered import with_running_aggregates
from shoplake.schemas import CUSTOMER_FIELDS, Messages, MultiTopicMessages
from shoplake.sources.scratch import materialize
from shoplake.sources.topics import offset_block


def field_census(messages: Messages) -> DataFrame:
    """Profile the customers topic's top-level fields by JSON type, count and first/last seen time.

    No schema is assumed. Only messages consisting of one complete JSON object are counted.
    """
    payloads = messages.select(unix_millis("msg_ts").alias("sent_ms"), "msg_value")
    members = explode_members(payloads, utf8_text("msg_value"))
    # Count messages by their first member: each has exactly one, or a single null row if empty.
    field_counts = members.groupBy(col("name").alias("field_name"), "json_type").agg(
        count("*").alias("messages"),
        F.min("sent_ms").alias("first_ms"),
        F.max("sent_ms").alias("last_ms"),
        count_if(zeroifnull("member_no") == 0).alias("first_members"),
    )
    field_counts = materialize(field_counts, "census")
    total_messages = field_counts.agg(F.sum("first_members")).scalar()
    return field_counts.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "messages",
        (col("messages") / total_messages).alias("message_share"),
        "first_ms",
        "last_ms",
        col("field_name").isin(*CUSTOMER_FIELDS).alias("declared"),
    )


def partition_health(messages: MultiTopicMessages) -> DataFrame:
    """Audit every topic partition for offset gaps, skew and out-of-order timestamps.

    Partitions are processed in offset blocks, so a large partition does not limit parallelism.
    """
    partition_cols = ["source_table", "partition_no"]
    message_sizes = messages.select(
        *partition_cols, "msg_offset", "msg_ts", length("msg_value").alias("bytes")
    )
    with_running_max = with_running_aggregates(
        message_sizes,
        partition_cols,
        ["msg_offset"],
        maxima=["msg_offset", "msg_ts"],
        block=offset_block(),
    )
    partition_stats = with_running_max.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        expr("count_if(msg_offset_before + 1 < msg_offset) AS gap_count"),
        expr("count_if(bytes IS NULL) AS null_values"),
        expr("coalesce(sum(bytes), 0) AS value_bytes"),
        expr("count_if(msg_ts < msg_ts_before) AS out_of_order"),
    )
    table_message_count = F.sum("messages").over(Window.partitionBy("source_table"))
    return partition_stats.select(
        *partition_cols,
        "messages",
        (col("messages") / table_message_count).alias("table_share"),
        "first_offset",
        "last_offset",
        expr("last_offset - first_offset - messages + 1 AS missing_offsets"),
        "gap_count",
        "null_values",
        "value_bytes",
        "out_of_order",
    )


def heavy_keys(messages: MultiTopicMessages, share: float = 0.01) -> DataFrame:
    """Find the hot keys that cause partition skew, using a fixed-size sketch.

    Reports every key with at least `share` of its table's keyed messages, and none with less than
    half that. The sketch error is below `share / 10`, and the threshold is midway between the
    two bounds.
    """
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("source_table")
        .agg(
            count("*").alias("keyed_messages"),
            expr(f"approx_top_k(msg_key, {top_k}, {max_items_tracked}) AS top"),
        )
        .select("*", inline("top").alias("msg_key", "estimated_messages"))
        .filter(col("estimated_messages") >= 0.75 * share * col("keyed_messages"))
        .select("source_table", "msg_key", "keyed_messages", "estimated_messages")
    )

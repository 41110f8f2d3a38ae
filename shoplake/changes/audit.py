"""CDC topic audits: dead letters, the audit journal, missing changes and capture lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    percentile_approx,
    try_subtract,
    unix_millis,
    when,
)

from shoplake.changes.envelope import (
    deduplicate_changes,
    lsn_block,
    parse_envelopes,
    parse_changes,
)
from shoplake.functions.clock import DAY_MS, period_start
from shoplake.functions.values import matching_condition_names
from shoplake.operators.ordered import with_previous
from shoplake.operators.skew import split_hot_keys
from shoplake.schemas import (
    CDC_FIELDS,
    MESSAGE_POSITION,
    ORDER_FIELDS,
    Messages,
    MultiTopicMessages,
)
from shoplake.sources.tables import replace_table
from shoplake.sources.topics import union_sources

_LAG_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a lag percentile is at most 1 / _LAG_ACCURACY.
_LAG_ACCURACY = 2_000


def quarantine_dead_letters(messages: MultiTopicMessages, table_path: str) -> DataFrame:
    """Quarantine and list invalid CDC messages, storing their raw bytes and error reason.

    A null value is the tombstone that follows a delete, and is not an error.
    """
    invalid = parse_envelopes(messages.filter("msg_value IS NOT NULL")).filter(
        "fault IS NOT NULL"
    )
    stored = replace_table(
        invalid.selectExpr(*messages.columns, "fault AS reason"), table_path
    )
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return stored.select("source_table", *MESSAGE_POSITION, "reason", value_bytes)


def write_journal(
    customers: Messages, orders: Messages, products: Messages, table_path: str
) -> DataFrame:
    """Overwrite the audit journal with one row per change, listing changed fields for updates."""
    topics = zip(CDC_FIELDS.items(), (customers, orders, products), strict=True)
    entries = {
        table: _journal_entries(messages, fields)
        for (table, fields), messages in topics
    }
    return replace_table(union_sources(entries), table_path)


def chain_breaks(orders: Messages) -> DataFrame:
    """Detect missing order changes by listing each change inconsistent with the previous one.

    Deduplication and the previous-change lookup share a single shuffle by id. Only hot ids are
    split across tasks, by LSN block.
    """
    value_fields = ORDER_FIELDS[1:]

    def with_previous_change(deliveries: DataFrame, block: Column | None) -> DataFrame:
        changes = deduplicate_changes(deliveries)
        return with_previous(
            changes, ["id"], "lsn", ["lsn", "op", *value_fields], block
        )

    parsed = parse_changes(orders, ORDER_FIELDS, keep=["before"])
    pruned = parsed.drop("commit_ms").withColumn(
        "before", col("before").dropFields("id")
    )
    regular_rows, hot_key_rows = split_hot_keys(pruned, ["id"])
    matches_previous = " AND ".join(
        f"before.{name} <=> previous.{name}" for name in value_fields
    )
    break_kind = f"""
        CASE WHEN op = 'r' THEN NULL
             WHEN op = 'c' THEN if(previous.op != 'd', 'created_twice', NULL)
             WHEN previous IS NULL THEN 'no_start'
             WHEN previous.op = 'd' THEN 'after_delete'
             WHEN NOT ({matches_previous}) THEN 'before_mismatch' END AS break_kind
    """
    return (
        with_previous_change(regular_rows.repartition("id"), block=None)
        .union(with_previous_change(hot_key_rows, lsn_block()))
        .selectExpr(
            "id AS order_id", "lsn", "op", "previous.lsn AS previous_lsn", break_kind
        )
        .filter("break_kind IS NOT NULL")
    )


def capture_lag(messages: MultiTopicMessages) -> DataFrame:
    """Estimate daily percentiles of the lag between a commit and its CDC message."""
    lag = try_subtract(unix_millis("msg_ts"), "commit_ms")
    percentiles = percentile_approx(lag, list(_LAG_PERCENTILES.values()), _LAG_ACCURACY)
    return (
        parse_changes(messages, keep=["source_table", "msg_ts"])
        .groupBy(
            "source_table", period_start("commit_ms", DAY_MS).alias("day_start_ms")
        )
        .agg(
            count("*").alias("deliveries"),
            F.max(lag).alias("max_lag_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_LAG_PERCENTILES)
            ),
        )
    )


def _journal_entries(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    changed_fields = matching_condition_names(
        {name: expr(f"NOT before.{name} <=> {name}") for name in fields[1:]}
    )
    changes = parse_changes(messages, fields, keep=["before"]).select(
        "id",
        "lsn",
        "op",
        "commit_ms",
        when(col("op") == "u", changed_fields).alias("changed_fields"),
        *MESSAGE_POSITION,
    )
    entries = deduplicate_changes(changes, deliveries=count("*"))
    return entries.select(
        "id", "lsn", "op", "commit_ms", "deliveries", "changed_fields"
    )

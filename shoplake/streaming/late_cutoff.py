"""Finalized hourly aggregates of the customers topic, with a side output for late messages.

Spark's built-in watermark drops late rows silently, and which rows it drops depends on batch
boundaries. This job tracks a watermark per partition instead (`clock_ms`): the maximum `msg_ts` at
any lower offset. A message is late if that watermark has reached the end of its hourly window plus
the allowed lateness. A window is finalized once the watermarks of all non-idle partitions have
reached that cutoff. Every message is either aggregated or written to `late/`.

A message with a timestamp implausibly far ahead is counted in its own window but does not advance
the watermark, so one producer with clock skew cannot cause other messages to be marked late.
"""

import json
import time
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoplake.concurrency import run_concurrently
from shoplake.functions.clock import HOUR_MS, MINUTE_MS, period_start
from shoplake.operators.ordered import with_running_aggregates
from shoplake.schemas import MESSAGE_SCHEMA, MessageStream
from shoplake.sources import storage
from shoplake.sources.literals import literal_df
from shoplake.sources.topics import offset_block
from shoplake.sources.versioned import write_committed
from shoplake.streaming.customers import with_customer_fields
from shoplake.streaming.runner import EVERY_30_SECONDS, Trigger, start_foreach_batch

# Each message's contribution to the hourly sums.
_SUM_EXPRESSIONS = {
    "messages": "1L",
    "readable_messages": "bigint(is_readable)",
    "churned": "bigint(churn <=> 1)",
    "labelled": "bigint(churn <=> 1 OR churn <=> 0)",
    "incomes": "bigint(annual_income_usd IS NOT NULL)",
    "income_sum": "annual_income_usd",
}
_HOUR_SCHEMA = (
    "hour_start_ms bigint, messages bigint, readable_messages bigint, churned bigint, "
    "labelled bigint, incomes bigint, income_sum double"
)
# Messages required in or after an hour before the topic is considered to have reached it.
HORIZON_QUORUM = 100
# `heard_ms` is the maximum watermark across partitions when this one last delivered a message.
_WATERMARK_SCHEMA = "partition_no int, clock_ms bigint, heard_ms bigint"
_STATE_SCHEMAS = {"clocks": _WATERMARK_SCHEMA, "open": _HOUR_SCHEMA}
_OUTPUT_SCHEMAS = {
    "closed": _HOUR_SCHEMA,
    "late": f"{MESSAGE_SCHEMA}, hour_start_ms bigint",
}


class _Progress(NamedTuple):
    """The last committed batch ID and the global watermark (`passed_ms`)."""

    batch_id: int = -1
    passed_ms: int | None = None


@dataclass(frozen=True)
class _JobTables:
    """The job's output and state tables. Each batch appends output and replaces the state.

    The state holds one watermark per partition and one row per open window. Batch N reads the state
    of batch N-1 and overwrites that of N-2, which keeps it small and gives replays the same input.
    """

    spark: SparkSession
    folder: str

    def progress(self) -> _Progress:
        markers = [
            storage.read_json(self.spark, self._path("done.json", slot))
            for slot in range(2)
        ]
        return max(
            (_Progress(**marker) for marker in markers if marker), default=_Progress()
        )

    def read(self, name: str, batch_id: int) -> DataFrame:
        """Read the named table as of the end of batch `batch_id`."""
        schema = (_STATE_SCHEMAS | _OUTPUT_SCHEMAS)[name]
        if batch_id < 0:
            return literal_df(self.spark, [], schema)
        if name in _STATE_SCHEMAS:
            return self.spark.read.schema(schema).parquet(self._path(name, batch_id))
        reader = self.spark.read.schema(f"{schema}, batch bigint")
        batches_df = reader.parquet(storage.join_path(self.folder, name))
        return batches_df.filter(col("batch") <= batch_id).drop("batch")

    def commit(self, progress: _Progress, **tables: DataFrame) -> None:
        """Write a batch's tables, followed by its commit marker."""
        writes = [
            partial(write_committed, df, self._path(name, progress.batch_id))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        marker_path = self._path("done.json", progress.batch_id)
        storage.write_text(
            self.spark, marker_path, json.dumps(progress._asdict()), overwrite=True
        )

    def _path(self, name: str, batch_id: int) -> str:
        if name in _OUTPUT_SCHEMAS:
            return storage.join_path(self.folder, name, f"batch={batch_id}")
        return storage.join_path(self.folder, "state", str(batch_id % 2), name)


def close_hours(
    messages: MessageStream,
    folder: str,
    allowance_minutes: int = 60,
    max_idle_minutes: int = 24 * 60,
    max_lead_minutes: int = 24 * 60,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Finalize hourly customer metrics after the allowed lateness, routing late data to `late/`.

    A partition is idle, and no longer holds back the global watermark, once the others advance by
    more than `max_idle_minutes` without a message from it. A timestamp is implausible if it is more
    than `max_lead_minutes` ahead of the bulk of the topic, or if it is in the future.
    """
    events_df = messages.withColumn("sent_ms", unix_millis("msg_ts"))
    events_df = events_df.withColumn("hour_start_ms", period_start("sent_ms", HOUR_MS))
    batch_handler = partial(
        _process_batch,
        tables=_JobTables(messages.sparkSession, folder),
        allowance_ms=allowance_minutes * MINUTE_MS,
        max_idle_ms=max_idle_minutes * MINUTE_MS,
        max_lead_ms=max_lead_minutes * MINUTE_MS,
    )
    return start_foreach_batch(events_df, batch_handler, folder, trigger)


def read_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unmodified late messages, each with the start of the hourly window it missed."""
    tables = _JobTables(spark, folder)
    return tables.read("late", tables.progress().batch_id)


def read_hourly_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics and late message counts for both closed and open hourly windows."""
    tables = _JobTables(spark, folder)
    read_snapshot = partial(tables.read, batch_id=tables.progress().batch_id)
    hourly_df = read_snapshot("closed").withColumn("is_open", lit(False))
    hourly_df = hourly_df.union(read_snapshot("open").withColumn("is_open", lit(True)))
    late_counts_df = read_snapshot("late").groupBy("hour_start_ms").count()
    return hourly_df.join(late_counts_df, "hour_start_ms", "full").selectExpr(
        "hour_start_ms",
        "is_open IS NOT TRUE AS is_closed",
        "coalesce(messages, 0) AS messages",
        "coalesce(readable_messages, 0) AS readable_messages",
        "coalesce(churned, 0) AS churned",
        "try_divide(churned, labelled) AS churn_rate",
        "try_divide(income_sum, incomes) AS avg_income_usd",
        "coalesce(count, 0) AS late_messages",
    )


def _process_batch(
    batch: DataFrame,
    batch_id: int,
    tables: _JobTables,
    allowance_ms: int,
    max_idle_ms: int,
    max_lead_ms: int,
) -> None:
    last_commit = tables.progress()
    if last_commit.batch_id >= batch_id:
        return
    prev_watermarks_df, open_windows_df = (
        tables.read(name, last_commit.batch_id) for name in ("clocks", "open")
    )
    cutoff = col("hour_start_ms") + HOUR_MS + allowance_ms
    is_plausible = col("sent_ms") <= _max_plausible_time_ms(
        batch, open_windows_df, prev_watermarks_df, max_lead_ms
    )
    events_df = batch.withColumn("clock_ms", when(is_plausible, col("sent_ms")))
    flagged_df = _flag_late_messages(
        events_df, prev_watermarks_df, last_commit, cutoff
    ).persist()
    on_time_df = flagged_df.filter("msg_offset IS NOT NULL AND NOT is_late")
    hourly_df = _update_hourly_aggregates(on_time_df, open_windows_df).persist()
    try:
        watermarks_df, min_watermark_ms = _advance_watermarks(flagged_df, max_idle_ms)
        global_watermark_ms = max(
            {min_watermark_ms, last_commit.passed_ms} - {None}, default=None
        )
        is_closed = coalesce(cutoff <= global_watermark_ms, lit(False))
        tables.commit(
            _Progress(batch_id, global_watermark_ms),
            clocks=watermarks_df,
            open=hourly_df.filter(~is_closed),
            closed=hourly_df.filter(is_closed),
            late=flagged_df.filter("is_late").select(*batch.columns).drop("sent_ms"),
        )
    finally:
        hourly_df.unpersist()
        flagged_df.unpersist()


def _max_plausible_time_ms(
    batch: DataFrame,
    open_windows_df: DataFrame,
    watermarks_df: DataFrame,
    max_lead_ms: int,
) -> int | None:
    """Return the latest plausible event time. Until a watermark exists, a majority is a quorum."""
    counts = (
        batch.selectExpr("hour_start_ms", "1L AS messages")
        .union(open_windows_df.select("hour_start_ms", "messages"))
        .groupBy("hour_start_ms")
        .agg(F.sum("messages").alias("messages"))
        .orderBy(desc("hour_start_ms"))
        .take(2 * HORIZON_QUORUM)
    )
    max_watermark_ms = watermarks_df.agg(F.max("clock_ms")).first()[0]
    running_totals = list(accumulate(row.messages for row in counts))
    quorum = (
        min(HORIZON_QUORUM, running_totals[-1] // 2 + 1)
        if counts and max_watermark_ms is None
        else HORIZON_QUORUM
    )
    quorum_hours = [
        row.hour_start_ms
        for row, n in zip(counts, running_totals, strict=True)
        if n >= quorum
    ]
    horizon_ms = max({max_watermark_ms, *quorum_hours} - {None}, default=None)
    return (
        None
        if horizon_ms is None
        else min(horizon_ms + max_lead_ms, time.time_ns() // 10**6)
    )


def _flag_late_messages(
    batch: DataFrame, watermarks_df: DataFrame, last_commit: _Progress, cutoff: Column
) -> DataFrame:
    """Add `is_late`. Stored watermarks are included as rows with null offsets, which sort first."""
    combined_df = batch.unionByName(watermarks_df, allowMissingColumns=True)
    running_max_df = with_running_aggregates(
        combined_df,
        ["partition_no"],
        ["msg_offset"],
        maxima=["clock_ms"],
        block=offset_block(),
    )
    watermark = greatest("clock_ms_before", lit(last_commit.passed_ms))
    return running_max_df.withColumn(
        "is_late", coalesce(cutoff <= watermark, lit(False))
    )


def _advance_watermarks(
    flagged_df: DataFrame, max_idle_ms: int
) -> tuple[DataFrame, int | None]:
    """Return the updated partition watermarks and their minimum across non-idle partitions."""
    max_watermark = lit(flagged_df.agg(F.max("clock_ms")).first()[0]).cast("bigint")
    last_seen = when(isnull("msg_offset"), col("heard_ms")).otherwise(max_watermark)
    watermarks_df = flagged_df.groupBy("partition_no").agg(
        F.max("clock_ms").alias("clock_ms"), F.max(last_seen).alias("heard_ms")
    )
    active_df = watermarks_df.filter(col("heard_ms") >= max_watermark - max_idle_ms)
    return watermarks_df, active_df.agg(F.min("clock_ms")).first()[0]


def _update_hourly_aggregates(
    on_time_df: DataFrame, open_windows_df: DataFrame
) -> DataFrame:
    return (
        with_customer_fields(on_time_df, ["annual_income_usd", "churn"])
        .select(
            "hour_start_ms",
            *(expr(sql).alias(name) for name, sql in _SUM_EXPRESSIONS.items()),
        )
        .unionByName(open_windows_df)
        .groupBy("hour_start_ms")
        .agg(*(F.sum(name).alias(name) for name in _SUM_EXPRESSIONS))
    )

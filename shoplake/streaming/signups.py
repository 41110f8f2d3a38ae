"""Join the customer and order streams to find orders placed within a day of signup.

Either side may arrive first and arbitrarily late, so a stream-stream join could never evict its
state. Instead, each signup and order is stored once under `_seen/`, partitioned by day, and each
micro-batch is joined only against the relevant day partitions.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from shoplake.changes.envelope import created_rows
from shoplake.functions.clock import DAY_MS, period_number
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.schemas import MessageStream
from shoplake.sources import storage
from shoplake.sources.tables import read_folders
from shoplake.sources.versioned import is_committed, write_committed
from shoplake.streaming.runner import EVERY_30_SECONDS, Trigger, start_foreach_batch

SIGNUP_ORDER_SCHEMA = "customer_id string, signup_ms bigint, order_id string, ordered_ms bigint, wait_ms bigint"

# Signups have a null order_id. Wrapping the fields in a struct makes join equality null-safe.
_SEEN_SCHEMA = (
    "event struct<customer_id string, order_id string, time_ms bigint>, batch_id bigint"
)
# Partition by day modulo this value, so bad timestamps cannot create unbounded partitions.
_DAY_PARTITIONS = 1_024


def match_signup_orders(
    customers: MessageStream,
    orders: MessageStream,
    table_path: str,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append the orders placed within a day of their customer's signup, whichever arrives first."""
    signups = created_rows(customers, ["id"]).toDF("customer_id", "time_ms")
    order_events = created_rows(orders, ["customer_id", "id"]).toDF(
        "customer_id", "order_id", "time_ms"
    )
    events = order_events.filter("customer_id IS NOT NULL").unionByName(
        signups, allowMissingColumns=True
    )
    process_batch = partial(_match_batch, table_path=table_path)
    return start_foreach_batch(
        events.select(struct("*").alias("event")), process_batch, table_path, trigger
    )


def join_signups_to_orders(signups: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the signup events in `signups` to the order events in `orders`.

    The join key combines customer and order day. Only keys detected as hot are salted, so other
    signups are replicated only to their two candidate order days.
    """
    signups = signups.select("event.*").filter("order_id IS NULL")
    orders = orders.select("event.*").filter("order_id IS NOT NULL")
    day = period_number("time_ms", DAY_MS)
    join_key = concat_ws(":", "day", "customer_id").alias("meeting")
    keyed_signups = signups.withColumn("day", explode(array(day, day + 1)))
    keyed_signups = keyed_signups.select(
        join_key, "customer_id", col("time_ms").alias("signup_ms")
    )
    keyed_orders = orders.withColumn("day", day)
    keyed_orders = keyed_orders.select(
        join_key, "order_id", col("time_ms").alias("ordered_ms")
    )
    hot_keys = find_hot_keys(keyed_orders, "meeting")["meeting"]
    return (
        salted_join(
            keyed_orders,
            keyed_signups,
            "meeting",
            hot_keys,
            spread_by="order_id",
            how="inner",
        )
        .select("customer_id", "signup_ms", "order_id", "ordered_ms")
        .withColumn("wait_ms", col("ordered_ms") - col("signup_ms"))
        .filter(col("wait_ms").between(0, DAY_MS))
    )


def _match_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Store the batch's new events, then write the signup-order matches they produce."""
    spark = batch.sparkSession
    seen_path = storage.join_path(table_path, "_seen")
    matches_path = storage.join_path(table_path, f"batch={batch_id}")
    if is_committed(spark, matches_path):
        return
    days = _store_new_events(batch, batch_id, seen_path)
    events = _read_events_near_days(spark, seen_path, days)
    prior_events = events.filter(f"batch_id < {batch_id}")
    new_events = events.filter(f"batch_id = {batch_id}")
    write_committed(
        join_signups_to_orders(events, new_events).union(
            join_signups_to_orders(new_events, prior_events)
        ),
        matches_path,
    )


def _store_new_events(batch: DataFrame, batch_id: int, path: str) -> list[int]:
    """Write unseen events, overwriting any failed attempt, and return the batch's day partitions."""
    day_partition = pmod(period_number("event.time_ms", DAY_MS), lit(_DAY_PARTITIONS))
    batch_id_col = lit(batch_id).cast("bigint")
    batch_events = batch.distinct().withColumn("day", day_partition).persist()
    try:
        days = [row.day for row in batch_events.select("day").distinct().collect()]
        prior_events = _read_events_near_days(batch.sparkSession, path, days).filter(
            col("batch_id") < batch_id_col
        )
        new_events = batch_events.join(prior_events, "event", "left_anti").hint(
            "rebalance", "day"
        )
        writer = new_events.withColumns(
            {"batch_id": batch_id_col, "batch": batch_id_col}
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "day", "batch"
        ).parquet(path)
    finally:
        batch_events.unpersist()
    return days


def _read_events_near_days(
    spark: SparkSession, path: str, days: Iterable[int]
) -> DataFrame:
    """Read stored events from the partitions for the given days and their adjacent days."""
    candidate_partitions = {
        f"day={(day + offset) % _DAY_PARTITIONS}"
        for day in days
        for offset in (-1, 0, 1)
    }
    existing_partitions = candidate_partitions.intersection(
        storage.list_names(spark, path)
    )
    return read_folders(
        spark,
        [storage.join_path(path, name) for name in existing_partitions],
        _SEEN_SCHEMA,
    )

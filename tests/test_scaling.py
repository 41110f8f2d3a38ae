"""Scalability tests: hot keys are spread across tasks and query plans avoid unnecessary work."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_name,
    lit,
    shiftright,
    spark_partition_id,
)

from shoplake.bronze.queries import compact_bronze
from shoplake.changes import queries as changes
from shoplake.changes.audit import chain_breaks
from shoplake.changes.tables import build_price_history
from shoplake.gold import kpis
from shoplake.ingest.exports import load_exports
from shoplake.ml.model import ChurnModel
from shoplake.ml.preprocessing import Preprocessing
from shoplake.ml.tuning import cross_validate
from shoplake.operators import merge
from shoplake.operators.joins import as_of_join, join_lookup_tables
from shoplake.operators.ordered import with_previous, with_running_aggregates
from shoplake.operators.skew import split_hot_keys
from shoplake.operators.split import with_stratified_split
from shoplake.quality.suites import SILVER_SUITE
from shoplake.quality.validation import evaluate_suite
from shoplake.silver.build import silver_rows
from shoplake.silver.reconcile import key_conflicts
from shoplake.sources.inputs import Inputs
from shoplake.streaming.signups import join_signups_to_orders
from tests.support import make_cdc_event, customer, settings, silver, topic

ROWS = 24_000


@pytest.fixture
def facts(cluster_like):
    """Yield a skewed DataFrame: a third of the rows have key 0 and a third have a null key."""
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "8"}):
        key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        yield cluster_like.range(ROWS).selectExpr("id", key_expr, "5L AS time")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def assert_no_skew(df, computed_col):
    # Aggregate the computed column so the optimizer cannot prune the step under test.
    counts_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(computed_col)
    )
    assert max(row.n for row in counts_df.collect()) < ROWS / 4


def get_shuffle_record_counts(df):
    """Run the query and return the number of records written by each shuffle, sorted ascending."""
    df.collect()
    record_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            record_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return sorted(record_counts)


def bronze_lines(df, customer_id, age):
    data_expr = f"struct({customer_id} AS customer_id, {age} AS age)"
    return df.selectExpr(f"to_json(struct({data_expr} AS data)) AS line_text")


def test_lookup_join_avoids_skew_on_hot_and_null_keys(spark, facts):
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "id * 10 AS label")
    assert_no_skew(
        join_lookup_tables(facts, {"key": lookup_df}, spread_by="id"), "label"
    )


def test_as_of_join_avoids_skew_on_same_key_and_timestamp(spark, facts):
    versions_df = spark.range(10).selectExpr("0L AS key", "id AS time", "id AS lsn")
    assert_no_skew(as_of_join(facts, versions_df, "key", "time", "lsn"), "version")


def test_running_sums_avoid_skew_on_hot_key(facts):
    assert_no_skew(
        with_running_aggregates(facts, ["key"], ["id"], sums=["time"]), "time_before"
    )


def test_high_cardinality_feature_partitions_categories_and_joins_weights(facts):
    df = facts.selectExpr("lpad(id, 5, '0') AS country", "id % 2 AS churn")
    fitted = Preprocessing.fit(df)
    counts_df = (
        fitted.categories.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) < ROWS / 4
    scored_df = ChurnModel(fitted, 0.0, [float(n) for n in range(ROWS)]).score(
        df, explain=True
    )
    assert scored_df.filter("country_effect = int(country)").count() == ROWS
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < ROWS


def test_with_previous_avoids_skew_on_hot_key(facts):
    lag_df = with_previous(facts, ["key"], "id", ["id"], block=shiftright("id", 7))
    assert_no_skew(lag_df, "previous")


def test_with_previous_reshuffles_only_block_boundaries(facts):
    lag_df = with_previous(
        facts.filter("key = 0"), ["key"], "id", ["id"], shiftright("id", 10)
    )
    assert get_shuffle_record_counts(lag_df) == [2 * 24, ROWS / 3]


def test_split_hot_keys_isolates_hot_and_null_keys_and_preserves_session_conf(
    spark, facts
):
    original_conf = spark.conf.getAll
    regular_df, hot_df = split_hot_keys(facts, ["key", "time"])
    assert dict(hot_df.groupBy("key").count().collect()) == {
        0: ROWS / 3,
        None: ROWS / 3,
    }
    assert (regular_df.count(), spark.conf.getAll) == (ROWS / 3, original_conf)


def test_chain_breaks_shuffles_unskewed_keys_once(cluster_like):
    creates = [make_cdc_event("c", n << 24, {"id": str(n % 100)}) for n in range(200)]
    breaks_df = chain_breaks(topic(cluster_like, *creates))
    assert (get_shuffle_record_counts(breaks_df), breaks_df.count()) == ([200], 100)


def test_chain_breaks_avoids_skew_on_hot_key(spark, facts):
    creates = [make_cdc_event("c", n << 17, {"id": "hot"}) for n in range(ROWS // 3)]
    breaks_df = chain_breaks(topic(spark, *creates))
    assert (
        breaks_df.filter(f"lsn - previous_lsn = {1 << 17}").count() == len(creates) - 1
    )
    assert_no_skew(breaks_df, "break_kind")


def test_redelivered_events_are_deduplicated_before_shuffle(cluster_like):
    duplicates_df = topic(
        cluster_like, *[make_cdc_event("u", 1, {"id": "hot"})] * 500
    ).coalesce(2)
    assert max(get_shuffle_record_counts(chain_breaks(duplicates_df))) <= 2


def test_key_conflicts_shuffles_unskewed_keys_once(cluster_like):
    conflicts_df = key_conflicts(
        bronze_lines(cluster_like.range(200), "id % 100", age="id")
    )
    assert (get_shuffle_record_counts(conflicts_df), conflicts_df.count()) == (
        [200],
        100,
    )


def test_key_conflicts_pre_aggregates_hot_key_variants_per_partition(facts):
    conflicts_df = key_conflicts(bronze_lines(facts, "7", age="id"))
    assert get_shuffle_record_counts(conflicts_df) == [8, ROWS]
    assert conflicts_df.collect() == [(7, None, ROWS, ROWS, "age")]


def test_price_history_reshuffles_only_block_summaries(cluster_like, tmp_path):
    events = [
        make_cdc_event("u", n << 18, {"id": "lamp", "price": str(n // 2)})
        for n in range(640)
    ]
    topic(cluster_like, *events).write.parquet(str(tmp_path), "append")
    history_df = build_price_history(cluster_like.read.parquet(str(tmp_path)))
    assert (get_shuffle_record_counts(history_df), history_df.count()) == (
        [10, 10, 640],
        320,
    )


def test_compaction_computes_sizes_without_shuffling_line_text(spark, awkward, plan_of):
    exchanges = re.findall("Exchange .*", plan_of(compact_bronze(spark, awkward.path)))
    assert exchanges and not any("value#" in exchange for exchange in exchanges)


def test_exports_are_read_once_for_all_tables(spark, awkward, tmp_path):
    exports_df = Inputs(spark, awkward.path).read("csv_lines")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    load_exports(exports_df.mapInArrow(count_rows, exports_df.schema), str(tmp_path))
    assert rows_read.value == exports_df.count()


def test_each_fold_is_vectorized_once_for_all_regularization_strengths(spark):
    df = silver(spark, map(customer, range(30))).select("customer_id", "age", "churn")
    original = Preprocessing.vectorize
    with patch.object(
        Preprocessing, "vectorize", autospec=True, side_effect=original
    ) as vectorize:
        cross_validate(df)
    assert vectorize.call_count == 3


def test_signup_order_join_avoids_skew_on_hot_customer(facts):
    def make_events(df, order_id):
        fields = f"string(nvl(key, id)) AS customer_id, {order_id} AS order_id, time AS time_ms"
        return df.selectExpr(f"struct({fields}) AS event")

    matches_df = join_signups_to_orders(
        make_events(facts, "string(NULL)").distinct(), make_events(facts, "string(id)")
    )
    assert matches_df.count() == ROWS
    assert_no_skew(matches_df, "wait_ms")


def test_small_upsert_into_large_table_does_not_shuffle_unchanged_rows(facts, plan_of):
    updates_df = facts.filter("id < 3").withColumn("version", lit(1))
    merged_df = merge.upsert_rows(
        facts, updates_df, ["id"], ["version"], stored_bytes=1 << 40
    )
    unchanged_rows_plan = plan_of(merged_df).rpartition("\n   +- ")[2]
    assert "LeftAnti" in unchanged_rows_plan
    assert "hashpartitioning" not in unchanged_rows_plan


def test_large_upsert_does_not_broadcast(facts, plan_of, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", ROWS - 1)
    merged_df = merge.upsert_rows(facts, facts, ["id"], ["time"], stored_bytes=1 << 40)
    assert "Broadcast" not in plan_of(merged_df)


def test_stratified_split_is_applied_without_shuffle(facts, plan_of):
    assert "Exchange" not in plan_of(
        with_stratified_split(facts, ["id"], "time", 0.2, seed=1)
    )


@pytest.mark.parametrize("last_line_wins", [False, True])
def test_silver_is_partially_aggregated_before_single_shuffle(
    spark, sample, plan_of, last_line_wins
):
    plan = plan_of(
        silver_rows(Inputs(spark, sample.path).read("bronze_lines"), last_line_wins)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_" in before_shuffle
    assert (plan.count("Generate"), plan.count("Python")) == (1, 0)


def test_gold_prunes_string_columns(spark, sample, plan_of):
    plan = plan_of(kpis.customer_kpis(Inputs(spark, sample.path).silver()), "formatted")
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert "struct<customer_id:bigint>" in schemas
    assert not any("string" in schema for schema in schemas)


def test_quality_suite_uses_one_shared_scan_and_one_id_scan(spark, sample, plan_of):
    plan = plan_of(
        evaluate_suite(Inputs(spark, sample.path).silver(), SILVER_SUITE), "formatted"
    )
    assert re.findall("ReadSchema: (.*)", plan)[1:] == ["struct<customer_id:bigint>"]


@pytest.mark.parametrize(
    "query",
    [
        changes.orphan_orders,
        changes.orders_at_historic_price,
        changes.top_products_by_country,
    ],
)
def test_joins_do_not_force_broadcast_or_cartesian_product(
    spark, awkward, plan_of, query
):
    assert not re.search("Broadcast|Cartesian", plan_of(query(spark, awkward.path)))

"""Shared document column expressions and helpers for filtering and sampling documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from shoplake.sources.scratch import materialize

# This many ids or spans take about 140 MB in a broadcast join's hash table.
MAX_BROADCAST_ENTRIES = 1_000_000


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the text cast to binary, treating null as empty."""
    return _text().cast("binary").alias("text")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(_text()).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(_text()).alias("text_hash")


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, the only kind Spark's regex whitespace class matches."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def broadcast_if_small(rows: DataFrame, entries: str = "1") -> DataFrame:
    """Materialize rows for a join with the documents, adding a broadcast hint if small enough.

    Broadcasting avoids shuffling the text. `entries` is a SQL expression for a row's entry count.
    """
    materialized = materialize(rows, "keys")
    can_broadcast = (
        materialized.selectExpr(f"sum({entries})").first()[0] or 0
    ) <= MAX_BROADCAST_ENTRIES
    return broadcast(materialized) if can_broadcast else materialized


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose (`doc_id`, `text_hash`) is not in `excluded_keys`."""
    return _join_on_document_key(docs, excluded_keys, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents in `selected_keys`, deduplicated by (`doc_id`, `text_hash`)."""
    return (
        _join_on_document_key(docs, selected_keys, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and return (doc_id, label, text).

    Null labels are dropped. If an id has multiple labels or texts, the maximum is used. The set of
    sampled ids is small enough to broadcast, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select(doc_id(), col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select(doc_id(), valid_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _join_on_document_key(
    docs: DataFrame, filter_keys: DataFrame, how: str
) -> DataFrame:
    """Join on (`doc_id`, `text_hash`). Structs make it null-safe and prevent column collisions."""
    keyed_docs = docs.select(
        struct(doc_id(), text_hash()).alias("key"), struct("*").alias("row")
    )
    keys = broadcast_if_small(filter_keys.select("doc_id", "text_hash"))
    return keyed_docs.join(
        keys.select(struct("doc_id", "text_hash").alias("key")), "key", how
    )

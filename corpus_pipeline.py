"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input schema. See `shoplake.llm` for how edge-case rows are handled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shoplake.llm.decontamination import drop_contaminated
from shoplake.llm.packing import chunk_documents, assign_to_sequences
from shoplake.llm.quality_rules import drop_low_quality
from shoplake.llm.queries import END_ID, PACKING_TOKENIZER, read_table
from shoplake.llm.repeated_passages import remove_repeats
from shoplake.llm.simhash import drop_near_duplicates
from shoplake.llm.tasks import store
from shoplake.sources.scratch import run_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rule vote, including those with null or empty text."""
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest doc_id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents left with no words."""
    return remove_repeats(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any n-gram from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 4096-token sequences.

    Returns one row per chunk, with its token `ids`, their checksum, and its position.
    """
    chunks = assign_to_sequences(chunk_documents(docs, PACKING_TOKENIZER, END_ID))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""

    def run_stage(
        name: str, stage: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        return store(stage(spark, docs, sf_dir), name)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_with_cleanup(spark, partial(run_stage, name, stage, docs))
    return docs

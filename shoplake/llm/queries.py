"""Queries that run each operator with its production settings on a directory of Parquet tables.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic: 0 or 1, for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
    when,
)

from shoplake.llm import web_archives
from shoplake.llm.decontamination import find_contamination
from shoplake.llm.language_model import score_documents
from shoplake.llm.packing import chunk_documents, assign_to_sequences
from shoplake.llm.quality_grades import fit_grader
from shoplake.llm.quality_rules import score_quality
from shoplake.llm.repeated_passages import report_repeats
from shoplake.llm.simhash import find_near_duplicate_groups
from shoplake.llm.token_counts import count_tokens
from shoplake.llm.toxicity import fit_toxicity
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.storage import join_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
JUNK, WELL_FORMED, CLEAN = range(3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on an 80% split."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_doc_id_bucket() == 1
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _doc_id_bucket() == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return their positions and checksums."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), PACKING_TOKENIZER, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document repeats from earlier ones, and its deduplicated text."""
    return report_repeats(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matching item IDs."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over `TOKEN_LIMIT`."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(pages, new_scratch_path(spark, "archives"))
    records = web_archives.read_records(web_archives.read_index(archives)).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = web_archives.with_originals(
        records, "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep/drop decision from rule voting, and its base filter counts."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest doc_id in its group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be at least well formed.

    Labels map to three ordinal grades: junk, well formed but toxic, and clean.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _doc_id_bucket() == 0
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(
        (quality == 1) & toxic.isin(0, 1), CLEAN - toxic
    )
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .withColumn("grade", grade)
    )
    graded = fit_grader(docs, train_labels).grade(docs, min_grade=WELL_FORMED)
    result_cols = ("expected_grade", "tail_probability", "selected")
    return graded.select("doc_id", held_out.alias("held_out"), *result_cols)


def _doc_id_bucket() -> Column:
    """Hash doc_id into one of five buckets, numbered 0 to 4."""
    return crc32(col("doc_id").cast("string")) % 5

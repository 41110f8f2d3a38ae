"""Small test corpora. All texts are synthetic, including the malformed ones."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOC_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block end fingerprint fold held_out key label length n_words offset row score spans start
    text_hash votes words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two THREE",
    "one  two\tthree\n",
    "ÉCOLE École école İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul\u2028line",
    "日本語のテキスト 🙂🙂 ٣٤ ½ x² \U000323b0",
    "it's they're we'll I'M 'tis 'r 'lx ?'s  'd\n'm <|endoftext|> <|startoftext|>x <|endoftext|",
    "line\nline\n\nline \nline\r\n# * $ % & | < >",
    "la " * 300,
    "x" * 20_000,
]


def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir()}/{table}.parquet").to_pylist()


def random_words(seed: int, num_words: int, vocab_size: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_text(seed: int, num_words: int, vocab_size: int = 1_000_000) -> str:
    return " ".join(random_words(seed, num_words, vocab_size))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that every operator must tolerate."""
    extra_cols = {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd name"]}
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_cols)


def edge_case_rows() -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate, and null/min/max IDs."""
    long_row = (40, random_text(40, 60_000, 5_000))
    duplicate_row = (50, random_text(50, 80))
    id_edge_cases = [
        (None, random_text(51, 60)),
        (-(2**63), "first of all"),
        (2**63 - 1, "last of all"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        long_row,
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
    ]


def collect_ids_and_texts(docs_df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in docs_df.select("doc_id", "text").collect()]

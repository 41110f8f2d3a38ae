"""Detect benchmark contamination in training documents with word-level Wu-Manber search.

Words are lowercased runs of ASCII letters, digits and any non-ASCII characters. The patterns are
ten-word sliding windows over the benchmark items; a shorter item forms a single window. Documents
are searched without a shuffle. To support benchmarks of any size, the benchmark is split into
blocks of bounded size, and each block is broadcast for one pass over all documents.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shoplake.llm import documents
from shoplake.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    segment_ids,
    concat_ranges,
    to_struct_lists,
)
from shoplake.llm.intervals import covered_length, merge_spans
from shoplake.llm.tasks import Columns, map_texts, store
from shoplake.llm.words import Words, split_words
from shoplake.llm.wu_manber import PatternSearch

WINDOW_WORDS = 10
# A block's search tables are about 20 times the size of its text.
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CONTAMINATION_SCHEMA = """
    doc_id long, text_hash long, n_words long, spans array<struct<start: long, end: long>>,
    item_ids array<string>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search all documents for word windows from `benchmark` (item_id, text).

    Returns one row per input row, including duplicates, with doc_id, text_hash, n_words, `spans`
    (matched word ranges, `start` inclusive and `end` exclusive), `n_hit` (matched word count) and
    `item_ids` (distinct ids of the matched items, sorted as strings).

    Null and empty texts have no words, in both inputs. An item with a null id still produces
    matches but is omitted from `item_ids`.
    """
    texts = docs.select(
        documents.doc_id(), documents.text_hash(), documents.text_bytes()
    )
    pass_results = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items, window_words)
        )
        pass_results.append(
            store(
                map_texts(
                    texts, partial(_search_batch, index=index), _CONTAMINATION_SCHEMA
                ),
                "findings",
            )
        )
        index.destroy()
    return _merge_passes(pass_results).withColumn("n_hit", covered_length(col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    contamination = find_contamination(docs, benchmark, window_words)
    return documents.exclude_documents(docs, contamination.filter(col("n_hit") > 0))


class _BenchmarkWindows:
    """Distinct benchmark windows of one length, with an inverted index from window to items."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        windows = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.search = PatternSearch(patterns)
        unique_indices = group_by_key(
            pattern_ids.ravel() * (items.max() + 1) + items
        ).first
        self._items = items[unique_indices]
        self._bounds = lengths_to_bounds(
            np.bincount(pattern_ids.ravel()[unique_indices])
        )

    def holders(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Map (text, pattern) matches to (text, item) pairs, one per item with that pattern."""
        unique_indices = group_by_key(
            text_indices * len(self._bounds) + pattern_ids
        ).first
        starts = self._bounds[pattern_ids[unique_indices]]
        ends = self._bounds[pattern_ids[unique_indices] + 1]
        items = self._items[concat_ranges(starts, ends - starts)]
        return zip(
            np.repeat(text_indices[unique_indices], ends - starts).tolist(),
            items.tolist(),
            strict=True,
        )


class _BenchmarkIndex:
    """Search tables for a benchmark block. Word ids start at 1; 0 means out of vocabulary."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(items["text"].to_pylist(), _SEPARATORS)
        self.item_ids = items["item_id"].to_pylist()
        self._symbols = {
            word: n for n, word in enumerate(words.vocabulary.to_pylist(), start=1)
        }
        symbols = self.symbols(words)
        lengths = np.minimum(words.counts, window_words)
        # Build separate tables per length, since the shortest pattern limits every shift.
        self.by_length = []
        for length in sorted(set(lengths.tolist()) - {0}):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], window_counts)
            self.by_length.append(
                _BenchmarkWindows(
                    symbols, starts, np.repeat(item_indices, window_counts), length
                )
            )

    def symbols(self, words: Words) -> np.ndarray:
        """Encode each word as its id in the benchmark vocabulary."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        return np.array([self._symbols.get(word, 0) for word in vocabulary], np.int32)[
            words.codes
        ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    item_id = col("item_id").cast("string")
    items = store(
        benchmark.select(item_id, documents.text_bytes()).distinct(), "benchmark"
    )
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()


def _merge_passes(pass_results: list[DataFrame]) -> DataFrame:
    """Merge all passes' matches and join them to the first pass, since each pass has every row."""
    join_key = struct("doc_id", "text_hash").alias("key")
    matches = (
        reduce(DataFrame.unionByName, pass_results)
        .filter(size("spans") > 0)
        .groupBy(join_key)
        .agg(
            merge_spans(flatten(collect_set("spans"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    joined = (
        pass_results[0]
        .select(join_key, "n_words")
        .join(store(matches, "hits"), "key", "left")
    )
    array_cols = (coalesce(name, array()).alias(name) for name in ("spans", "item_ids"))
    return joined.select("key.*", "n_words", *array_cols)


def _search_batch(batch: pa.RecordBatch, index: Broadcast) -> Columns:
    benchmark: _BenchmarkIndex = index.value
    words = split_words(batch["text"].to_pylist(), _SEPARATORS)
    # Insert an out-of-vocabulary id after each text so matches cannot cross text boundaries.
    symbols = np.insert(benchmark.symbols(words), words.bounds[1:], 0)
    bounds = lengths_to_bounds(words.counts + 1)
    position_to_text = segment_ids(bounds)
    is_match = np.zeros(len(symbols), bool)
    item_ids = [set() for _ in range(len(batch))]
    for windows in benchmark.by_length:
        starts, pattern_ids = windows.search.find(symbols)
        is_match[starts[:, None] + np.arange(windows.search.length)] = True
        for text_index, item_index in windows.holders(
            position_to_text[starts], pattern_ids
        ):
            item_ids[text_index].add(benchmark.item_ids[item_index])
    starts = np.flatnonzero(run_start_mask(is_match) & is_match)
    ends = np.flatnonzero(is_match[:-1] & ~is_match[1:]) + 1
    text_indices = position_to_text[starts]
    text_offsets = bounds[text_indices]
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "spans": to_struct_lists(
            text_indices,
            len(batch),
            start=starts - text_offsets,
            end=ends - text_offsets,
        ),
        "item_ids": [sorted(matched_ids - {None}) for matched_ids in item_ids],
    }

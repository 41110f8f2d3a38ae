"""Compact windows: the min-hashes of all passages in a text, in far fewer rows than passages.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's shingle hashes, each node is the
minimum of the range its subtree spans. Every passage within that range that contains the node has
it as its min-hash, so one compact window represents them all. Only about two nodes per passage
length have a subtree wide enough to contain a passage.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import (
    run_start_mask,
    hash_rows,
    segment_ids,
    stable_argsort,
    to_struct_lists,
)
from shoplake.llm.tasks import Columns
from shoplake.llm.words import HashedWords, Words, split_and_hash

# Batch sizes, in bytes and words, that keep repeated passes over the data within the CPU cache.
CACHE_BATCH_BYTES = 384 << 10
_CACHE_BATCH_WORDS = 80_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for detecting near-duplicate passages of at least `passage_words` words.

    Two passages are near duplicates if their word shingle sets have a Jaccard similarity of at
    least `similarity`. They form a candidate pair if at least `min_shared` of their `hashes`
    min-hashes match. The defaults give 99.9% recall for pairs at the similarity threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_shared: int = 3

    @property
    def passage_shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def shingle_hashes(words: Words | HashedWords, shingle_words: int) -> np.ndarray:
    """Hash the shingle starting at each word. The last `shingle_words - 1` per text are invalid."""
    hashes = np.pad(words.hashes, (0, shingle_words - 1))
    n_words = words.bounds[-1]
    return hash_rows(
        *(hashes[offset : offset + n_words] for offset in range(shingle_words))
    )


def compact_windows(batch: pa.RecordBatch, matching: MatchConfig) -> Columns:
    """Compute each text's compact `windows` for every hash function.

    A window represents `length` passages starting at consecutive words, beginning `lead` words
    before the `anchor`. Their `min_hash` is the hash of the shingle at the anchor. Each passage
    belongs to exactly one window per hash function.

    Adjacent windows with the same min-hash are merged; otherwise repetitive text would produce a
    window at nearly every word. Only merged windows contain passages that start after the anchor.
    """
    words = split_and_hash(batch["text"].to_pylist())
    shingles = shingle_hashes(words, matching.shingle_words)
    min_hashes, text_indices, anchors, starts, ends = compute_windows(
        shingles, words.bounds, matching
    )
    extents = {"anchor": anchors, "lead": anchors - starts, "length": ends - starts}
    windows_by_text = to_struct_lists(
        text_indices, len(batch), min_hash=min_hashes, **extents
    )
    return {"doc_id": batch["doc_id"], "windows": windows_by_text}


def compute_windows(
    shingles: np.ndarray, bounds: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Compute each window's min-hash, text index, anchor, start and end from per-word shingles."""
    results = []
    batch_starts = np.flatnonzero(run_start_mask(bounds[:-1] // _CACHE_BATCH_WORDS))
    for start, end in pairwise([0, *batch_starts[1:], len(bounds) - 1]):
        batch_bounds = bounds[start : end + 1]
        results.append(
            _compute_window_batch(
                shingles[batch_bounds[0] : batch_bounds[-1]],
                batch_bounds - batch_bounds[0],
                matching,
            )
        )
        results[-1][1] += start
    return np.concatenate(results, axis=1)


def _compute_window_batch(
    shingles: np.ndarray, bounds: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    position_to_text = segment_ids(bounds)
    word_counts = np.diff(bounds)
    span = matching.passage_shingles
    windows_by_hash = []
    for multiplier in hash_rows(np.arange(1, matching.hashes + 1)) | 1:
        hashes = shingles * multiplier
        nodes, left, right = _wide_subtrees((hashes >> 32).astype(np.uint32), span)
        text_indices = position_to_text[nodes]
        anchors = nodes - bounds[text_indices]
        starts = np.maximum(anchors - left, 0)
        last_starts = word_counts[text_indices] - matching.passage_words
        ends = np.minimum(anchors + right + 1 - span, last_starts) + 1
        columns = (hashes[nodes].view(np.int64), text_indices, anchors, starts, ends)
        has_passages = starts < ends
        windows_by_hash.append(
            _merge_adjacent_windows(*(column[has_passages] for column in columns))
        )
    windows = np.concatenate(windows_by_hash, axis=1)
    return windows.take(stable_argsort(windows[1]), axis=1)


def _merge_adjacent_windows(
    min_hashes: np.ndarray,
    text_indices: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    bounds = np.append(
        np.flatnonzero(run_start_mask(min_hashes) | run_start_mask(text_indices)),
        len(text_indices),
    )
    first_values = [
        column[bounds[:-1]] for column in (min_hashes, text_indices, anchors, starts)
    ]
    return np.stack([*first_values, ends[bounds[1:] - 1]])


def _wide_subtrees(
    values: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Cartesian tree nodes covering at least `span` values, with left and right extents.

    A subtree ends before the nearest smaller value; on ties, the first value is the ancestor.
    Only the minimum of some passage can have a wide enough subtree, and any value that bounds that
    subtree within one passage length is also such a minimum. These nodes therefore only need to be
    compared with each other, so a degenerate tree costs no more than a balanced one.
    """
    max_extent = span - 1
    padding = np.full(max_extent, np.iinfo(values.dtype).max, values.dtype)
    minima = _sliding_extreme(
        np.minimum, np.concatenate([padding, values, padding]), span
    )
    nodes = np.flatnonzero(_sliding_extreme(np.maximum, minima, span) == values)
    node_values, (left, right) = values[nodes], np.full((2, len(nodes)), max_extent)
    left[1:] = np.minimum(
        np.diff(nodes) - 1 + max_extent * (node_values[:-1] > node_values[1:]),
        max_extent,
    )
    run_starts = np.flatnonzero(run_start_mask(node_values))
    next_run = np.repeat(run_starts[1:], np.diff(run_starts))
    before_last_run = slice(len(next_run))
    gaps = nodes[next_run] - nodes[before_last_run] - 1
    right[before_last_run] = np.minimum(
        gaps + max_extent * (node_values[next_run] > node_values[before_last_run]),
        max_extent,
    )
    is_wide = left + right >= max_extent
    return nodes[is_wide], left[is_wide], right[is_wide]


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over `span` consecutive values."""
    width = 1
    while step := min(width, span - width):
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values

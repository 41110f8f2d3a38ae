"""Verify candidate passages by comparing their shingles with those of their source excerpts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoplake.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    segment_ids,
    pack_sequences,
    concat_ranges,
    segment_reduce,
    to_struct_lists,
    merge_intervals,
)
from shoplake.llm.compact_windows import MatchConfig, shingle_hashes
from shoplake.llm.long_passages import Segment, find_similar_passages
from shoplake.llm.tasks import Columns
from shoplake.llm.words import split_and_hash

MATCHES_SCHEMA = """
    doc_id long,
    text_hash long,
    matches array<struct<
        start: long, end: long, source_id: long, source_start: long, source_end: long,
        similarity: double, as_whole: boolean
    >>
"""
CHECKED_SCHEMA = f"""
    {MATCHES_SCHEMA},
    unsettled array<struct<start: long, first_shingle: long, all_shingles: long>>,
    regions array<struct<start: long, size: long, shingles: binary, is_open: binary>>
"""

_PAIR_BATCH_SIZE = 10_000


def check_passages(batch: pa.RecordBatch, matching: MatchConfig) -> Columns:
    """Verify each text's `candidates` and hash the `suspects` that remain unresolved.

    Both columns hold ranges of passage start positions. A candidate also has a `source_id`, the
    `shift` from its word positions to the source's, and a source `excerpt` starting at word
    `excerpt_start`. Consecutive matching passages are merged into one match with their minimum
    similarity. A match resolves a passage only if every identical passage is guaranteed to have the
    same candidate. If unmatched words remain, longer passages in the candidate ranges are verified
    as a unit and flagged `as_whole`.

    Each text's `regions`, also ranges, are returned with their shingles and a mask of unmatched words.
    """
    candidates = _Ranges(batch["candidates"])
    suspects = _Ranges(batch["suspects"])
    passages = _Passages(
        [*batch["text"].to_pylist(), *candidates.field("excerpt")], matching
    )

    candidate_idx, starts = candidates.each_start()
    texts = candidates.texts[candidate_idx]
    source_starts = starts + candidates.field("shift")[candidate_idx]
    excerpt_offsets = source_starts - candidates.field("excerpt_start")[candidate_idx]
    similarity = passages.similarity(
        texts, starts, len(batch) + candidate_idx, excerpt_offsets
    )
    matched = np.flatnonzero(similarity >= matching.similarity)
    # Gaps and islands: index minus rank is constant within a run of consecutive starts.
    is_new_run = run_start_mask(candidate_idx[matched]) | run_start_mask(
        matched - np.arange(len(matched))
    )
    run_bounds = np.append(np.flatnonzero(is_new_run), len(matched))
    first = matched[run_bounds[:-1]]
    last = matched[run_bounds[1:] - 1]
    match_cols = {
        "text": texts[first],
        "start": starts[first],
        "end": starts[last] + matching.passage_words,
        "source_id": candidates.field("source_id")[candidate_idx[first]],
        "source_start": source_starts[first],
        "source_end": source_starts[last] + matching.passage_words,
        "similarity": segment_reduce(similarity[matched], run_bounds, np.minimum),
        "as_whole": np.zeros(len(first), bool),
    }
    is_unmatched = np.ones(len(passages.shingles), bool)
    match_positions = passages.bounds[match_cols["text"]] + match_cols["start"]
    is_unmatched[
        concat_ranges(match_positions, match_cols["end"] - match_cols["start"])
    ] = False
    if long_matches := list(
        _find_long_matches(candidates, passages, len(batch), is_unmatched, matching)
    ):
        match_cols = {
            col: np.append(match_cols[col], [row[col] for row in long_matches])
            for col in match_cols
        }
    order = np.argsort(match_cols["text"], kind="stable")
    match_cols = {col: values[order] for col, values in match_cols.items()}
    matches = to_struct_lists(match_cols.pop("text"), len(batch), **match_cols)

    is_unresolved = np.zeros(len(passages.shingles), bool)
    suspect_idx, suspect_starts = suspects.each_start()
    is_unresolved[passages.locate(suspects.texts[suspect_idx], suspect_starts)] = True
    resolved = matched[~candidates.field("has_joined")[candidate_idx[matched]]]
    is_unresolved[passages.locate(texts[resolved], starts[resolved])] = False
    positions = np.flatnonzero(is_unresolved)
    unresolved_texts = np.searchsorted(passages.bounds, positions, side="right") - 1
    unresolved = to_struct_lists(
        unresolved_texts,
        len(batch),
        start=positions - passages.bounds[unresolved_texts],
        first_shingle=passages.shingles[positions].view(np.int64),
        all_shingles=passages.digests(positions).view(np.int64),
    )
    key_cols = {col: batch[col] for col in ("doc_id", "text_hash")}
    regions = _regions_with_shingles(
        _Ranges(batch["regions"]), passages, len(batch), is_unmatched, matching
    )
    return key_cols | {"matches": matches, "unsettled": unresolved, "regions": regions}


class _Ranges:
    """A flattened column of per-text lists of structs with `start` and `end` fields."""

    def __init__(self, column: pa.ListArray):
        self._structs = column.flatten()
        self.texts = segment_ids(lengths_to_bounds(column.value_lengths().to_numpy()))

    def field(self, name: str) -> np.ndarray:
        """Return the values of one field across all structs."""
        return self._structs.field(name).to_numpy(zero_copy_only=False)

    def each_start(self) -> tuple[np.ndarray, np.ndarray]:
        """Explode the ranges into parallel arrays of range indices and positions."""
        lengths = self.field("end") - self.field("start")
        return segment_ids(lengths_to_bounds(lengths)), concat_ranges(
            self.field("start"), lengths
        )


class _Passages:
    """The concatenated shingles of several texts, indexed by global position."""

    def __init__(self, texts: list[bytes], matching: MatchConfig):
        words = split_and_hash(texts)
        self.bounds = words.bounds
        self.shingles = shingle_hashes(words, matching.shingle_words)
        self._last_starts = np.diff(words.bounds) - matching.passage_words
        self._sums = np.cumsum(np.pad(self.shingles, (1, 0)))
        self._matching = matching

    def locate(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the global positions of the passages that lie within their text's bounds."""
        return (self.bounds[texts] + starts)[self._exist(texts, starts)]

    def shingles_of(self, text_idx: int) -> np.ndarray:
        """Return all shingles of one text."""
        start, end = self.bounds[text_idx : text_idx + 2]
        return self.shingles[start : max(start, end - self._matching.shingle_words + 1)]

    def digests(self, positions: np.ndarray) -> np.ndarray:
        """Return a hash of each passage's shingles."""
        return (
            self._sums[positions + self._matching.passage_shingles]
            - self._sums[positions]
        )

    def similarity(
        self,
        texts: np.ndarray,
        starts: np.ndarray,
        sources: np.ndarray,
        source_starts: np.ndarray,
    ) -> np.ndarray:
        """Compute the Jaccard similarity of each passage and its source passage.

        The result is zero unless the passage's first and last shingles occur near the same positions
        in the source. Otherwise a match would extend into adjacent words that are not duplicated.
        """
        result = np.zeros(len(starts))
        valid_idx = np.flatnonzero(
            self._exist(texts, starts) & self._exist(sources, source_starts)
        )
        text_pos = self.bounds[texts] + starts
        source_pos = self.bounds[sources] + source_starts
        result[valid_idx] = self.digests(text_pos[valid_idx]) == self.digests(
            source_pos[valid_idx]
        )
        differing_idx = valid_idx[result[valid_idx] == 0]
        for idx in np.array_split(
            differing_idx, len(differing_idx) // _PAIR_BATCH_SIZE + 1
        ):
            for offset in (0, self._matching.passage_shingles - 1):
                idx = idx[
                    self._occurs_near(
                        text_pos[idx] + offset, source_pos[idx] + offset, sources[idx]
                    )
                ]
            if len(idx):
                result[idx] = self._jaccard(text_pos[idx], source_pos[idx])
        return result

    def _exist(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (starts >= 0) & (starts <= self._last_starts[texts])

    def _occurs_near(
        self, text_pos: np.ndarray, source_pos: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        radius = self._matching.shingle_words
        occurs = self.shingles[text_pos] == self.shingles[source_pos]
        mismatched = np.flatnonzero(~occurs)
        text_pos = text_pos[mismatched]
        source_pos = source_pos[mismatched]
        sources = sources[mismatched]
        first = self.bounds[sources, None]
        last = self.bounds[sources + 1, None] - radius
        nearby_pos = np.clip(
            source_pos[:, None] + np.arange(-radius, radius + 1), first, last
        )
        occurs[mismatched] = (
            self.shingles[nearby_pos] == self.shingles[text_pos, None]
        ).any(axis=1)
        return occurs

    def _jaccard(self, text_pos: np.ndarray, source_pos: np.ndarray) -> np.ndarray:
        """Compute Jaccard similarity with one sort, using each hash's low bit as a text/source tag."""
        passages = sliding_window_view(self.shingles, self._matching.passage_shingles)
        tagged_hashes = np.hstack(
            [passages[text_pos] & ~np.uint64(1), passages[source_pos] | 1]
        )
        tagged_hashes.sort()
        adjacent_xor = tagged_hashes[:, 1:] ^ tagged_hashes[:, :-1]
        intersection_size = np.count_nonzero(adjacent_xor == 1, axis=1)
        return intersection_size / (1 + np.count_nonzero(adjacent_xor > 1, axis=1))


def _regions_with_shingles(
    regions: _Ranges,
    passages: _Passages,
    n_texts: int,
    is_unmatched: np.ndarray,
    matching: MatchConfig,
) -> pa.Array:
    region_idx, passage_starts = regions.each_start()
    positions = np.sort(passages.locate(regions.texts[region_idx], passage_starts))
    starts, ends = merge_intervals(positions, positions + matching.passage_words)
    n_words = ends - starts
    sizes = ends - starts - matching.shingle_words + 1
    texts = np.searchsorted(passages.bounds, starts, side="right") - 1
    return to_struct_lists(
        texts,
        n_texts,
        start=starts - passages.bounds[texts],
        size=sizes,
        shingles=pack_sequences(
            passages.shingles[concat_ranges(starts, sizes)], lengths_to_bounds(sizes)
        ),
        is_open=pack_sequences(
            is_unmatched[concat_ranges(starts, n_words)], lengths_to_bounds(n_words)
        ),
    )


def _find_long_matches(
    candidates: _Ranges,
    passages: _Passages,
    n_texts: int,
    is_unmatched: np.ndarray,
    matching: MatchConfig,
) -> Iterator[dict]:
    starts, ends, shifts, source_ids = map(
        candidates.field, ("start", "end", "shift", "source_id")
    )
    for indices, source in _reassemble_excerpts(candidates, passages, n_texts):
        text_idx = candidates.texts[indices[0]]
        start = max(0, min(starts[indices]) - matching.shingle_words)
        end = max(ends[indices]) + matching.passage_words
        segment = Segment(start, passages.shingles_of(text_idx)[start:end])
        word_mask = is_unmatched[passages.bounds[text_idx] + start :][
            : end - start + matching.shingle_words
        ]
        for match in find_similar_passages(
            segment, source, shifts[indices], word_mask, matching
        ):
            yield match | {"text": text_idx, "source_id": source_ids[indices[0]]}


def _reassemble_excerpts(
    candidates: _Ranges, passages: _Passages, n_texts: int
) -> Iterator[tuple[list[int], Segment]]:
    """Merge excerpts split across pages and shifts, yielding (candidate indices, merged excerpt)."""
    keys = (
        candidates.texts,
        *map(candidates.field, ("source_id", "source_hash", "excerpt_start")),
    )
    sorted_candidates = sorted(
        zip(*(key.tolist() for key in keys), range(len(candidates.texts)))
    )
    indices = []
    chunks = []
    current_key = None
    merged_start = 0
    merged_end = 0
    for *group_key, start, candidate_idx in sorted_candidates:
        if group_key != current_key or start > merged_end:
            if indices:
                yield indices, Segment(merged_start, np.concatenate(chunks))
            indices = []
            chunks = []
            current_key = group_key
            merged_start = start
            merged_end = start
        indices.append(candidate_idx)
        chunks.append(
            passages.shingles_of(n_texts + candidate_idx)[merged_end - start :]
        )
        merged_end += len(chunks[-1])
    if indices:
        yield indices, Segment(merged_start, np.concatenate(chunks))

"""Find near-duplicate passages of at least the minimum length between two shingle segments.

A few adjacent edits can push every minimum-length passage around them below the threshold while
barely affecting a longer one. Each range from one shared run to a later one is scored as a whole.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from shoplake.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    repeat_distances,
)
from shoplake.llm.compact_windows import MatchConfig

_FEW_RUNS = 64
_PAIR_BATCH_SIZE = 30_000
_EPSILON = 1e-6


class Segment(NamedTuple):
    """Consecutive `shingles` of a text, beginning at word position `start`."""

    start: int
    shingles: np.ndarray


def find_similar_passages(
    target: Segment,
    source: Segment,
    shifts: Iterable[int],
    is_open: np.ndarray,
    matching: MatchConfig,
) -> Iterator[dict]:
    """Yield passages of `target` that have a near-duplicate in `source` and an unmatched word.

    Passages start and end with a shared shingle. `is_open` flags the unmatched words of `target`
    and is cleared in place for each passage found. If a shingle occurs more than once in the
    source, `shifts` (offsets from target to source word positions) select the occurrences to align.
    """
    min_shingles = matching.passage_shingles
    tail_words = matching.shingle_words - 1
    if not len(source.shingles) or not is_open.any():
        return
    source_order = source.shingles.argsort()
    target_order = target.shingles.argsort()
    sorted_source = source.shingles[source_order]
    sorted_target = target.shingles[target_order]
    indices = sorted_source[:-1].searchsorted(sorted_target)
    source_positions = np.empty_like(target_order)
    source_positions[target_order] = np.where(
        sorted_source[indices] == sorted_target, source_order[indices], -1
    )
    shared_positions = np.flatnonzero(source_positions >= 0)
    if (
        not len(shared_positions)
        or shared_positions[-1] - shared_positions[0] + 1 < min_shingles
    ):
        return
    if not is_open[shared_positions[0] : shared_positions[-1] + 1 + tail_words].any():
        return

    runs = _aligned_runs(shared_positions, source_positions[shared_positions]).T
    if (
        len(runs) <= _FEW_RUNS
        and run_start_mask(sorted_source).all()
        and run_start_mask(sorted_target).all()
    ):
        matches = _match_by_lengths(runs.tolist(), is_open, matching)
    else:
        matches = _match_by_sets(
            target, source, shared_positions, shifts, is_open, matching
        )
    for start, end, source_start, source_end, similarity in matches:
        yield {
            "start": int(target.start + start),
            "end": int(target.start + end + tail_words),
            "source_start": int(source.start + source_start),
            "source_end": int(source.start + source_end + tail_words),
            "similarity": similarity,
            "as_whole": True,
        }


def _match_by_lengths(
    runs: list[list[int]], is_open: np.ndarray, matching: MatchConfig
) -> Iterator[tuple]:
    """Fast path for `_match_by_sets`: with no duplicates on either side, lengths equal set sizes."""
    tail_words = matching.shingle_words - 1
    threshold = matching.similarity
    shared_cumsum = [0, *accumulate(end - start for start, end, _, _ in runs)]
    for first, (start, _, source_start, _) in enumerate(runs):
        if not is_open[start : runs[-1][1] + tail_words].any():
            return
        for last in reversed(range(first, len(runs))):
            _, end, _, source_end = runs[last]
            if end - start < matching.passage_shingles:
                break
            total = end - start + source_end - source_start
            max_shared = shared_cumsum[last + 1] - shared_cumsum[first]
            if (
                source_end <= source_start
                or max_shared < threshold * (total - max_shared) - _EPSILON
            ):
                continue
            if not is_open[start : end + tail_words].any():
                break
            runs_in_range = runs[first : last + 1]
            n_shared = sum(
                hi - lo
                for _, _, lo, hi in runs_in_range
                if source_start <= lo < source_end
            )
            if (similarity := n_shared / (total - n_shared)) >= threshold:
                is_open[start : end + tail_words] = False
                yield start, end, source_start, source_end, similarity
                break


def _match_by_sets(
    target: Segment,
    source: Segment,
    shared_positions: np.ndarray,
    shifts: Iterable[int],
    is_open: np.ndarray,
    matching: MatchConfig,
) -> Iterator[tuple]:
    """Yield both ranges and the similarity of each run's longest match that covers unmatched words."""
    min_shingles = matching.passage_shingles
    tail_words = matching.shingle_words - 1
    codes = group_by_key(np.concatenate([target.shingles, source.shingles])).index
    target_codes = codes[: len(target.shingles)]
    source_codes = codes[len(target.shingles) :]
    encoded_target = _EncodedSegment(target_codes, source_codes, min_shingles)
    encoded_source = _EncodedSegment(source_codes, target_codes, min_shingles)
    offsets = {shift + target.start - source.start for shift in set(shifts)}
    runs = _runs(shared_positions, target_codes, source_codes, offsets)
    open_cumsum = lengths_to_bounds(is_open)
    for start, source_start, ends, source_ends in _candidate_ranges(
        runs, encoded_target, encoded_source, open_cumsum, matching
    ):
        if open_cumsum[shared_positions[-1] + 1 + tail_words] == open_cumsum[start]:
            return
        has_open = open_cumsum[ends + tail_words] > open_cumsum[start]
        if not has_open.any():
            continue
        ends = ends[has_open]
        source_ends = source_ends[has_open]
        longest_first = np.lexsort((-source_ends, -ends))
        ends = ends[longest_first]
        source_ends = source_ends[longest_first]
        prefix_sets = (
            *encoded_target.distinct(start, ends),
            *encoded_source.distinct(source_start, source_ends),
        )
        if match := _first_similar_prefixes(*prefix_sets, matching.similarity):
            match_idx, similarity = match
            is_open[start : ends[match_idx] + tail_words] = False
            open_cumsum = lengths_to_bounds(is_open)
            yield start, ends[match_idx], source_start, source_ends[
                match_idx
            ], similarity


def tallies(
    is_shared: np.ndarray, distances: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return prefix sums (from, to, lacking) that bound the distinct shingle counts of any range.

    At most `to[end] - from[start]` are shared, and at least `lacking[end] - lacking[start]` are not.
    A repeat within `max_distance` counts only in ranges that start between the two occurrences.
    """
    is_repeat = is_shared & (distances > 0) & (distances <= max_distance)
    has_repeat = np.zeros_like(is_shared)
    has_repeat[np.flatnonzero(is_repeat) - distances[is_repeat]] = True
    masks = (
        is_shared & ~has_repeat,
        is_shared & ~is_repeat,
        ~is_shared & (distances == 0),
    )
    counts = np.zeros((len(masks), len(is_shared) + 1), np.int64)
    counts[:, 1:] = masks
    return tuple(counts.cumsum(axis=1, out=counts))


class _EncodedSegment:
    """A segment's shingles, dictionary-encoded together with those of the segment it is compared to."""

    def __init__(self, codes: np.ndarray, other_codes: np.ndarray, min_shingles: int):
        distances = repeat_distances(codes)
        self._codes = codes
        self._previous = np.where(distances, np.arange(len(codes)) - distances, -1)
        in_other = np.zeros(len(codes) + len(other_codes), bool)
        in_other[other_codes] = True
        self._from, self._to, self._lacking = tallies(
            in_other[codes], distances, min_shingles
        )

    def counts(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix sums of shared and unshared shingles at `starts` and `ends`."""
        shared = np.stack([self._from[starts], self._to[ends]])
        return shared, np.stack([self._lacking[starts], self._lacking[ends]])

    def distinct(self, start: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles in order of first occurrence, and their count up to each end."""
        first_positions = start + np.flatnonzero(
            self._previous[start : ends.max()] < start
        )
        return self._codes[first_positions], np.searchsorted(first_positions, ends)


def _candidate_ranges(
    runs: np.ndarray,
    target: _EncodedSegment,
    source: _EncodedSegment,
    open_cumsum: np.ndarray,
    matching: MatchConfig,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield both starts and the candidate ends of each run that may begin a match for unmatched words.

    Each side's prefix sums bound the similarity and are additive across runs.
    """
    starts, ends, source_starts, source_ends = runs
    threshold = matching.similarity
    tail_words = matching.shingle_words - 1
    target_shared, target_only = target.counts(starts, ends)
    source_shared, source_only = source.counts(source_starts, source_ends)
    start_scores, end_scores = (1 - threshold) * target_shared - threshold * (
        target_only + source_only
    )
    source_start_scores, source_end_scores = (
        1 - threshold
    ) * source_shared - threshold * (target_only + source_only)
    min_open_ends = (
        open_cumsum.searchsorted(open_cumsum[starts], side="right") - tail_words
    )
    min_ends = np.maximum(starts + matching.passage_shingles, min_open_ends)
    run_indices = np.arange(len(starts))
    batch_size = _PAIR_BATCH_SIZE // len(starts) + 1
    for batch_start in range(0, len(starts), batch_size):
        first = run_indices[batch_start : batch_start + batch_size, None]
        last = slice(batch_start, None)
        is_candidate = source_starts[last] > source_starts[first]
        is_candidate &= source_ends[last] > source_ends[first]
        np.fill_diagonal(is_candidate, True)
        is_candidate &= ends[last] >= min_ends[first]
        is_candidate &= end_scores[last] >= start_scores[first] - _EPSILON
        is_candidate &= source_end_scores[last] >= source_start_scores[first] - _EPSILON
        for run in batch_start + np.flatnonzero(is_candidate.any(axis=1)):
            end_runs = batch_start + np.flatnonzero(is_candidate[run - batch_start])
            yield starts[run], source_starts[run], ends[end_runs], source_ends[end_runs]


def _first_similar_prefixes(
    target: np.ndarray,
    n_target: np.ndarray,
    source: np.ndarray,
    n_source: np.ndarray,
    threshold: float,
) -> tuple[int, float] | None:
    """Return the index and Jaccard similarity of the first prefix pair to meet `threshold`, if any."""
    rank_by_code = np.full(max(target.max(), source.max()) + 1, len(source))
    rank_by_code[source] = np.arange(len(source))
    ranks = rank_by_code[target]
    totals = n_target + n_source
    in_source = lengths_to_bounds(ranks < len(source))[n_target]
    in_target = np.sort(ranks).searchsorted(n_source)
    max_shared = np.minimum(in_source, in_target)
    candidates = np.flatnonzero(max_shared / (totals - max_shared) >= threshold)
    while len(candidates):
        pair = candidates[0]
        n_shared = np.count_nonzero(ranks[: n_target[pair]] < n_source[pair])
        if (similarity := n_shared / (totals[pair] - n_shared)) >= threshold:
            return pair, float(similarity)
        candidates = candidates[
            (n_target[candidates] != n_target[pair])
            | (n_source[candidates] != n_source[pair])
        ]
    return None


def _runs(
    shared_positions: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    offsets: set[int],
) -> np.ndarray:
    """Return the sorted runs of shared shingles as target starts and ends, then source starts and ends."""
    size = len(source)
    codes = target[shared_positions]
    keys = np.sort(source * size + np.arange(size))
    base_keys = codes * size
    bounds = lengths_to_bounds(np.bincount(source))
    first, last = bounds[codes], bounds[codes + 1] - 1
    if (first == last).all():
        return _aligned_runs(shared_positions, keys[first] - base_keys)
    runs = set()
    for offset in offsets:
        expected = base_keys + shared_positions + offset
        right_idx = np.clip(np.searchsorted(keys, expected), first, last)
        left = keys[np.maximum(right_idx - 1, first)]
        right = keys[right_idx]
        source_positions = (
            np.where(expected - left < right - expected, left, right) - base_keys
        )
        runs.update(
            zip(
                *_aligned_runs(shared_positions, source_positions).tolist(), strict=True
            )
        )
    return np.array(sorted(runs)).T


def _aligned_runs(positions: np.ndarray, source_positions: np.ndarray) -> np.ndarray:
    """Return the target and source bounds of runs whose positions are consecutive on both sides."""
    is_break = np.ones(len(positions) + 1, bool)
    is_break[1:-1] = (positions[1:] - positions[:-1] != 1) | (
        source_positions[1:] - source_positions[:-1] != 1
    )
    breaks = np.flatnonzero(is_break)
    first, last = breaks[:-1], breaks[1:] - 1
    return np.array(
        [
            positions[first],
            positions[last] + 1,
            source_positions[first],
            source_positions[last] + 1,
        ]
    )

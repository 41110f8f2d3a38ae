"""Compare passages left unmatched by their first candidates against all earlier candidates.

Variants of a passage collide pairwise, and one row per pair would make the shuffle too large.
Instead, segments with open (unmatched) words are partitioned into blocks by family, each source is
replicated once to every block it shares a probe with, and pairs are generated inside the tasks.
Blocks with many sources are split into parts. If the replicated data is larger than the segments
themselves, the blocks are processed in several passes to limit disk usage.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.llm import documents
from shoplake.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    concat_bytes,
    segment_ids,
    concat_ranges,
    stable_argsort,
)
from shoplake.llm.compact_windows import MatchConfig, compute_windows
from shoplake.llm.long_passages import Segment, find_similar_passages
from shoplake.llm.passage_checks import MATCHES_SCHEMA
from shoplake.llm.shared_stretches import find_shared_spans
from shoplake.llm.source_excerpts import source_excerpts
from shoplake.llm.tasks import store
from shoplake.sources.scratch import run_with_cleanup

_BLOCK_BYTES = 512 << 10
_PART_BYTES = 2 << 20
_LEAST_TURN_BYTES = 256 << 20
_SHINGLE_BYTES = 8
_EPSILON = 1e-6
_SLACK = 0.01
_HOLDER_BITS = 32
# Sentinel that is not adjacent to any valid position, so it never extends a run.
_NOT_FOUND = -2


def find_additional_matches(regions: DataFrame, matching: MatchConfig) -> DataFrame:
    """Find matches for the words in `regions` that are still unmatched.

    Every earlier segment is a candidate source, even if it is already matched. Identical sources
    are deduplicated to the first occurrence, so a passage with many copies is compared once.
    """
    spark = regions.sparkSession
    segments = run_with_cleanup(
        spark, partial(_deduplicate_segments, regions, matching)
    )
    targets = _assign_blocks(segments.where("has_open"))
    sources = run_with_cleanup(
        spark, partial(source_excerpts, targets, segments, matching)
    )
    sources = sources.withColumn("block", explode("blocks")).drop("blocks")
    block_sizes = sources.groupBy("block").agg(F.sum("size").alias("size"))
    block_sizes = block_sizes.withColumn(
        "parts", ceil(col("size") * _SHINGLE_BYTES / _PART_BYTES)
    )
    part_counts = documents.broadcast_if_small(block_sizes.drop("size"))
    sources = sources.join(part_counts, "block").withColumn(
        "part", pmod("digest", "parts")
    )
    targets = targets.join(part_counts, "block").withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )

    shuffle_bytes = _total_shingle_bytes(
        targets.select("size").union(sources.select("size"))
    )
    n_passes = math.ceil(
        shuffle_bytes / max(_total_shingle_bytes(segments), _LEAST_TURN_BYTES)
    )
    pass_filters = (
        pmod(xxhash64("block", "part"), lit(n_passes)) == i for i in range(n_passes)
    )
    match_dfs = (
        _verify_candidates(targets.where(in_pass), sources.where(in_pass), matching)
        for in_pass in pass_filters
    )
    return reduce(DataFrame.unionByName, match_dfs)


def _deduplicate_segments(regions: DataFrame, matching: MatchConfig) -> DataFrame:
    """Keep all segments with unmatched words, and the first of the remaining ones per digest."""
    segments = find_shared_spans(regions, matching)
    sort_key = struct("doc_id", "text_hash", "start")
    by_digest = segments.where("NOT has_open").groupBy("digest")
    deduplicated = by_digest.agg(
        min_by(struct(*segments.columns), sort_key).alias("first")
    )
    return store(
        deduplicated.select("first.*").union(segments.where("has_open")), "distinct"
    )


def _total_shingle_bytes(segments: DataFrame) -> int:
    """Return the total size of the shingles in bytes. The result is never zero."""
    return (segments.agg(F.sum("size")).first()[0] or 1) * _SHINGLE_BYTES


def _assign_blocks(targets: DataFrame) -> DataFrame:
    """Assign each segment a `block`, salting each family across only as many blocks as it needs."""
    blocks_needed = ceil(F.sum("size") * _SHINGLE_BYTES / _BLOCK_BYTES).alias("filled")
    large_families = documents.broadcast_if_small(
        targets.groupBy("family").agg(blocks_needed).where("filled > 1")
    )
    salt = pmod(xxhash64("doc_id", "text_hash", "start"), coalesce("filled", lit(1)))
    block = pmod(
        F.hash("family") + salt,
        lit(math.ceil(_total_shingle_bytes(targets) / _BLOCK_BYTES)),
    )
    assigned = targets.join(large_families, "family", "left").withColumn("block", block)
    return store(assigned.drop("family", "filled", "digest", "has_open"), "open")


def _verify_candidates(
    targets: DataFrame, sources: DataFrame, matching: MatchConfig
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(MATCHES_SCHEMA))
    targets, sources = (
        df.drop("parts").groupBy("block", "part") for df in (targets, sources)
    )
    verified = targets.cogroup(sources).applyInArrow(
        lambda rows, source_rows: pa.Table.from_pylist(
            _compare_segments(rows, source_rows, matching), schema
        ),
        MATCHES_SCHEMA,
    )
    return store(verified.select("doc_id", "text_hash", inline("matches")), "further")


def _compare_segments(
    targets: pa.Table, sources: pa.Table, matching: MatchConfig
) -> list[dict]:
    if not len(sources):
        return []
    hashes, target_idx, anchors, starts, ends = _segment_windows(targets, matching)
    n_words = np.asarray(targets["size"]) + matching.shingle_words - 1
    open_cumsum = lengths_to_bounds(concat_bytes(targets["is_open"]))
    word_offsets = lengths_to_bounds(n_words)[target_idx]
    ends = np.minimum(ends - 1 + matching.passage_words, n_words[target_idx])
    has_open = open_cumsum[word_offsets + ends] > open_cumsum[word_offsets + starts]
    splits = target_idx[has_open].searchsorted(np.arange(1, len(targets)))
    windows = np.split(np.stack([hashes[has_open], anchors[has_open]]), splits, axis=1)
    source_index = _SourceIndex(sources, matching)
    return [
        row | {"matches": list(source_index.matches(row, *open_windows))}
        for row, open_windows in zip(targets.to_pylist(), windows, strict=True)
    ]


def _segment_windows(segments: pa.Table, matching: MatchConfig) -> np.ndarray:
    """Compute windows, padding segments shorter than a passage with their last shingle."""
    shingles = concat_bytes(segments["shingles"]).view(np.uint64)
    bounds = lengths_to_bounds(np.asarray(segments["size"]))
    padded_lengths = (
        np.maximum(np.diff(bounds), matching.passage_shingles)
        + matching.shingle_words
        - 1
    )
    indices = np.minimum(
        concat_ranges(bounds[:-1], padded_lengths),
        np.repeat(bounds[1:] - 1, padded_lengths),
    )
    return compute_windows(
        shingles[indices], lengths_to_bounds(padded_lengths), matching
    )


class _SourceIndex:
    """Source segments in document order, with inverted indexes on their windows and shingles."""

    def __init__(self, rows: pa.Table, matching: MatchConfig):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        )
        self._matching = matching
        self._ids = np.asarray(rows["doc_id"])
        self._starts = np.asarray(rows["start"])
        self._shingles = concat_bytes(rows["shingles"]).view(np.uint64)
        self._sizes = np.asarray(rows["size"])
        self._bounds = lengths_to_bounds(self._sizes)
        self._distinct, _, self._codes = group_by_key(self._shingles)
        self._codes_of = [
            self._codes[start:end] for start, end in pairwise(self._bounds.tolist())
        ]
        self._own_places = np.full(len(self._distinct), _NOT_FOUND, np.int32)
        postings = np.sort(self._codes << _HOLDER_BITS | segment_ids(self._bounds))
        postings = postings[run_start_mask(postings)]
        codes = postings >> _HOLDER_BITS
        self._code_holders = postings & (1 << _HOLDER_BITS) - 1
        self._code_bounds = lengths_to_bounds(np.bincount(codes))
        self._repeats_itself = np.bincount(self._code_holders) < self._sizes
        hashes, window_sources, anchors, _, _ = _segment_windows(rows, matching)
        order = stable_argsort(hashes.view(np.uint64))
        self._hashes = hashes.view(np.uint64)[order]
        self._holders = window_sources[order]
        self._anchors = anchors[order]

    def matches(
        self, row: dict, hashes: np.ndarray, anchors: np.ndarray
    ) -> Iterator[dict]:
        """Yield matches from earlier sources with a probe and enough open-window hash collisions.

        A source is compared only if it could match words that are still unmatched.
        """
        target = Segment(row["start"], np.frombuffer(row["shingles"], np.uint64))
        is_open = np.frombuffer(row["is_open"], bool).copy()
        hit_starts = self._hashes.searchsorted(hashes.view(np.uint64))
        hit_counts = (
            self._hashes.searchsorted(hashes.view(np.uint64), side="right") - hit_starts
        )
        hits = concat_ranges(hit_starts, hit_counts)
        hit_sources = self._holders[hits]
        offsets = self._anchors[hits] - np.repeat(anchors, hit_counts)
        collisions = np.bincount(hit_sources)[: self._ids.searchsorted(row["doc_id"])]
        candidates = np.flatnonzero(collisions >= self._matching.min_shared)
        if not len(candidates):
            return
        shared_positions, codes = self._known(target.shingles)
        probes = codes[np.frombuffer(row["is_probe"], bool)[shared_positions]]
        candidates = candidates[self._hold_any(probes)[candidates]]
        last_compared = None
        for source_idx, start, end in self._prospects(
            target.shingles, shared_positions, codes, candidates, is_open
        ):
            if source_idx == last_compared or not is_open[start:end].any():
                continue
            last_compared = source_idx
            shingles = self._shingles[
                self._bounds[source_idx] : self._bounds[source_idx + 1]
            ]
            source = Segment(self._starts[source_idx], shingles)
            shifts = (
                offsets[hit_sources == source_idx] + source.start - target.start
            ).tolist()
            for match in find_similar_passages(
                target, source, shifts, is_open, self._matching
            ):
                yield match | {"source_id": self._ids[source_idx]}

    def _known(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and codes of the shingles that occur in any source."""
        codes = np.minimum(
            self._distinct.searchsorted(shingles), len(self._distinct) - 1
        )
        positions = np.flatnonzero(self._distinct[codes] == shingles)
        return positions, codes[positions]

    def _hold_any(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the sources that contain any of the given shingle codes."""
        codes = np.sort(codes)
        codes = codes[run_start_mask(codes)]
        starts = self._code_bounds[codes]
        mask = np.zeros(len(self._ids), bool)
        mask[
            self._code_holders[
                concat_ranges(starts, self._code_bounds[codes + 1] - starts)
            ]
        ] = True
        return mask

    def _prospects(
        self,
        target_shingles: np.ndarray,
        shared_positions: np.ndarray,
        codes: np.ndarray,
        sources: np.ndarray,
        is_open: np.ndarray,
    ) -> list[tuple]:
        """Return candidate (source, start, end) ranges for unmatched words, sorted by source.

        If neither side has duplicate shingles, lengths and shared counts bound the similarity.
        """
        is_duplicate_free = (
            ~self._repeats_itself[sources]
            & run_start_mask(np.sort(target_shingles)).all()
        )
        candidates = [
            (source_idx, 0, len(is_open))
            for source_idx in sources[~is_duplicate_free].tolist()
        ]
        if not is_duplicate_free.any():
            return candidates
        run_sources, starts, source_starts, lengths = self._runs(
            shared_positions, codes, sources[is_duplicate_free]
        )
        threshold = self._matching.similarity
        tail_words = self._matching.shingle_words - 1
        ends = starts + lengths + tail_words
        open_cumsum = lengths_to_bounds(is_open)
        # The score (intersection size - threshold * union size) is additive across runs.
        start_scores = (1 + threshold) * lengths_to_bounds(lengths)[:-1] - threshold * (
            starts + source_starts
        )
        end_scores = start_scores + (1 - threshold) * lengths + _EPSILON
        # Offset the scores per source so a later source's runs don't leak into the suffix maximum.
        score_offsets = np.cumsum(run_start_mask(run_sources)) * (
            end_scores.max(initial=0) - start_scores.min(initial=0) + 2
        )
        suffix_max = (
            np.maximum.accumulate((end_scores - score_offsets)[::-1])[::-1]
            + score_offsets
            + _SLACK
        )
        first = last = np.flatnonzero(suffix_max >= start_scores)
        has_next = ~np.roll(run_start_mask(run_sources), -1)
        while len(first):
            is_similar = end_scores[last] >= start_scores[first]
            start = starts[first[is_similar]]
            end = ends[last[is_similar]]
            is_long_enough = end - start >= self._matching.passage_words
            is_candidate = is_long_enough & (open_cumsum[end] > open_cumsum[start])
            columns = (run_sources[first[is_similar]], start, end)
            candidates += zip(
                *(column[is_candidate].tolist() for column in columns), strict=True
            )
            first = first[has_next[last]]
            last = last[has_next[last]] + 1
            can_match = suffix_max[last] >= start_scores[first]
            first, last = first[can_match], last[can_match]
        return sorted(candidates)

    def _runs(
        self, shared_positions: np.ndarray, codes: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each shared run's source, target start, start in the concatenated sources and length."""
        bounds = lengths_to_bounds(self._sizes[sources])
        source_codes = np.concatenate(
            [self._codes_of[source_idx] for source_idx in sources.tolist()]
        )
        self._own_places[codes] = shared_positions
        positions = self._own_places.take(source_codes)
        self._own_places[codes] = _NOT_FOUND
        is_break = np.ones(len(positions) + 1, bool)
        is_break[1:-1] = np.diff(positions) != 1
        is_break[bounds] = True
        first_idx = np.flatnonzero(is_break[:-1] & (positions >= 0))
        last_idx = np.flatnonzero(is_break[1:] & (positions >= 0))
        run_sources = sources[bounds.searchsorted(first_idx, side="right") - 1]
        return run_sources, positions[first_idx], first_idx, last_idx - first_idx + 1

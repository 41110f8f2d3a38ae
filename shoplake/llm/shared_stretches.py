"""Prune regions with shared MinHashes to the spans that could contain a near duplicate.

Passages around a common line collide pairwise even if they share nothing else. However, the
similarity of two passages is bounded by the fraction of either one's shingles that occur in another
document. Counting those shingles prunes such pairs before they are generated, with no false
negatives.

The same counts determine which shingles to use as probes when looking up sources. A match is found
through its rarest shared shingle, so a shingle is a probe only where the shingles at least as
frequent are sufficient for a match. A common line surrounded by rarer words has no probes.

Regions are hash-partitioned into blocks. Each block looks up each of its distinct shingles in the
shards only once, so frequent shingles do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shoplake.llm.arrays import (
    Groups,
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    concat_bytes,
    hash_rows,
    segment_ids,
    pack_sequences,
    concat_ranges,
    segment_reduce,
    repeat_distances,
    merge_intervals,
)
from shoplake.llm.compact_windows import MatchConfig
from shoplake.llm.long_passages import tallies
from shoplake.llm.tasks import ship_package, store

SHINGLES_PER_BLOCK = 500_000
RUN_SCHEMA = "block long, shard long, entries binary"

_ROUNDING_TOLERANCE = 0.01
_SHINGLE_STATS_DTYPE = np.dtype(
    [
        ("shingle", np.uint64),
        ("first_id", np.int64),
        ("is_shared", bool),
        ("count", np.float32),
    ]
)
# `frequency` is ceil(log2(occurrence count)).
_LOOKUP_RESULT_DTYPE = np.dtype(
    [("is_shared", bool), ("has_earlier", bool), ("frequency", np.uint8)]
)
_SPAN_SCHEMA = """
    doc_id long, text_hash long, start long, size long, digest long, shingles binary,
    is_open binary, has_open boolean, is_probe binary, family long
"""


def find_shared_spans(regions: DataFrame, matching: MatchConfig) -> DataFrame:
    """Find the spans of each region that share enough shingles with other documents to match.

    Each region has doc_id, text_hash, `start`, `size` packed `shingles`, and a per-word `is_open`
    mask, where open means not yet matched. In an output span, a word stays open only if it is
    outside the text's `cut` spans and enough surrounding shingles occur in earlier documents.
    Each span also has a content `digest`. Any match for its open words shares a shingle flagged in
    `is_probe`, so `has_open` is true only if the span has a probe. Spans that search for the same
    sources tend to have the same `family` key.
    """
    ship_package(regions.sparkSession)
    n_blocks = math.ceil(
        (regions.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_BLOCK
    )
    start = col("start")
    end = col("start") + col("size") + matching.shingle_words - 1
    removed_spans = F.filter(
        "cut", lambda span: (span["start"] < end) & (span["end"] > start)
    )
    block = pmod(xxhash64("doc_id"), lit(n_blocks))
    regions = regions.withColumns({"block": block, "cut": removed_spans})
    by_block = regions.select("block", "doc_id", "size", "shingles").groupBy("block")
    requests = by_block.applyInArrow(
        lambda rows: _build_lookup_requests(rows, n_blocks), RUN_SCHEMA
    )
    responses = store(
        requests.groupBy("shard").applyInArrow(_resolve_lookups, RUN_SCHEMA), "holders"
    )
    cogrouped = regions.groupBy("block").cogroup(responses.groupBy("block"))
    spans = cogrouped.applyInArrow(
        lambda rows, runs: _extract_shared_spans(rows, runs, matching), _SPAN_SCHEMA
    )
    return store(spans, "stretches")


def flatten_shingles(regions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of regions or spans, and the doc_id of each shingle."""
    doc_ids = np.repeat(np.asarray(regions["doc_id"]), np.asarray(regions["size"]))
    return concat_bytes(regions["shingles"]).view(np.uint64), doc_ids


def partition_by_shard(
    block: int, entries: np.ndarray, shingles: np.ndarray, shards: int
) -> pa.Table:
    """Split a block's entries into one packed run per shard. Entries must be sorted by shingle."""
    shard_ids = ((shingles >> 32) * shards >> 32).astype(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(entries))
    block_ids = np.full(len(bounds) - 1, block)
    runs = pack_sequences(entries, bounds)
    return pa.table(
        {"block": block_ids, "shard": shard_ids[bounds[:-1]], "entries": runs}
    )


def compute_repeat_distances(codes: np.ndarray, region_ids: np.ndarray) -> np.ndarray:
    """Return each shingle code's distance to its previous occurrence in the region (0 if none)."""
    positions = np.flatnonzero((np.bincount(codes) > 1)[codes])
    distances = np.zeros_like(codes)
    lags = repeat_distances(
        codes[positions] * (region_ids.max(initial=0) + 1) + region_ids[positions]
    )
    distances[positions] = positions - positions[np.arange(len(positions)) - lags]
    return distances


def find_candidate_source_spans(
    is_shared: np.ndarray,
    is_repeat: np.ndarray,
    region_ids: np.ndarray,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, sizes) of spans with enough shared shingles to be the source of a repeat."""
    # A source can be shorter than the passage that repeats it, by the number of inserted words.
    min_length = math.floor(matching.passage_shingles * matching.similarity)
    return _find_dense_spans(
        is_shared, is_repeat, region_ids, min_length, matching.similarity
    )


def _min_doc_id_per_shingle(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[Groups, np.ndarray]:
    groups = group_by_key(shingles)
    min_doc_ids = doc_ids[groups.first]
    np.minimum.at(min_doc_ids, groups.index, doc_ids)
    return groups, min_doc_ids


def _holders(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document stats per distinct shingle, sorted by shingle, and the inverse index."""
    groups, min_doc_ids = _min_doc_id_per_shingle(shingles, doc_ids)
    stats = np.zeros(len(min_doc_ids), _SHINGLE_STATS_DTYPE)
    stats["shingle"], stats["first_id"] = groups.keys, min_doc_ids
    stats["is_shared"][groups.index[doc_ids > min_doc_ids[groups.index]]] = True
    return stats, groups.index


def _build_lookup_requests(regions: pa.Table, shards: int) -> pa.Table:
    stats, inverse = _holders(*flatten_shingles(regions))
    stats["count"] = np.bincount(inverse)
    return partition_by_shard(
        regions["block"][0].as_py(), stats, stats["shingle"], shards
    )


def _resolve_lookups(runs: pa.Table) -> pa.Table:
    requests = concat_bytes(runs["entries"]).view(_SHINGLE_STATS_DTYPE)
    stats, inverse = _holders(requests["shingle"].copy(), requests["first_id"].copy())
    responses = np.zeros(len(requests), _LOOKUP_RESULT_DTYPE)
    responses["is_shared"] = requests["is_shared"] | stats["is_shared"].take(inverse)
    responses["has_earlier"] = stats["first_id"].take(inverse) < requests["first_id"]
    responses["frequency"] = np.ceil(np.log2(np.bincount(inverse, requests["count"])))[
        inverse
    ]
    bounds = (
        lengths_to_bounds(np.asarray(pc.binary_length(runs["entries"])))
        // _SHINGLE_STATS_DTYPE.itemsize
    )
    return runs.select(["block", "shard"]).append_column(
        "entries", pack_sequences(responses, bounds)
    )


def _extract_shared_spans(
    regions: pa.Table, runs: pa.Table, matching: MatchConfig
) -> pa.Table:
    min_length = matching.passage_shingles
    tail_words = matching.shingle_words - 1
    shingles, doc_ids = flatten_shingles(regions)
    (_, _, inverse), min_doc_ids = _min_doc_id_per_shingle(shingles, doc_ids)
    responses = (
        concat_bytes(runs.sort_by("shard")["entries"])
        .view(_LOOKUP_RESULT_DTYPE)
        .take(inverse)
    )
    in_earlier_doc = responses["has_earlier"] | (doc_ids > min_doc_ids[inverse])
    bounds = lengths_to_bounds(np.asarray(regions["size"]))
    region_ids = segment_ids(bounds)
    is_repeat = compute_repeat_distances(inverse, region_ids) > 0

    word_offsets = np.arange(len(shingles)) + tail_words * region_ids
    starts, sizes = _find_dense_spans(
        in_earlier_doc, is_repeat, region_ids, min_length, matching.similarity
    )
    was_open = _open_word_mask(regions, tail_words)
    is_open = np.zeros_like(was_open)
    candidate_words = concat_ranges(word_offsets[starts], sizes + tail_words)
    is_open[candidate_words] = was_open[candidate_words]

    starts, sizes = find_candidate_source_spans(
        responses["is_shared"], is_repeat, region_ids, matching
    )
    parent_regions = regions.select(["doc_id", "text_hash", "start"]).take(
        region_ids[starts]
    )
    positions = concat_ranges(starts, sizes)
    span_bounds = lengths_to_bounds(sizes)
    shingles = shingles[positions]
    frequencies = (responses["frequency"] * in_earlier_doc)[positions]
    is_open = is_open[concat_ranges(word_offsets[starts], sizes + tail_words)]
    word_bounds = lengths_to_bounds(sizes + tail_words)
    digests = segment_reduce(
        hash_rows(shingles, concat_ranges(np.zeros_like(sizes), sizes)), span_bounds
    )
    is_probe = _select_probes(frequencies, inverse[positions], sizes, is_open, matching)
    return pa.table(
        {
            "doc_id": parent_regions["doc_id"],
            "text_hash": parent_regions["text_hash"],
            "start": np.asarray(parent_regions["start"])
            + starts
            - bounds[region_ids[starts]],
            "size": sizes,
            "digest": digests.view(np.int64),
            "shingles": pack_sequences(shingles, span_bounds),
            "is_open": pack_sequences(is_open, word_bounds),
            "has_open": segment_reduce(is_probe, span_bounds, np.logical_or),
            "is_probe": pack_sequences(is_probe, span_bounds),
            "family": _compute_family_keys(
                shingles, frequencies, is_probe, span_bounds
            ),
        }
    )


def _open_word_mask(regions: pa.Table, tail_words: int) -> np.ndarray:
    is_open = concat_bytes(regions["is_open"]).view(bool).copy()
    n_words = np.asarray(regions["size"]) + tail_words
    removed_spans = regions["cut"].combine_chunks()
    region_ids = segment_ids(
        lengths_to_bounds(np.asarray(removed_spans.value_lengths()))
    )
    endpoints = np.stack(
        [np.asarray(field) for field in removed_spans.flatten().flatten()]
    )
    starts, ends = np.clip(
        endpoints - np.asarray(regions["start"])[region_ids], 0, n_words[region_ids]
    )
    is_open[
        concat_ranges(lengths_to_bounds(n_words)[region_ids] + starts, ends - starts)
    ] = False
    return is_open


def _find_dense_spans(
    is_shared: np.ndarray,
    is_repeat: np.ndarray,
    region_ids: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return merged (starts, sizes) of spans whose shared-shingle fraction meets `threshold`.

    Spans start and end on a shared shingle. Similarity counts each distinct shingle once, so
    further occurrences within a region are never penalized.
    """
    positions = np.flatnonzero(is_shared)
    scores = np.cumsum(is_shared | is_repeat)[positions] - threshold * (positions + 1)
    return _find_nonnegative_spans(
        positions, scores - (1 - threshold), scores, region_ids, min_length
    )


def _find_nonnegative_spans(
    positions: np.ndarray,
    score_before: np.ndarray,
    score_after: np.ndarray,
    region_ids: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of spans between `positions` whose net score change is non-negative."""
    # The penalty for crossing a region boundary exceeds the score any span can gain.
    penalty = region_ids[positions] * (len(region_ids) + 1)
    suffix_max = np.maximum.accumulate((score_after - penalty)[::-1])[::-1]
    required_score = score_before - penalty - _ROUNDING_TOLERANCE
    # A span whose required score is at least that of the previous position's span is nested in it.
    is_start = np.ones(len(positions), bool)
    is_start[1:] = required_score[1:] < required_score[:-1]
    starts = positions[is_start]
    ends = (
        positions[
            np.searchsorted(-suffix_max, -required_score[is_start], side="right") - 1
        ]
        + 1
    )
    is_long_enough = ends - starts >= min_length
    starts, ends = merge_intervals(starts[is_long_enough], ends[is_long_enough])
    return starts, ends - starts


def _select_probes(
    frequencies: np.ndarray,
    codes: np.ndarray,
    sizes: np.ndarray,
    is_open: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Flag shingles that could be the rarest one a match for open words shares with its source.

    Shingles that occur in no earlier document have frequency zero.
    """
    min_length = matching.passage_shingles
    tail_words = matching.shingle_words - 1
    bounds = lengths_to_bounds(sizes)
    open_cumsum = lengths_to_bounds(is_open)
    is_probe = np.zeros(len(frequencies), bool)
    threshold = matching.similarity
    active = np.flatnonzero(np.diff(open_cumsum[lengths_to_bounds(sizes + tail_words)]))
    distances = np.zeros(len(codes), np.int64)
    positions = concat_ranges(bounds[active], sizes[active])
    distances[positions] = compute_repeat_distances(
        codes[positions], np.repeat(active, sizes[active])
    )
    for min_frequency in range(1, int(frequencies.max(initial=0)) + 1):
        positions = concat_ranges(bounds[active], sizes[active])
        span_ids = np.repeat(active, sizes[active])
        is_frequent = frequencies[positions] >= min_frequency
        frequent = np.flatnonzero(is_frequent)
        *counts, n_missing = tallies(is_frequent, distances[positions], min_length)
        score_before, score_after = (
            (1 - threshold) * count - threshold * n_missing for count in counts
        )
        starts, lengths = _find_nonnegative_spans(
            frequent,
            score_before[frequent],
            score_after[frequent + 1],
            span_ids,
            min_length,
        )
        word_starts = positions[starts] + tail_words * span_ids[starts]
        has_open = (
            open_cumsum[word_starts + lengths + tail_words] > open_cumsum[word_starts]
        )
        covered = positions[concat_ranges(starts[has_open], lengths[has_open])]
        is_probe[covered[frequencies[covered] == min_frequency]] = True
        active = np.unique(span_ids[starts[has_open]])
    return is_probe


def _compute_family_keys(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    is_probe: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return each span's smallest shingle with the same frequency as its most frequent probe."""
    max_probe_frequency = segment_reduce(frequencies * is_probe, bounds, np.maximum)[
        segment_ids(bounds)
    ]
    candidates = np.where(
        frequencies == max_probe_frequency,
        shingles.view(np.int64),
        np.iinfo(np.int64).max,
    )
    return segment_reduce(candidates, bounds, np.minimum)

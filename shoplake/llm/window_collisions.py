"""Find passages whose compact windows collide with earlier ones under enough hash functions.

A text has roughly one window per three words, so windows are shuffled as packed binary columns
rather than one row each. Texts are stored in blocks. Each block sends each distinct min-hash to its
shard only once, which avoids skew from hot keys, and gets back only the min-hashes that occur in
multiple documents.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from shoplake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    concat_bytes,
    segment_ids,
    pack_sequences,
    concat_ranges,
    stable_argsort,
)
from shoplake.llm.compact_windows import CACHE_BATCH_BYTES, MatchConfig, compact_windows
from shoplake.llm.tasks import Columns, map_batches, slice_batches, store

_WINDOWS_PER_SHARD = 500_000
_POSITION_BITS = 32
_WINDOW_FIELDS = {
    "min_hash": np.uint64,
    "anchor": np.int32,
    "lead": np.int32,
    "length": np.int32,
}
_WINDOW_SCHEMA = """
    block long, doc_id long, n_windows long, min_hash binary, anchor binary, lead binary,
    length binary
"""
_RANGE_SCHEMA = """
    doc_id long, source_id long, shift int, has_joined boolean, start int, end int,
    is_region boolean
"""
# Summary of a min-hash: its first window, whether it also occurs in another document, and whether
# any of its windows was formed by joining several.
_OCCURRENCE_DTYPE = np.dtype(
    {
        "names": ["min_hash", "doc_id", "anchor", "is_shared", "has_joined"],
        "formats": [np.uint64, np.int64, np.int32, bool, bool],
    }
)
_COLLISION_DTYPE = np.dtype(
    {
        "names": ["source_id", "shift", "has_joined", "start", "end"],
        "formats": [np.int64, np.int32, bool, np.int32, np.int32],
    }
)


def colliding_passages(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return three kinds of half-open ranges [`start`, `end`) of passage start positions.

    - Candidate: for at least `min_shared` hash functions, the first window with the passage's
      min-hash is in document `source_id`. `shift` is the offset to that document's word positions.
    - Suspect: the passage's own window is that first window for fewer than `min_shared` hash
      functions. `source_id` and `shift` are null.
    - Region (`is_region`): for at least `min_shared` hash functions, the min-hash also occurs in
      any other document, even a later one. `source_id` and `shift` are null.

    The shift of a joined window is valid for only some of its passages. When `has_joined` is set
    for a min-hash, identical passages may therefore get different candidates, and no window counts
    as the first.
    """
    pack = partial(_pack_windows, matching=matching, block_size=_WINDOWS_PER_SHARD)
    packed = map_batches(texts, pack, _WINDOW_SCHEMA)
    block_id = xxhash64(spark_partition_id(), "block")
    packed = store(
        packed.filter("n_windows > 0").withColumn("block", block_id), "windows"
    )
    shards = math.ceil(
        (packed.agg(F.sum("n_windows")).first()[0] or 1) / _WINDOWS_PER_SHARD
    )
    cogrouped = packed.groupBy("block").cogroup(
        _find_shared_hashes(packed, shards).groupBy("block")
    )
    collisions = cogrouped.applyInArrow(
        _find_collisions, "doc_id long, collisions binary"
    )
    # Regroup by doc_id, since rows with the same id can be in different blocks.
    by_shard = collisions.groupBy(pmod(xxhash64("doc_id"), lit(shards)))
    ranges = by_shard.applyInArrow(
        lambda rows: _merge_collision_intervals(rows, matching), _RANGE_SCHEMA
    )
    return store(ranges, "ranges")


def _pack_windows(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig, block_size: int
) -> Iterator[Columns]:
    """Pack each text's windows into one binary value per field and assign a task-local block id."""
    window_offset = 0
    for texts in slice_batches(batches, CACHE_BATCH_BYTES):
        window_lists = compact_windows(texts, matching)["windows"]
        windows, bounds = window_lists.flatten(), lengths_to_bounds(
            np.asarray(window_lists.value_lengths())
        )
        fields = {
            name: pack_sequences(np.asarray(windows.field(name)).astype(dtype), bounds)
            for name, dtype in _WINDOW_FIELDS.items()
        }
        block_ids = (window_offset + bounds[:-1]) // block_size
        yield {
            "block": block_ids,
            "doc_id": texts["doc_id"],
            "n_windows": np.diff(bounds),
            **fields,
        }
        window_offset += bounds[-1]


def _unpack_windows(texts: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        concat_bytes(texts[name]).view(dtype) for name, dtype in _WINDOW_FIELDS.items()
    ]


def _find_shared_hashes(packed_windows: DataFrame, shards: int) -> DataFrame:
    """Return corpus-wide occurrence summaries (`sightings`) of each block's shared min-hashes.

    Most min-hashes occur once, and sorting packed runs is much cheaper than aggregating rows.
    """
    split_by_shard = partial(_shard_occurrences, shards=shards)
    runs = map_batches(
        packed_windows, split_by_shard, "block long, shard long, sightings binary"
    )
    shared_hashes = runs.groupBy("shard").applyInArrow(
        _merge_runs, "block long, sightings binary"
    )
    return store(shared_hashes, "shared")


def _shard_occurrences(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    for batch in batches:
        block_starts = np.flatnonzero(run_start_mask(np.asarray(batch["block"])))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield _build_block_runs(batch.slice(start, end - start), shards)


def _build_block_runs(texts: pa.RecordBatch, shards: int) -> Columns:
    min_hashes, anchors, leads, lengths = _unpack_windows(texts)
    doc_ids = np.repeat(np.asarray(texts["doc_id"]), np.asarray(texts["n_windows"]))
    is_shared = np.zeros(len(doc_ids), bool)
    is_joined = lengths > leads + 1
    occurrences, _ = _merge_occurrences(
        min_hashes, doc_ids, anchors, is_shared, is_joined
    )
    # Min-hashes are biased toward small values, so only their low bits are uniformly distributed.
    shard_ids = occurrences["min_hash"].astype(np.uint32) % shards
    order = stable_argsort(shard_ids)
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids[order])), len(order))
    runs = to_binary_array(
        occurrences.take(order).view(np.uint8), bounds * _OCCURRENCE_DTYPE.itemsize
    )
    block_ids = pa.repeat(texts["block"][0], len(runs))
    return {
        "block": block_ids,
        "shard": shard_ids[order[bounds[:-1]]],
        "sightings": runs,
    }


def _merge_runs(runs: pa.Table) -> pa.Table:
    occurrences = concat_bytes(runs["sightings"]).view(_OCCURRENCE_DTYPE)
    merged, inverse = _merge_occurrences(
        *(occurrences[name].copy() for name in _OCCURRENCE_DTYPE.names)
    )
    shared_idx = np.flatnonzero(merged["is_shared"].take(inverse))
    counts = (
        np.asarray(pc.binary_length(runs["sightings"])) // _OCCURRENCE_DTYPE.itemsize
    )
    bounds = shared_idx.searchsorted(lengths_to_bounds(counts))
    columns = {
        "block": runs["block"],
        "sightings": pack_sequences(merged.take(inverse[shared_idx]), bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _merge_occurrences(
    min_hashes: np.ndarray,
    doc_ids: np.ndarray,
    anchors: np.ndarray,
    is_shared: np.ndarray,
    has_joined: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one summary per distinct min-hash, and the index of each input row's summary."""
    groups = group_by_key(min_hashes)
    first_ids = doc_ids[groups.first]
    np.minimum.at(first_ids, groups.index, np.ascontiguousarray(doc_ids))
    in_first_doc = doc_ids == first_ids[groups.index]
    first_anchors = np.full(len(first_ids), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(first_anchors, groups.index[in_first_doc], anchors[in_first_doc])
    merged = np.zeros(len(first_ids), _OCCURRENCE_DTYPE)
    merged["min_hash"], merged["doc_id"], merged["anchor"] = (
        groups.keys,
        first_ids,
        first_anchors,
    )
    merged["is_shared"][groups.index[is_shared | ~in_first_doc]] = True
    merged["has_joined"][groups.index[has_joined]] = True
    return merged, groups.index


def _find_collisions(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Return the packed `collisions` of each text in a block.

    A collision pairs a window with the first window that has the same min-hash. `answers` holds the
    block's shared min-hashes, from `_find_shared_hashes`.
    """
    if not len(answers):
        return pa.table(
            {"doc_id": texts["doc_id"][:0], "collisions": pa.array([], pa.binary())}
        )
    min_hashes, anchors, leads, lengths = _unpack_windows(texts)
    shared = concat_bytes(answers["sightings"]).view(_OCCURRENCE_DTYPE)
    shared_idx = np.asarray(
        pc.index_in(min_hashes, pa.array(shared["min_hash"].copy())).fill_null(-1)
    )
    hits = np.flatnonzero(shared_idx >= 0)
    sources = shared.take(shared_idx[hits])
    collisions = np.empty(len(hits), _COLLISION_DTYPE)
    collisions["source_id"], collisions["shift"] = (
        sources["doc_id"],
        sources["anchor"] - anchors[hits],
    )
    collisions["has_joined"], collisions["start"] = (
        sources["has_joined"],
        anchors[hits] - leads[hits],
    )
    collisions["end"] = collisions["start"] + lengths[hits]
    bounds = hits.searchsorted(lengths_to_bounds(np.asarray(texts["n_windows"])))
    packed = pa.table(
        {"doc_id": texts["doc_id"], "collisions": pack_sequences(collisions, bounds)}
    )
    return packed.filter(np.diff(bounds) > 0)


def _merge_collision_intervals(texts: pa.Table, matching: MatchConfig) -> pa.Table:
    """Merge all collisions of a group of documents into candidate, suspect and region ranges."""
    unpacked = concat_bytes(texts["collisions"]).view(_COLLISION_DTYPE)
    counts = (
        np.asarray(pc.binary_length(texts["collisions"])) // _COLLISION_DTYPE.itemsize
    )
    fields = {name: unpacked[name].copy() for name in _COLLISION_DTYPE.names}
    collisions = pa.table(
        {"doc_id": np.repeat(np.asarray(texts["doc_id"]), counts), **fields}
    )
    is_cross_doc = pc.field("doc_id") != pc.field("source_id")
    candidates = _find_candidates(collisions.filter(is_cross_doc), matching)
    non_first = collisions.filter(
        is_cross_doc | (pc.field("shift") != 0) | pc.field("has_joined")
    )
    suspects = _find_ranges_with_min_coverage(
        non_first, matching.hashes - matching.min_shared + 1, is_region=False
    )
    regions = _find_ranges_with_min_coverage(
        collisions, matching.min_shared, is_region=True
    )
    return pa.concat_tables([candidates, suspects, regions], promote_options="default")


def _find_ranges_with_min_coverage(
    windows: pa.Table, min_coverage: int, is_region: bool
) -> pa.Table:
    doc_codes = np.unique(windows["doc_id"], return_inverse=True)[1]
    ranges = _to_range_table(
        windows.select(["doc_id"]),
        *_find_covered_intervals(windows, doc_codes, min_coverage),
    )
    return ranges.append_column("is_region", pa.repeat(is_region, len(ranges)))


def _find_candidates(collisions: pa.Table, matching: MatchConfig) -> pa.Table:
    """Find the ranges that share at least `min_shared` hashes with one source document.

    Hashes are counted per source regardless of shift, since an inserted word changes the shift.
    Each shift then yields candidates where its own windows intersect the ranges with enough hashes.
    """
    id_columns = (collisions["doc_id"], collisions["source_id"])
    doc_codes, source_codes = (
        np.unique(column, return_inverse=True)[1] for column in id_columns
    )
    pair_ids = group_by_key(doc_codes << _POSITION_BITS | source_codes).index
    shifts = np.asarray(collisions["shift"])
    has_joined = np.asarray(collisions["has_joined"])
    alignment_keys = (pair_ids << 1 | has_joined) << _POSITION_BITS | shifts.view(
        np.uint32
    )
    aligned_rows, *aligned_bounds = _find_covered_intervals(
        collisions, alignment_keys, 1
    )
    covered_rows, *covered_bounds = _find_covered_intervals(
        collisions, pair_ids, matching.min_shared
    )

    starts, ends = pair_ids[aligned_rows] << _POSITION_BITS | np.stack(aligned_bounds)
    covered_starts, covered_ends = pair_ids[covered_rows] << _POSITION_BITS | np.stack(
        covered_bounds
    )
    first_overlap = np.searchsorted(covered_ends, starts, side="right")
    counts = np.searchsorted(covered_starts, ends) - first_overlap
    aligned_idx = segment_ids(lengths_to_bounds(counts))
    covered_idx = concat_ranges(first_overlap, counts)
    starts = np.maximum(starts[aligned_idx], covered_starts[covered_idx])
    ends = ends[aligned_idx]
    return _to_range_table(
        collisions,
        aligned_rows[aligned_idx],
        starts,
        np.minimum(ends, covered_ends[covered_idx]),
    )


def _find_covered_intervals(
    intervals: pa.Table, keys: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least `min_coverage` intervals with the same key.

    Returns, for each range, the index of a row with its key, its start and its end.

    With starts and ends sorted independently, a covered range runs from a start to the end
    `min_coverage - 1` positions earlier. This avoids comparing intervals pairwise.
    """
    groups = group_by_key(keys)
    endpoints = (np.asarray(intervals[side]) for side in ("start", "end"))
    starts, ends = (
        np.sort(groups.index << _POSITION_BITS | side) for side in endpoints
    )
    starts = starts[min_coverage - 1 :]
    is_nonempty = starts < ends[: len(starts)]
    starts, ends = starts[is_nonempty], ends[: len(starts)][is_nonempty]
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    starts = starts[after_gap]
    ends = ends[np.roll(after_gap, -1)]
    return (
        groups.first[starts >> _POSITION_BITS],
        starts.astype(np.int32),
        ends.astype(np.int32),
    )


def _to_range_table(
    table: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    columns = dict(zip(table.column_names, table.take(rows).columns, strict=True))
    return pa.table(
        columns | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )

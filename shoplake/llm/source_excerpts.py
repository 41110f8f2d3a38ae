"""Find the excerpts of earlier spans to compare with each block of open (unmatched) spans.

Each block's shingles are indexed by shard, with its probes flagged. Each group of source spans then
looks up each of its distinct shingles in that index once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.llm.arrays import (
    lengths_to_bounds,
    group_by_key,
    concat_bytes,
    segment_ids,
    pack_sequences,
    concat_ranges,
    merge_intervals,
)
from shoplake.llm.compact_windows import MatchConfig
from shoplake.llm.shared_stretches import (
    RUN_SCHEMA,
    SHINGLES_PER_BLOCK,
    compute_repeat_distances,
    find_candidate_source_spans,
    partition_by_shard,
    flatten_shingles,
)
from shoplake.llm.tasks import store

_BLOCK_BITS = 32
_NO_BLOCK = (1 << _BLOCK_BITS) - 1
# Index entry: a shingle from open spans, the block that probes with it (or _NO_BLOCK), and the
# largest doc_id among those spans.
_WANTED_SHINGLE_DTYPE = np.dtype(
    [("shingle", np.uint64), ("block", np.uint32), ("last_id", np.int64)]
)
_EXCERPT_SCHEMA = """
    doc_id long, text_hash long, digest long, start long, size long, shingles binary,
    blocks array<long>
"""


def source_excerpts(
    own: DataFrame, stretches: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the excerpts of `stretches` that later spans in `own` may repeat, one row per excerpt.

    `blocks` lists the blocks of `own` with a probe in the excerpt. Each excerpt extends one passage
    length beyond the shared shingles, so their windows are the same as in the full span.
    """
    shards = math.ceil(
        (stretches.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_BLOCK
    )
    sources = stretches.select(
        "doc_id", "text_hash", "digest", "start", "size", "shingles"
    )
    sources = sources.withColumn("block", pmod("digest", lit(shards)))
    by_block = sources.select("block", "shingles").groupBy("block")
    requests = by_block.applyInArrow(
        lambda rows: _build_lookup_requests(rows, shards), RUN_SCHEMA
    )
    shingle_index = own.groupBy("block").applyInArrow(
        lambda rows: _shard_wanted_shingles(rows, shards), RUN_SCHEMA
    )
    by_shard = requests.groupBy("shard").cogroup(shingle_index.groupBy("shard"))
    responses = store(by_shard.applyInArrow(_resolve_lookups, RUN_SCHEMA), "wanted")

    empty_table = to_arrow_schema(StructType.fromDDL(_EXCERPT_SCHEMA)).empty_table()
    cogrouped = sources.groupBy("block").cogroup(responses.groupBy("block"))
    excerpts = cogrouped.applyInArrow(
        lambda rows, runs: (
            _extract_excerpts(rows, runs, matching) if len(runs) else empty_table
        ),
        _EXCERPT_SCHEMA,
    )
    return store(excerpts, "sources")


def _build_lookup_requests(sources: pa.Table, shards: int) -> pa.Table:
    shingles = group_by_key(concat_bytes(sources["shingles"]).view(np.uint64)).keys
    return partition_by_shard(sources["block"][0].as_py(), shingles, shingles, shards)


def _shard_wanted_shingles(own: pa.Table, shards: int) -> pa.Table:
    block, (shingles, doc_ids) = own["block"][0].as_py(), flatten_shingles(own)
    entries = _deduplicate_entries(
        shingles, np.where(concat_bytes(own["is_probe"]), block, _NO_BLOCK), doc_ids
    )
    return partition_by_shard(block, entries, entries["shingle"], shards)


def _deduplicate_entries(
    shingles: np.ndarray, block_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return one entry per (shingle, block), sorted by that key, keeping the largest doc_id."""
    pairs = group_by_key(group_by_key(shingles).index << _BLOCK_BITS | block_ids)
    max_doc_ids = doc_ids[pairs.first]
    np.maximum.at(max_doc_ids, pairs.index, np.ascontiguousarray(doc_ids))
    entries = np.empty(len(max_doc_ids), _WANTED_SHINGLE_DTYPE)
    entries["shingle"], entries["block"] = shingles[pairs.first], block_ids[pairs.first]
    entries["last_id"] = max_doc_ids
    return entries


def _resolve_lookups(questions: pa.Table, runs: pa.Table) -> pa.Table:
    if not len(questions) or not len(runs):
        return questions.slice(0, 0)
    entries = concat_bytes(runs["entries"]).view(_WANTED_SHINGLE_DTYPE)
    entries = _deduplicate_entries(
        *(entries[name] for name in _WANTED_SHINGLE_DTYPE.names)
    )
    index_keys = entries["shingle"].copy()
    lookup_keys = concat_bytes(questions["entries"]).view(np.uint64)
    starts = index_keys[:-1].searchsorted(lookup_keys)
    counts = np.zeros(len(lookup_keys), np.int64)
    hits = np.flatnonzero(index_keys[starts] == lookup_keys)
    counts[hits] = (
        index_keys.searchsorted(lookup_keys[hits], side="right") - starts[hits]
    )
    request_bounds = (
        lengths_to_bounds(np.asarray(pc.binary_length(questions["entries"])))
        // lookup_keys.itemsize
    )
    bounds = lengths_to_bounds(counts)[request_bounds]
    packed_entries = pack_sequences(entries.take(concat_ranges(starts, counts)), bounds)
    responses = questions.select(["block", "shard"]).append_column(
        "entries", packed_entries
    )
    return responses.filter(np.diff(bounds) > 0)


def _extract_excerpts(
    sources: pa.Table, runs: pa.Table, matching: MatchConfig
) -> pa.Table:
    shingles, doc_ids = flatten_shingles(sources)
    bounds = lengths_to_bounds(np.asarray(sources["size"]))
    groups = group_by_key(shingles)
    entries = concat_bytes(runs.sort_by("shard")["entries"]).view(_WANTED_SHINGLE_DTYPE)
    counts = np.bincount(
        groups.keys.searchsorted(entries["shingle"]), minlength=len(groups.keys)
    )
    hits = concat_ranges(lengths_to_bounds(counts)[groups.index], counts[groups.index])
    positions = segment_ids(lengths_to_bounds(counts[groups.index]))
    in_later_doc = entries["last_id"].take(hits) > doc_ids[positions]
    positions = positions[in_later_doc]
    block_ids = entries["block"].take(hits[in_later_doc])

    span_ids, (is_shared, is_candidate) = segment_ids(bounds), np.zeros(
        (2, len(shingles)), bool
    )
    is_shared[positions] = True
    is_repeat = compute_repeat_distances(groups.index, span_ids) > 0
    is_candidate[
        concat_ranges(
            *find_candidate_source_spans(is_shared, is_repeat, span_ids, matching)
        )
    ] = True
    selected = np.flatnonzero(is_shared | is_candidate)
    padding = matching.passage_words
    starts = np.maximum(selected - padding, bounds[span_ids[selected]])
    starts, ends = merge_intervals(
        starts, np.minimum(selected + 1 + padding, bounds[span_ids[selected] + 1])
    )

    is_probe = block_ids != _NO_BLOCK
    excerpt_ids = starts.searchsorted(positions[is_probe], side="right") - 1
    routing_keys = group_by_key(excerpt_ids << _BLOCK_BITS | block_ids[is_probe]).keys
    by_excerpt = group_by_key(routing_keys >> _BLOCK_BITS)
    starts, sizes = starts[by_excerpt.keys], (ends - starts)[by_excerpt.keys]
    source_rows = span_ids[starts]
    block_offsets = pa.array(np.append(by_excerpt.first, len(routing_keys)), pa.int32())
    return pa.table(
        {
            **{
                name: sources[name].take(source_rows)
                for name in ("doc_id", "text_hash", "digest")
            },
            "start": np.asarray(sources["start"])[source_rows]
            + starts
            - bounds[source_rows],
            "size": sizes,
            "shingles": pack_sequences(
                shingles[concat_ranges(starts, sizes)], lengths_to_bounds(sizes)
            ),
            "blocks": pa.ListArray.from_arrays(
                block_offsets, routing_keys % (1 << _BLOCK_BITS)
            ),
        }
    )

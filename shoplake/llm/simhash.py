"""Detect near-duplicate documents using SimHash fingerprints and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Fingerprints are split into segments, with one hash table per segment. Two fingerprints within a
small Hamming distance must be within a proportionally smaller distance in at least one segment.
The search enumerates a small Hamming ball around each segment, probes those buckets, and verifies
the full distance. It finds every pair within the distance threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from shoplake.llm import documents
from shoplake.llm.tasks import Columns, map_batches, map_texts, store
from shoplake.operators.components import find_component_roots
from shoplake.operators.joins import find_hot_keys, salted_join
from shoplake.sources.literals import literal_array

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# Larger buckets are split into chunks of about this size so that separate tasks can search them.
_BUCKET_CHUNK_SIZE = 128
# From this many fingerprints, three-segment buckets are so large that it is cheaper to use two
# segments with larger Hamming balls.
_TWO_SEGMENT_THRESHOLD = 1 << 29


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint) per row, with a signed 64-bit SimHash fingerprint.

    A bit is set if it is set in over half of the XXH64 hashes of the lowercased word shingles. A
    text shorter than a shingle counts as one shingle, and a text without words has fingerprint 0.
    """
    return map_texts(
        docs.select(documents.doc_id(), documents.text_hash(), documents.text_bytes()),
        partial(_fingerprint_texts, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Return the output of `compute_fingerprints`, labeled by connected component.

    `component_id` and `root` are the component's smallest doc_id and fingerprint. Fingerprints are
    connected if their Hamming distance is at most `max_distance`, so all empty texts form one
    group. Rows with a null ID are grouped normally; a group of only such rows has a null
    `component_id`.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words), "fingerprints")
    return group_fingerprints(fingerprints, max_distance, n_segments)


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, n_segments: int | None = None
) -> DataFrame:
    """Add `component_id` and `root` to a materialized DataFrame with `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. `n_segments` affects only performance, and its
    default depends on the number of distinct fingerprints.
    """
    distinct = store(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    n_segments = n_segments or (3 if distinct.count() < _TWO_SEGMENT_THRESHOLD else 2)
    edges = _find_spanning_edges(
        distinct.select("fingerprint"), max_distance, n_segments
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint")
    with_roots = store(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root), "rooted"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = salted_join(
        with_roots,
        component_ids,
        "root",
        find_hot_keys(with_roots, "root")["root"],
        "fingerprint",
    )
    hot_keys = find_hot_keys(df, "fingerprint")["fingerprint"]
    grouped = salted_join(df, labeled, "fingerprint", hot_keys, spread_by="doc_id")
    return grouped.select(*df.columns, "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group.

    Only one row is kept on ties. A row with a null ID is kept only if its group has no non-null ID.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "root"
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    return documents.select_distinct_documents(
        docs, groups.agg(first_doc).select("first.*")
    )


def _fingerprint_texts(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    fingerprints = [
        _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "fingerprint": fingerprints,
    }


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    digests = map(
        xxh64_digest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(_SEED)
    )
    bit_votes = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within `max_distance`.

    Verified matches are not shuffled: each task emits only a spanning forest per batch.
    """
    balls = _build_hamming_balls(max_distance, n_segments)
    flips = [
        {"mask": mask, "flip": flip} for mask, ball in balls.items() for flip in ball
    ]
    query = col("fingerprint")
    probes = (
        fingerprints.select(
            query, inline(literal_array(flips, "struct<mask: long, flip: long>"))
        ).select(
            query,
            "mask",
            _extract_segment(query.bitwiseXOR(col("flip"))).alias("segment"),
        )
        # Hamming distance is symmetric, so each pair only needs to be probed in one direction.
        .filter(col("segment") <= _extract_segment(query))
    )
    neighbors = F.filter(
        "members", lambda other: bit_count(query.bitwiseXOR(other)) <= max_distance
    )
    matches = (
        probes.join(_build_buckets(fingerprints, list(balls)), ["mask", "segment"])
        .select(query, array_remove(neighbors, query).alias("matches"))
        .filter(F.size("matches") > 0)
    )
    return map_batches(matches, _build_spanning_forests, "child long, parent long")


def _build_hamming_balls(max_distance: int, n_segments: int) -> dict[int, list[int]]:
    """Map each segment's bitmask to the bit flips to probe within that segment.

    By the pigeonhole principle, a pair outside every ball differs in more than `max_distance` bits.
    """
    balls = {}
    for segment_index, positions in enumerate(
        np.array_split(np.arange(_BITS), n_segments)
    ):
        bits = (1 << positions).tolist()
        radius = (max_distance - segment_index) // n_segments
        ball = [
            sum(flipped)
            for size in range(radius + 1)
            for flipped in combinations(bits, size)
        ]
        if ball:
            balls[sum(bits)] = ball
    return balls


def _extract_segment(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(col("mask"))


def _build_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Build the hash tables as (mask, segment, members), splitting large buckets across rows."""
    bucket_key = ["mask", "segment"]
    entries = fingerprints.withColumn("mask", explode(literal_array(masks, "long")))
    entries = entries.withColumn("segment", _extract_segment(col("fingerprint")))
    n_chunks = ceil(count("*") / _BUCKET_CHUNK_SIZE).alias("parts")
    oversized = store(
        entries.groupBy(*bucket_key).agg(n_chunks).filter(col("parts") > 1), "crowded"
    )
    return (
        entries.join(oversized, bucket_key, "left")
        .groupBy(*bucket_key, pmod(xxhash64("fingerprint"), col("parts")).alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["matches"].value_lengths().to_numpy()
        pairs = [
            np.repeat(batch["fingerprint"].to_numpy(), sizes),
            batch["matches"].flatten(),
        ]
        nodes, edges = np.unique(np.stack(pairs), return_inverse=True)
        roots = nodes[_label_connected_components(edges.reshape(2, -1), len(nodes))]
        yield {"child": nodes[nodes != roots], "parent": roots[nodes != roots]}


def _label_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0..n_nodes-1 with their component's smallest node, given a 2 x E edge array."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots

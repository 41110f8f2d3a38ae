"""Aggregate n-gram counts across blocks and return to each block the totals for its n-grams.

Each block sends one request row per shard, containing the distinct n-grams that hash to that shard.
This avoids skew: even a hot n-gram costs only one entry per block, and hash partitioning spreads
the followers of a single word evenly. Responses list totals in request order, so they omit the keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    run_start_mask,
    group_by_key,
    concat_bytes,
    segment_reduce,
    stable_argsort,
)
from shoplake.llm.varints import pack, unpack

_ROUTING_FIELDS = [("block", pa.int64()), ("shard", pa.int64())]
_COUNT_FIELDS = [("counts", pa.binary()), ("followers", pa.binary())]
TOTALS = ("occurrences", "distinct", "seen_once", "seen_twice")
REQUEST_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("keys", pa.binary()), *_COUNT_FIELDS])
RESPONSE_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, *_COUNT_FIELDS, *((name, pa.int64()) for name in TOTALS)]
)

# Shards hold a few million n-grams regardless of corpus size. Truncating the hash to this many
# bytes gives each n-gram a collision probability of about 1e-8 within its shard.
_KEY_BYTES = 6
_KEY_DTYPE = np.dtype([("sent", f"V{_KEY_BYTES}"), ("rest", f"V{8 - _KEY_BYTES}")])


@dataclass(frozen=True)
class NGramCounts:
    """Corpus-wide training `counts` and number of distinct `followers` for each n-gram in a block.

    For each n-gram seen in training, `is_owned` is true in exactly one of the blocks containing it.
    Filtering on it therefore counts each distinct n-gram in the corpus once.
    """

    counts: np.ndarray
    followers: np.ndarray | None
    is_owned: np.ndarray


def build_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, followers: np.ndarray, shards: int
) -> pa.Table:
    """Build one request row per target shard with the block's partial n-gram and follower counts."""
    order, shard_ids = _route_to_shards(keys, shards)
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
    low_bytes = keys[order].view(_KEY_DTYPE)["sent"].copy().view(np.uint8)
    columns = {
        "block": np.full(len(bounds) - 1, block),
        "shard": shard_ids[bounds[:-1]],
        "keys": to_binary_array(low_bytes, bounds * _KEY_BYTES),
        "counts": pack(counts[order], bounds),
        "followers": pack(followers[order], bounds),
    }
    return pa.Table.from_pydict(columns, REQUEST_SCHEMA)


def answer(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's requests into one response per block, with totals over its owned n-grams."""
    bounds = lengths_to_bounds(
        pc.binary_length(questions["keys"]).to_numpy() // _KEY_BYTES
    )
    keys = np.zeros(bounds[-1], _KEY_DTYPE)
    keys["sent"] = concat_bytes(questions["keys"]).view(_KEY_DTYPE["sent"])
    groups = group_by_key(keys.view(np.uint64))
    counts, followers = (
        np.bincount(groups.index, unpack(questions[name])).astype(np.int64)[
            groups.index
        ]
        for name in ("counts", "followers")
    )
    is_owned = np.zeros(len(keys), bool)
    is_owned[groups.first] = True
    is_owned &= counts > 0
    owned_counts = counts * is_owned
    columns = {
        "block": questions["block"],
        "shard": questions["shard"],
        "counts": pack(2 * counts + is_owned, bounds),
        "followers": pack(followers, bounds),
        "occurrences": segment_reduce(owned_counts, bounds),
        "distinct": segment_reduce(is_owned, bounds),
        "seen_once": segment_reduce(owned_counts == 1, bounds),
        "seen_twice": segment_reduce(owned_counts == 2, bounds),
    }
    return pa.Table.from_pydict(columns, RESPONSE_SCHEMA)


def read_responses(responses: pa.Table, keys: np.ndarray, shards: int) -> NGramCounts:
    """Decode the totals for a block's requested keys. `followers` is None if that column is absent."""
    responses = responses.sort_by("shard")
    order, _ = _route_to_shards(keys, shards)
    flagged_counts = np.empty(len(keys), np.int64)
    followers = None
    flagged_counts[order] = unpack(responses["counts"])
    if "followers" in responses.column_names:
        followers = np.empty(len(keys), np.int64)
        followers[order] = unpack(responses["followers"])
    return NGramCounts(flagged_counts >> 1, followers, flagged_counts & 1 == 1)


def _route_to_shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by shard, and the shard IDs in that order."""
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
    order = stable_argsort(shard_ids)
    return order, shard_ids[order]

"""Pack tokenized documents into training sequences using Harmonic bin packing.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A chunk that fits into a sequence
`j` times but not `j + 1` times has size class `j`, and each sequence of that class holds exactly `j`
chunks. Any `j` such chunks fit, so workers can fill sequences without coordination.

On its own, this would leave about a fifth of all positions as padding. A document that would underfill
its slot is therefore split to fill a slot of the next class exactly, and the remainder is reclassified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shoplake.llm import documents
from shoplake.llm.arrays import to_binary_array, lengths_to_bounds, segment_ids
from shoplake.llm.tasks import Columns, map_texts, ship_package, store
from shoplake.llm.token_ids import ID_TYPE, TextEncoder, read_tokenizer

_PIECES_PER_WORKER = 8_192
# A sequence ID has the worker ID in its high bits and a per-worker index in this many low bits.
_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: the sequence `capacity` in tokens and the number of size `classes`.

    A document is not split if the padding in its slot is at most `max_padding` times its length.
    With `max_padding=1`, only documents longer than a sequence are split.
    """

    capacity: int = 4096
    classes: int = 32
    max_padding: float = 0.02

    def piece_lengths(self, doc_tokens: int) -> Iterator[int]:
        """Yield the chunk lengths for a document of `doc_tokens` tokens."""
        n_full_chunks, remaining = divmod(doc_tokens, self.capacity)
        yield from [self.capacity] * n_full_chunks
        while remaining:
            size_class = self.capacity // remaining
            padding = self.capacity // size_class - remaining
            fits = size_class > self.classes or padding <= self.max_padding * doc_tokens
            length = remaining if fits else self.capacity // (size_class + 1)
            yield length
            remaining -= length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into unpadded training sequences: (sequence_id, n_tokens, ids, pieces).

    `ids` holds token IDs as little-endian unsigned 32-bit integers. `pieces` lists the chunks in
    order, each with its `offset` in the sequence, `doc_id`, `start` in that document and `length`.
    """
    assigned_df = assign_to_sequences(
        chunk_documents(docs, tokenizer_file, end_id, layout), layout
    )
    chunk_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document and split it into chunks: (doc_id, start, length, doc_tokens, ids).

    `end_id` is appended to every document, so a null or empty text yields only that token. Each
    token belongs to exactly one chunk. Duplicate rows are chunked separately.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_tokenizer(spark, tokenizer_file))
    )
    return map_texts(
        docs.select(documents.doc_id(), documents.valid_text()),
        partial(_chunk_batch, encoder=encoder, end_id=end_id, layout=layout),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_to_sequences(
    chunks: DataFrame, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`. Chunks in a sequence are contiguous from offset 0.

    Chunks are hash-partitioned across workers, so no size class or document causes skew and the
    result is independent of the input partitioning. Each class is ordered by doc_id and start.
    Chunks too short for any class, and those from each class's last incomplete sequence, are packed
    into the worker's remaining sequences. Sequence IDs are unique but not consecutive.
    """
    ship_package(chunks.sparkSession)
    chunks = store(chunks, "pieces")
    n_workers = max(1, math.ceil(chunks.count() / _PIECES_PER_WORKER))
    schema = f"{chunks.schema.toDDL()}, sequence_id long, offset long"

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.drop_columns("_worker").sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        sequence_idx, offsets = _fill_sequences(group["length"].to_numpy(), layout)
        sequence_ids = (key[0].as_py() << _SEQUENCE_BITS) + sequence_idx
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    worker_id = pmod(xxhash64(*chunks.columns), lit(n_workers))
    return (
        chunks.withColumn("_worker", worker_id)
        .groupBy("_worker")
        .applyInArrow(pack_group, schema)
    )


def _chunk_batch(
    batch: pa.RecordBatch, encoder: Broadcast, end_id: int, layout: PackingConfig
) -> Columns:
    ids, bounds = encoder.value.encode(
        batch["text"].cast(pa.large_binary()).to_pylist()
    )
    ids = np.insert(ids, bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    chunk_lengths = [
        list(layout.piece_lengths(n_tokens)) for n_tokens in doc_tokens.tolist()
    ]
    doc_idx = segment_ids(lengths_to_bounds(list(map(len, chunk_lengths))))
    chunk_bounds = lengths_to_bounds(np.concatenate(chunk_lengths))
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": chunk_bounds[:-1] - lengths_to_bounds(doc_tokens)[doc_idx],
        "length": np.diff(chunk_bounds),
        "doc_tokens": doc_tokens[doc_idx],
        "ids": to_binary_array(ids, chunk_bounds * ID_TYPE.itemsize),
    }


def _fill_sequences(
    lengths: np.ndarray, layout: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk assigned to one worker."""
    sequence_idx = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    size_classes = layout.capacity // lengths
    n_filled = 0
    for size_class in range(1, layout.classes + 1):
        members = np.flatnonzero(size_classes == size_class)
        bins = members[: len(members) - len(members) % size_class].reshape(
            -1, size_class
        )
        sequence_idx[bins] = n_filled + np.arange(len(bins))[:, None]
        offsets[bins] = np.cumsum(lengths[bins], axis=1) - lengths[bins]
        n_filled += len(bins)

    unassigned = np.flatnonzero(sequence_idx < 0)
    used_tokens = np.zeros(len(unassigned), np.int64)
    for chunk_idx in unassigned[np.argsort(-lengths[unassigned], kind="stable")]:
        first_fit = np.argmax(used_tokens <= layout.capacity - lengths[chunk_idx])
        sequence_idx[chunk_idx], offsets[chunk_idx] = (
            n_filled + first_fit,
            used_tokens[first_fit],
        )
        used_tokens[first_fit] += lengths[chunk_idx]
    return sequence_idx, offsets

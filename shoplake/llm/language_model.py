"""Score documents with an n-gram language model trained on the corpus itself.

Uses interpolated absolute discounting, following Ney, Essen and Kneser, "On Structuring
Probabilistic Dependences in Stochastic Language Modelling" (1994). The model is unpruned, so it
grows with the corpus and stays distributed. Documents are read once and stored as blocks of tokens.
For each n-gram length, longest first, counts are aggregated through a shuffle and each block's
global counts are stored. Each block then builds the part of the backoff automaton reachable from
its texts and uses it to score them. Blocks are bucketed, so only the counts are shuffled, never
the tokens.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm import documents, varints
from shoplake.llm import ngram_tallies as tallies
from shoplake.llm.arrays import segment_reduce, stable_argsort
from shoplake.llm.automaton import END, BackoffAutomaton, NGrams, LevelWeights
from shoplake.llm.tasks import Columns, map_texts, store
from shoplake.llm.words import hash_words, split_words

# A task needs about 40x this much memory. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 6 << 20

# Additive smoothing for every word, plus one extra entry that represents all unknown words.
_PSEUDO_COUNT = 0.5
_END_KEY = 1
_BLOCK_SCHEMA = (
    "doc_id array<long>, held_out array<boolean>, tokens binary, keys binary"
)
_SCORES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        *((name, pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")),
        *((name, pa.float64()) for name in ("base_score", "score")),
    ]
)

Totals = Mapping[str, int]


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model of the given `order`, trained on rows that are not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, `score`
    (the log10 probability of the text), `base_score` (its unigram log10 probability) and
    `perplexity`. To score one corpus against another, pass both and hold out the first.

    A null or empty text has only the end token. Duplicate rows are each counted and scored. A null
    `held_out` is treated as false. If there is no training text, all scores are zero.
    """
    held_out = coalesce(lit(held_out), lit(False)).alias("held_out")
    texts = docs.select(documents.doc_id(), held_out, documents.text_bytes())
    blocks = map_texts(texts, _encode_block, _BLOCK_SCHEMA, block_bytes)
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = store(blocks, "blocks", bucket_by="block")
    shards = blocks.count()

    responses, totals = [], []
    for length in range(order, 0, -1):
        request_counts = partial(_request_ngram_counts, length=length, order=order)
        # To count followers, a block only needs to know which (n+1)-grams it owns.
        higher_order = [responses[-1].drop("followers")] if responses else []
        requests = _apply_per_block(
            blocks, higher_order, shards, request_counts, tallies.REQUEST_SCHEMA
        ).groupBy("shard")
        response_df = requests.applyInArrow(
            tallies.answer, from_arrow_schema(tallies.RESPONSE_SCHEMA)
        )
        responses.append(
            store(response_df.withColumn("length", lit(length)), "tallies")
        )
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in tallies.TOTALS]
        totals.insert(0, responses[-1].agg(*sums).first().asDict())
    scores = _apply_per_block(
        blocks, responses, shards, partial(_score_block, totals=totals), _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _encode_block(batch: pa.RecordBatch) -> Columns:
    """Encode a batch of texts as one row. Frequent words get lower IDs, which take fewer bytes."""
    words = split_words(batch["text"].to_pylist())
    frequency_order = stable_argsort(np.bincount(words.codes))[::-1]
    token_ids = np.empty(len(frequency_order), np.int64)
    token_ids[frequency_order] = END + 1 + np.arange(len(token_ids))
    tokens = np.insert(token_ids[words.codes], words.bounds[1:], END)
    keys = np.insert(hash_words(words.vocabulary)[frequency_order], END, _END_KEY)
    return {
        "doc_id": [batch["doc_id"].to_pylist()],
        "held_out": [batch["held_out"].to_pylist()],
        "tokens": varints.pack(tokens, np.array([0, len(tokens)])),
        "keys": [keys.tobytes()],
    }


@dataclass(frozen=True)
class _Block:
    """A block's single `row` and the count responses it has received so far."""

    row: pa.Table
    answers: pa.Table | None
    shards: int

    def column(self, name: str) -> pa.Array:
        """Return the `doc_id` or `held_out` value of each text."""
        return self.row[name][0].values

    def ngrams(self, order: int) -> NGrams:
        """Build the block's n-grams up to the given order."""
        keys = np.frombuffer(self.row["keys"][0].as_py(), np.uint64)
        return NGrams(varints.unpack(self.row["tokens"]), keys, order)

    def tally(self, ngrams: NGrams, length: int) -> tallies.NGramCounts:
        """Return corpus-wide counts for the block's n-grams of the given length."""
        responses = self.answers.filter(pc.equal(self.answers["length"], length))
        return tallies.read_responses(
            responses, ngrams.levels[length - 1].keys, self.shards
        )


def _apply_per_block(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    shards: int,
    func: Callable[[_Block], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    def apply_without_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in pa.table(batch).to_batches(max_chunksize=1):
                yield from func(_Block(pa.table(row), None, shards)).to_batches()

    def apply_with_responses(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(_Block(row, block_responses, shards))

    if not responses:
        return blocks.mapInArrow(apply_without_responses, from_arrow_schema(schema))
    responses_by_block = (
        reduce(DataFrame.union, responses).drop(*tallies.TOTALS).groupBy("block")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_by_block)
    return cogrouped.applyInArrow(apply_with_responses, from_arrow_schema(schema))


def _request_ngram_counts(block: _Block, length: int, order: int) -> pa.Table:
    """Build requests for the block's n-grams of this length, with local counts and owned followers."""
    ngrams = block.ngrams(min(length + 1, order))
    level = ngrams.levels[length - 1]
    train_mask = ~np.repeat(
        np.asarray(block.column("held_out")), np.diff(ngrams.bounds)
    )
    contexts = np.empty(0, np.int64)
    if length < order:
        contexts = ngrams.levels[length].context[
            block.tally(ngrams, length + 1).is_owned
        ]
    follower_counts = np.bincount(contexts, minlength=len(level.keys))
    block_id = block.row["block"][0].as_py()
    return tallies.build_requests(
        block_id, level.keys, level.count(train_mask), follower_counts, block.shards
    )


def _score_block(block: _Block, totals: Sequence[Totals]) -> pa.Table:
    ngrams = block.ngrams(len(totals))
    level_counts = (block.tally(ngrams, length) for length in range(1, len(totals) + 1))
    weights = _smooth(ngrams, level_counts, totals)
    tokens, bounds = ngrams.tokens, ngrams.bounds
    columns = {
        "doc_id": block.column("doc_id"),
        "held_out": block.column("held_out"),
        "n_tokens": np.diff(bounds),
        "n_known": segment_reduce((block.tally(ngrams, 1).counts > 0)[tokens], bounds),
        "train_tokens": np.full(len(bounds) - 1, totals[0]["occurrences"]),
        "base_score": segment_reduce(np.log10(weights[0].probability)[tokens], bounds),
        "score": segment_reduce(
            BackoffAutomaton(ngrams, weights).traverse(tokens), bounds
        ),
    }
    return pa.Table.from_pydict(columns, _SCORES_SCHEMA)


def _smooth(
    ngrams: NGrams,
    level_counts: Iterator[tallies.NGramCounts],
    totals: Sequence[Totals],
) -> list[LevelWeights]:
    """Apply absolute discounting, redistributing each context's freed mass via the lower order."""
    normalizer = totals[0]["occurrences"] + _PSEUDO_COUNT * (totals[0]["distinct"] + 1)
    lower_order = next(level_counts)
    probability = (lower_order.counts + _PSEUDO_COUNT) / normalizer
    has_arc = np.ones(len(probability), bool)
    weights = []
    for level, current, total in zip(
        ngrams.levels[1:], level_counts, totals[1:], strict=True
    ):
        # Leave-one-out estimate, smoothed to stay strictly between 0 and 1 on very small corpora.
        discount = (total["seen_once"] + 1) / (
            total["seen_once"] + 2 * total["seen_twice"] + 2
        )
        context_counts = np.maximum(lower_order.counts, 1)
        backoff = np.where(
            lower_order.followers > 0,
            discount * lower_order.followers / context_counts,
            1,
        )
        weights.append(LevelWeights(has_arc, probability, backoff))
        discounted = (
            np.maximum(current.counts - discount, 0) / context_counts[level.context]
        )
        probability = discounted + backoff[level.context] * probability[level.suffix]
        lower_order, has_arc = current, current.counts > 0
    return [*weights, LevelWeights(has_arc, probability, backoff=np.ones(0))]

"""Test the backoff automaton against a recursive reference implementation of the model."""

import math
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from shoplake.llm import language_model, queries
from shoplake.llm.language_model import score_documents
from shoplake.sources.scratch import working_tables
from tests.llm.corpus import (
    make_corpus,
    edge_case_rows,
    random_text,
    sample_dir,
    sample_rows,
)
from tests.support import assert_rows_equal, settings

END = None


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceLanguageModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(len(tokens(text)) for text in texts)
        self.with_count = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )

    def grams(self, text: str | None) -> list[tuple]:
        padded = [END, *tokens(text)]
        return [
            tuple(padded[max(0, end - self.order) : end])
            for end in range(2, len(padded) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (self.followers[()] + 1)
            )
        backoff_prob = self.probability(ngram[1:])
        if not self.counts[ngram[:-1]]:
            return backoff_prob
        singletons = self.with_count[len(ngram), 1]
        doubletons = self.with_count[len(ngram), 2]
        discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
        discounted_count = max(self.counts[ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[ngram[:-1]] * backoff_prob
        ) / self.counts[ngram[:-1]]

    def figures(self, text: str | None) -> tuple:
        unigrams = [(token,) for token in tokens(text)]
        base_score, score = (
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
            for ngrams in (unigrams, self.grams(text))
        )
        return (
            len(unigrams),
            sum(unigram in self.counts for unigram in unigrams),
            self.total,
            base_score,
            score,
        )


def expected_scores(rows: list[tuple], is_held_out, order: int) -> list[tuple]:
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    return [
        (doc_id, is_held_out(doc_id), *model.figures(text)) for doc_id, text in rows
    ]


def shuffles_by_block(df) -> list[tuple[set, int]]:
    """Return the columns and input table count of each planned shuffle partitioned by block."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        if (
            node.nodeName() == "Exchange"
            and "block#" in node.outputPartitioning().toString()
        ):
            shuffles.append(
                (set(node.schema().fieldNames()), node.collectLeaves().size())
            )
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return shuffles


@pytest.mark.parametrize("order", [1, 3, 4])
def test_multi_block_scores_match_reference_on_edge_cases(cluster_like, order):
    rows = [
        *edge_case_rows(),
        *((100 + n, random_text(n, n * 7, 12)) for n in range(40)),
    ]
    scores = score_documents(
        make_corpus(cluster_like, rows), col("doc_id") > 130, order, 20_000
    )
    expected = expected_scores(rows, lambda doc_id: (doc_id or 0) > 130, order)
    assert_rows_equal(scores.drop("perplexity"), expected)


def test_each_pass_shuffles_only_required_counts_and_no_tokens(cluster_like):
    docs = make_corpus(cluster_like, [(n, random_text(n, 30, 12)) for n in range(9)])
    with patch.object(
        language_model, "store", side_effect=language_model.store
    ) as store_spy:
        scores = score_documents(docs)
    _, _, bigrams, unigrams = (call.args[0] for call in store_spy.call_args_list)
    count_columns = {"block", "shard", "length", "counts"}
    assert (
        shuffles_by_block(bigrams)
        == shuffles_by_block(unigrams)
        == [(count_columns, 1)]
    )
    assert shuffles_by_block(scores) == [({*count_columns, "followers"}, 3)]


@pytest.mark.parametrize(
    "later",
    [
        {"spark.sql.shuffle.partitions": "7"},
        {"spark.sql.sources.bucketing.enabled": "false"},
    ],
)
def test_scoring_tolerates_config_changes_and_cleans_up_tables(cluster_like, later):
    rows = [
        (None, "a b"),
        (None, None),
        (1, ""),
        (2, "a b c"),
        (2, "a b c"),
        (2, "b c a b"),
    ]
    checkpoint_dir = Path(cluster_like.conf.get("spark.checkpoint.dir"))
    initial_state = (
        set(checkpoint_dir.glob("shoplake/blocks-*")),
        cluster_like.catalog.listTables(),
    )
    with working_tables(cluster_like):
        scores = score_documents(make_corpus(cluster_like, rows), block_bytes=4)
        with settings(cluster_like, later):
            assert_rows_equal(
                scores.drop("perplexity"), expected_scores(rows, lambda _: False, 3)
            )
    assert (
        set(checkpoint_dir.glob("shoplake/blocks-*")),
        cluster_like.catalog.listTables(),
    ) == initial_state


def test_probabilities_sum_to_one_for_each_context():
    model = ReferenceLanguageModel([random_text(n, 30, 6) for n in range(20)], 3)
    vocabulary = [ngram for ngram in model.counts if len(ngram) == 1] + [(b"unknown",)]
    for context in [(END,), (END, b"w1"), (b"w1", b"w2"), (b"unknown", b"w2")]:
        assert sum(
            model.probability(context + unigram) for unigram in vocabulary
        ) == pytest.approx(1)


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_docs(
    spark,
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    scores = (
        queries.language_model_scores(spark, sample_dir()).drop("perplexity").collect()
    )
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    assert_rows_equal(scores, expected_scores(rows, is_held_out, 3))
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_empty_corpus_and_empty_training_set(spark):
    assert score_documents(make_corpus(spark, []), order=2).collect() == []
    (row,) = score_documents(
        make_corpus(spark, [(1, "a b")]), lit(True), order=2
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)

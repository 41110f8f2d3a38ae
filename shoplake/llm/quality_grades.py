"""Grade document quality using ordinal regression on hashed text features, trained on ratings."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size

from shoplake.llm import documents
from shoplake.llm.arrays import run_start_mask, hash_rows, segment_ids, stable_argsort
from shoplake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from shoplake.llm.tasks import Columns, map_texts, store
from shoplake.llm.words import Words, hash_words, split_words

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_VALUES = 10_000_000
REG_PARAM = 0.01

_HASH_BITS = 18
_SUFFIX_BYTES = 2
_GRADED_SCHEMA = (
    "doc_id long, text_hash long, expected_grade double, tails array<double>"
)


@dataclass(frozen=True)
class QualityGrader:
    """Grades documents on the executors by broadcasting a fitted model with 2**18 weights."""

    model: OrdinalModel

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return one row per input row with doc_id, text_hash and the predictions for its full text.

        `tails` holds P(grade >= k) for each grade k seen in training, and `expected_grade` is the mean
        predicted grade. `tail_probability` is P(grade >= `min_grade`), and a document is `selected` if
        that is at least `min_probability`. A null or empty text has no features and is never selected.
        """
        model = docs.sparkSession.sparkContext.broadcast(self.model)
        texts_df = docs.select(
            documents.doc_id(), documents.text_hash(), documents.valid_text()
        )
        graded_df = map_texts(
            texts_df,
            partial(_grade_batch, model=model),
            f"{_GRADED_SCHEMA}, n_words long",
        )
        grade_idx = int(np.searchsorted(self.model.grades, min_grade))
        tail_probability = coalesce(get("tails", grade_idx), lit(0.0))
        is_selected = (tail_probability >= min_probability) & (col("n_words") > 0)
        return graded_df.withColumns(
            {"tail_probability": tail_probability, "selected": is_selected}
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the input rows that `grade` marks as `selected`, unchanged."""
        graded_df = self.grade(docs, min_grade, min_probability)
        return documents.exclude_documents(docs, graded_df.filter(~col("selected")))


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_values: int = MAX_TRAINING_VALUES,
    penalty: float = REG_PARAM,
) -> QualityGrader:
    """Train a grader on a sample of the documents with an integer grade in `ratings` (doc_id, grade).

    Training runs on the driver, so the sample is capped at `max_training_rows` documents and about
    `max_training_values` feature values. Null grades are ignored, and a document with several grades
    uses the highest. With only one distinct grade the model always predicts it; with none it predicts 0.
    """
    sample_df = documents.labelled_sample(docs, ratings, "grade", max_training_rows)
    schema = "doc_id long, label int, columns array<int>, values array<float>"
    features_df = store(map_texts(sample_df, _featurize_batch, schema), "features")
    n_values = features_df.agg(F.sum(size("columns"))).first()[0] or 1
    training_df = features_df.filter(
        _hash_to_unit_interval(col("doc_id")) < max_training_values / n_values
    )
    table = training_df.toArrow().sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    features = SparseRows(
        *map(np.asarray, (columns.values, values.values, columns.offsets))
    )
    return QualityGrader(
        fit_ordinal(features, table["label"].to_numpy(), 1 << _HASH_BITS, penalty)
    )


def extract_hashed_features(words: Words) -> SparseRows:
    """Return hashed features as sqrt(count / word count), which is comparable across text lengths.

    Each word yields three features: the word, its suffix and the distance to its previous occurrence.
    """
    text_idx = segment_ids(words.bounds)
    suffixes = pc.binary_slice(
        words.vocabulary, -_SUFFIX_BYTES, 1 << 31
    ).dictionary_encode()
    feature_groups = [
        (hash_words(words.vocabulary), words.codes),
        (hash_words(suffixes.dictionary), suffixes.indices.to_numpy()[words.codes]),
        (np.arange(64), _bucket_repeat_distances(words.codes, text_idx)),
    ]
    flat_indices = []
    for group_id, (hashes, codes) in enumerate(feature_groups):
        columns = hash_rows(np.full(len(hashes), group_id), hashes) >> (64 - _HASH_BITS)
        flat_indices.append(text_idx << _HASH_BITS | columns.astype(np.int64)[codes])
    sorted_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(run_start_mask(sorted_indices))
    rows, columns = np.divmod(sorted_indices[run_starts], 1 << _HASH_BITS)
    frequencies = np.diff(run_starts, append=len(sorted_indices)) / words.counts[rows]
    bounds = np.searchsorted(rows, np.arange(len(words.bounds)))
    return SparseRows(
        columns.astype(np.int32), np.sqrt(frequencies).astype(np.float32), bounds
    )


def _bucket_repeat_distances(codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0 if none."""
    order = stable_argsort(codes)
    repeat_idx = np.flatnonzero(
        ~(run_start_mask(codes[order]) | run_start_mask(text_idx[order]))
    )
    buckets = np.zeros(len(codes), np.int64)
    buckets[order[repeat_idx]] = np.frexp(order[repeat_idx] - order[repeat_idx - 1])[1]
    return buckets


def _hash_to_unit_interval(value: Column) -> Column:
    return F.hash(value) / 2**32 + 0.5


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return split_words(batch["text"].cast(pa.large_binary()).to_pylist(), lower=False)


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    features = extract_hashed_features(_tokenize_batch(batch))
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "columns": pa.ListArray.from_arrays(features.bounds, features.columns),
        "values": pa.ListArray.from_arrays(features.bounds, features.values),
    }


def _grade_batch(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    words = _tokenize_batch(batch)
    tail_probs = model.value.tails(extract_hashed_features(words))
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "expected_grade": tail_probs @ np.diff(model.value.grades, prepend=0),
        "tails": list(tail_probs),
        "n_words": words.counts,
    }

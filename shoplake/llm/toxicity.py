"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used by the features is also learned from the labelled texts, so it covers their
languages. Training features are computed out of fold: each text uses a lexicon fitted without its
own fold, so the trees see features as noisy as those of unseen texts. One fold is held out from
tree training and used to calibrate the raw scores into probabilities.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    sqrt,
    try_divide,
)

from shoplake.llm import documents
from shoplake.llm.tasks import Columns, map_texts, store
from shoplake.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    build_feature_matrix,
    term_uses,
)
from shoplake.operators.ordered import top_per_group

MAX_TRAINING_ROWS = 50_000
LEXICON_TERMS = 5_000

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# The fold assigned to texts at inference time. Its lexicon is fitted on all labelled texts.
_INFERENCE_FOLD = _NUM_FOLDS
_MIN_WEIGHT = 0.3
_WILSON_Z_SCORE = 2
_TREE_PARAMS = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.3, "maxBins": 64, "seed": 1}
# The isotonic fit has flat regions. Blending in the raw score at this weight preserves its ranking.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    If the training data lacks either class, `trees` is None and every score is `toxic_share`.
    """

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) per row, where score is the probability the full text is toxic.

        A null or empty text has an all-zero feature vector and is scored like any other.
        """
        if self.trees is None:
            return docs.select(documents.doc_id(), lit(self.toxic_share).alias("score"))
        inference_cols = {"fold": lit(_INFERENCE_FOLD), "label": lit(None).cast("int")}
        texts = docs.select(documents.doc_id(), documents.valid_text()).withColumns(
            inference_cols
        )
        scored = self.calibration.transform(
            _predict_raw_scores(self.trees, _extract_features(texts, self.lexicon))
        )
        score = (1 - _TIE_BREAK) * col("prediction") + _TIE_BREAK * col("vote")
        return scored.select("doc_id", score.alias("score"))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as a fraction of the trees' total gain."""
        importances = (
            self.trees.featureImportances.toArray().tolist() if self.trees else []
        )
        return dict(zip(FEATURES, importances, strict=False))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit on at most `max_training_rows` documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other label values and labels with no matching document are ignored. A document with
    conflicting labels is treated as toxic.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    fold = pmod(F.hash("doc_id"), lit(_NUM_FOLDS))
    sample = documents.labelled_sample(docs, valid_labels, "toxic", max_training_rows)
    sample = store(sample.withColumn("fold", fold), "labelled")
    counts = {
        (f, label): n
        for f, label, n in sample.groupBy("fold", "label").count().collect()
    }
    toxic_share = sum(label * n for (_, label), n in counts.items()) / max(
        sum(counts.values()), 1
    )
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)

    lexicon = _fit_lexicon(sample, toxic_share)
    train_df = calibration_df = store(_extract_features(sample, lexicon), "features")
    split_label_pairs = {(f == _CALIBRATION_FOLD, label) for f, label in counts}
    if len(split_label_pairs) == 4:
        is_holdout = col("fold") == _CALIBRATION_FOLD
        train_df, calibration_df = train_df.filter(~is_holdout), train_df.filter(
            is_holdout
        )
    # Use few partitions: the features are only a few megabytes, and every tree level runs a job.
    trees = GBTClassifier(**_TREE_PARAMS).fit(train_df.coalesce(4))
    calibration = IsotonicRegression(featuresCol="vote").fit(
        _predict_raw_scores(trees, calibration_df)
    )
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def _fit_lexicon(sample: DataFrame, toxic_share: float) -> Lexicon:
    """Weight each term by the lower confidence bound on its toxic rate.

    Weights are fitted once with each fold left out and once on all folds. Toxic occurrences are
    deduplicated by context, which keeps harmless words from duplicated texts out of the lexicon.
    """

    def extract_terms(label: int) -> DataFrame:
        texts = sample.filter(col("label") == label)
        return map_texts(texts, term_uses, "term string, fold int, context long")

    def count_out_of_fold(df: DataFrame, output_col: str) -> DataFrame:
        counts = [count_if(col("fold") != fold) for fold in range(_INFERENCE_FOLD + 1)]
        return df.groupBy("term").agg(array(*counts).alias(output_col))

    toxic_terms = (
        extract_terms(1).groupBy("term", "context").agg(F.min("fold").alias("fold"))
    )
    lower_bound = _wilson_lower_bound(
        col("n_toxic"), coalesce(get("clean", "fold"), lit(0))
    )
    weighted = (
        count_out_of_fold(toxic_terms, "toxic")
        .join(count_out_of_fold(extract_terms(0), "clean"), "term", "left")
        .select("term", "clean", posexplode("toxic").alias("fold", "n_toxic"))
        .select(
            "term",
            "fold",
            ((lower_bound - toxic_share) / (1 - toxic_share)).alias("weight"),
        )
        .filter(col("weight") >= _MIN_WEIGHT)
    )
    top_terms = top_per_group(
        weighted, ["fold"], [desc("weight"), "term"], LEXICON_TERMS
    ).toArrow()
    terms = top_terms["term"].combine_chunks().dictionary_encode()
    weights = np.zeros((len(terms.dictionary), _INFERENCE_FOLD + 1))
    weights[terms.indices.to_numpy(), top_terms["fold"].to_numpy()] = top_terms[
        "weight"
    ].to_numpy()
    return Lexicon(terms.dictionary, weights)


def _wilson_lower_bound(positives: Column, negatives: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of positives."""
    z, total = _WILSON_Z_SCORE, positives + negatives
    margin = z * sqrt(try_divide(positives * negatives, total) + z * z / 4)
    return (positives + z * z / 2 - margin) / (total + z * z)


def _extract_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    schema = "doc_id long, fold int, label int, features array<double>"
    features_df = map_texts(texts, partial(_featurize_batch, lexicon=lexicon), schema)
    return features_df.withColumn("features", array_to_vector("features"))


def _featurize_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> Columns:
    passthrough_cols = {name: batch[name] for name in ("doc_id", "fold", "label")}
    return passthrough_cols | {"features": list(build_feature_matrix(batch, lexicon))}


def _predict_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("vote")
    return trees.transform(features_df).select("doc_id", "label", raw_score)

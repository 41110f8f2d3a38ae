"""Cross-validation for tuning the churn model's regularization parameter C."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import chain, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shoplake.concurrency import run_concurrently
from shoplake.ml.features import select_labelled_rows
from shoplake.ml.metrics import measure
from shoplake.ml.model import ChurnModel
from shoplake.ml.preprocessing import Preprocessing
from shoplake.schemas import Silver
from shoplake.sources.literals import literal_df

_REPORT_SCHEMA = (
    "c_value double, fold_no int, train_rows bigint, test_rows bigint, roc_auc double, "
    "is_best boolean"
)


def cross_validate(
    silver: Silver,
    c_values: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    folds_at_once: int = 3,
) -> DataFrame:
    """Cross-validate each C value, keeping all versions of a customer in the same fold.

    `is_best` marks the C value with the highest mean `roc_auc`. Each fold is preprocessed and
    vectorized once for all C values. The vectors are cached during fitting, so lower
    `folds_at_once` if the executors are low on memory.
    """
    labelled_df = select_labelled_rows(silver).withColumn(
        "fold_no", expr(f"int(pmod(customer_id, {folds}))")
    )
    fold_sizes = dict(labelled_df.groupBy("fold_no").count().collect())
    fold_aucs = _compute_fold_aucs(
        _score_folds(labelled_df, c_values, folds, folds_at_once)
    )
    best_c = _select_best_c_value(fold_aucs)
    report = [
        {
            "c_value": c,
            "fold_no": fold_no,
            "train_rows": sum(fold_sizes.values()) - fold_sizes.get(fold_no, 0),
            "test_rows": fold_sizes.get(fold_no, 0),
            "roc_auc": fold_aucs.get(c, {}).get(fold_no),
            "is_best": c == best_c,
        }
        for c, fold_no in product(c_values, range(folds))
    ]
    return literal_df(silver.sparkSession, report, _REPORT_SCHEMA)


def _score_folds(
    df: DataFrame, c_values: Sequence[float], folds: int, folds_at_once: int
) -> list[DataFrame]:
    """Score each fold for each C value, skipping folds whose training data lacks a class."""

    def score_fold(fold_no: int) -> list[DataFrame]:
        train_df = df.filter(f"fold_no != {fold_no}")
        test_df = df.filter(f"fold_no = {fold_no}")
        preprocessing = Preprocessing.fit(train_df)
        if not preprocessing.has_both_classes:
            return []
        models = zip(
            c_values,
            ChurnModel.fit_each(train_df, preprocessing, c_values),
            strict=True,
        )
        return [
            model.score(test_df).withColumn("c_value", lit(float(c)))
            for c, model in models
        ]

    actions = [partial(score_fold, fold_no) for fold_no in range(folds)]
    return list(
        chain.from_iterable(run_concurrently(df.sparkSession, actions, folds_at_once))
    )


def _compute_fold_aucs(
    scored_dfs: Sequence[DataFrame],
) -> dict[float, dict[int, float]]:
    """Compute `roc_auc` by C value and fold in one job, omitting folds that lack a class."""
    fold_aucs = {}
    if scored_dfs:
        metrics_df = measure(reduce(DataFrame.union, scored_dfs), "c_value", "fold_no")
        for row in metrics_df.filter("roc_auc IS NOT NULL").collect():
            fold_aucs.setdefault(row.c_value, {})[row.fold_no] = row.roc_auc
    return fold_aucs


def _select_best_c_value(
    fold_aucs: Mapping[float, Mapping[int, float]],
) -> float | None:
    """Return the C value with the highest mean AUC across folds, choosing the smallest on ties."""
    return max(
        sorted(fold_aucs), key=lambda c: fmean(fold_aucs[c].values()), default=None
    )

"""Exact ranking metrics for binary labels, for groups of any size.

Rows are first counted per distinct score, which collapses ties before the shuffle. Running totals
over those counts then avoid sorting the whole group in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from shoplake.operators.ordered import with_running_aggregates


def class_counts_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count `positives` (label 1) and `negatives` (label 0) for each group and distinct score.

    `positives_before` counts positives with a lower score and `positives_total` counts all
    positives in the group; likewise for negatives.
    """
    counts_df = df.groupBy(*group_cols, score_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    return with_running_aggregates(
        counts_df, group_cols, [score_col], sums=["positives", "negatives"]
    )


def roc_auc() -> Column:
    """Return the exact ROC AUC as an aggregate expression over `class_counts_by_score`.

    This is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. The result is null if either class is absent.
    """
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(concordant_pairs, total_pairs)

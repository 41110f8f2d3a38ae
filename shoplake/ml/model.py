"""The churn classifier: L2-penalized logistic regression on unscaled, one-hot encoded features."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, lit

from shoplake.ml.preprocessing import Preprocessing
from shoplake.schemas import LABEL
from shoplake.sources import storage
from shoplake.sources.literals import literal_df
from shoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
THRESHOLD = 0.5

# A single outlier can slow the optimizer enough that it stops far from the minimum. A fit is only
# accepted if its gradient is near zero, and is otherwise retried with early stopping disabled.
_TOLERANCES = (1e-6, 0.0)
_GRADIENT_TOLERANCE = 1e-4
_WEIGHT_SCHEMA = "feature string, category string, support_rows bigint, weight double"


@dataclass(frozen=True)
class ChurnModel:
    """Fitted preprocessing and classifier. `weights` follow the `Preprocessing.places` layout.

    Scoring uses joins and arithmetic instead of feature vectors, for both batch and streaming.
    """

    preprocessing: Preprocessing
    intercept: float
    weights: list[float]
    converged: bool = True

    @classmethod
    def fit(cls, labelled_df: DataFrame, c: float = 1.0) -> "ChurnModel":
        """Fit by minimizing `c` times the total log loss plus half the sum of squared weights."""
        return cls.fit_each(labelled_df, Preprocessing.fit(labelled_df), [c])[0]

    @classmethod
    def fit_each(
        cls,
        labelled_df: DataFrame,
        preprocessing: Preprocessing,
        c_values: Sequence[float],
    ) -> list["ChurnModel"]:
        """Fit one model per value in `c_values`, reusing the same feature vectors.

        A fit that does not converge in 200 iterations logs a warning and has `converged=False`.
        """
        if not preprocessing.has_both_classes:
            raise ValueError("Training needs both churned and active customers.")
        vectors_df = preprocessing.vectorize(labelled_df)
        vectors_df = (
            materialize(vectors_df, "vectors") if len(c_values) > 1 else vectors_df
        )
        return [cls._fit_to_minimum(vectors_df, preprocessing, c) for c in c_values]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        """Load a model written by `save`."""
        classifier = storage.read_json(
            spark, storage.join_path(folder, "classifier.json")
        )
        return cls(Preprocessing.load(spark, folder), **classifier)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preprocessing state and classifier to a new folder."""
        self.preprocessing.save(spark, folder)
        classifier = {
            name: getattr(self, name) for name in ("intercept", "weights", "converged")
        }
        path = storage.join_path(folder, "classifier.json")
        storage.write_text(spark, path, json.dumps(classifier, indent=2))

    def score(self, df: DataFrame, explain: bool = False) -> DataFrame:
        """Add `churn_probability` and `prediction` to a DataFrame containing the features.

        `explain` also adds `<feature>_effect`: the feature's contribution to the log odds of
        churn, relative to a baseline customer with the imputation value for every feature.
        """
        output_cols = [self._probability().alias("churn_probability")]
        if explain:
            terms = self._parts()
            effects = {
                name: term - self._typical_part(name) for name, term in terms.items()
            }
            output_cols += [
                effect.alias(f"{name}_effect") for name, effect in effects.items()
            ]
        weighted_df = self.preprocessing.weigh(
            self.preprocessing.fill(df), self.weights
        )
        scored = weighted_df.select(*df.columns, *output_cols)
        return scored.withColumn(
            "prediction", (col("churn_probability") > THRESHOLD).cast("int")
        )

    def terms(self) -> DataFrame:
        """Return `weight` and `support_rows` for the intercept, numeric features and categories.

        The intercept comes first, followed by the other terms in feature vector order.
        """
        prep = self.preprocessing
        weights = {"intercept": self.intercept, **dict(zip(prep.medians, self.weights))}
        numeric_terms = [
            {
                "feature": name,
                "support_rows": prep.row_count,
                "weight": weight,
                "place": index,
            }
            for index, (name, weight) in enumerate(weights.items(), start=-1)
        ]
        schema = f"{_WEIGHT_SCHEMA}, place int"
        terms_df = literal_df(prep.categories.sparkSession, numeric_terms, schema)
        for name in prep.texts:
            categories_df = prep.categories.filter(col("feature") == name)
            weighted_df = categories_df.join(
                prep.slot_weights(name, self.weights), "slot"
            )
            indexed_df = weighted_df.withColumn(
                "place", col("slot") + prep.places()[name].start
            )
            terms_df = terms_df.union(indexed_df.select(*terms_df.columns))
        return terms_df.orderBy("place").drop("place")

    @classmethod
    def _fit_to_minimum(
        cls, vectors_df: DataFrame, prep: Preprocessing, c: float
    ) -> "ChurnModel":
        """Fit the classifier, retrying without early stopping if it has not converged.

        Spark averages the loss over the n rows, so `regParam` is 1 / (c * n). It always scales
        features during optimization; disabling `standardization` penalizes the unscaled weights.
        """
        reg_param = 1 / (c * prep.row_count)
        classifier = LogisticRegression(
            labelCol=LABEL,
            family="binomial",
            maxIter=MAX_ITERATIONS,
            regParam=reg_param,
            standardization=False,
        )
        for tolerance in _TOLERANCES:
            lr_model = classifier.setTol(tolerance).fit(
                vectors_df.select(LABEL, "features")
            )
            model = cls(
                prep, lr_model.intercept, lr_model.coefficients.toArray().tolist()
            )
            if (
                max_grad := model._steepest_slope(vectors_df, reg_param)
            ) <= _GRADIENT_TOLERANCE:
                return model
        log.warning(
            "The fit has not converged: its objective still has a slope of %.2g.",
            max_grad,
        )
        return replace(model, converged=False)

    def _steepest_slope(self, imputed_df: DataFrame, reg_param: float) -> float:
        """Return the largest absolute gradient component of the mean objective.

        Only the intercept and numeric weights are checked. Each numeric feature is scaled by its
        median, which is robust to outliers.
        """
        medians = self.preprocessing.medians
        residual = self._probability() - col(LABEL)
        gradients = [
            (avg(residual * col(f"{name}_filled")) + reg_param * weight)
            / (abs(median) or 1)
            for (name, median), weight in zip(medians.items(), self.weights)
        ]
        weighted_df = self.preprocessing.weigh(imputed_df, self.weights)
        return max(map(abs, weighted_df.agg(avg(residual), *gradients).first()))

    def _parts(self) -> dict[str, Column]:
        return {name: col(f"{name}_part") for name in self.preprocessing.places()}

    def _probability(self) -> Column:
        log_odds = sum(self._parts().values(), lit(self.intercept))
        return 1 / (1 + exp(-log_odds))

    def _typical_part(self, feature: str) -> float:
        prep = self.preprocessing
        weights = self.weights[prep.places()[feature]]
        if feature in prep.medians:
            return prep.medians[feature] * weights[0]
        return weights[prep.texts[feature].commonest_slot]

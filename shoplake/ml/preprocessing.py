"""Imputation, categorical encoding and feature vector assembly for the churn model."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    when,
)

from shoplake.concurrency import run_concurrently
from shoplake.functions.values import finite
from shoplake.ml import features
from shoplake.ml.features import NUMERIC_FEATURES, TEXT_FEATURES
from shoplake.operators.medians import exact_medians
from shoplake.operators.ordered import with_running_aggregates
from shoplake.schemas import FEATURES, LABEL, Requests, Silver
from shoplake.sources import storage
from shoplake.sources.scratch import materialize

_CATEGORY_SCHEMA = "feature string, category string, slot int, support_rows bigint"


@dataclass(frozen=True)
class CategoricalFeature:
    """A feature's cardinality (`slots`) and mode (`commonest`). Ties go to the smallest value."""

    slots: int
    commonest: str
    commonest_slot: int


@dataclass(frozen=True)
class Preprocessing:
    """Imputation values and category indices fitted on the training data.

    `categories` is a DataFrame, so cardinality is unbounded. For each `feature` and `category` it
    holds the index in code point order (`slot`) and the post-imputation count (`support_rows`).
    """

    churned_rows: int
    active_rows: int
    medians: dict[str, float]
    texts: dict[str, CategoricalFeature]
    categories: DataFrame

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "Preprocessing":
        """Fit on labelled rows. The median defaults to 0 for a numeric feature with no values."""
        feature_cols = features.feature_columns(labelled_df)
        numeric_cols = [name for name in NUMERIC_FEATURES if name in feature_cols]
        categorical_cols = [name for name in TEXT_FEATURES if name in feature_cols]
        compute_medians = partial(exact_medians, labelled_df, numeric_cols)
        count_values = partial(_count_values, labelled_df, categorical_cols)
        medians, stats = run_concurrently(
            labelled_df.sparkSession, [compute_medians, count_values]
        )
        return cls(
            medians={name: median or 0.0 for name, median in medians.items()}, **stats
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessing":
        """Load the preprocessing state written by `save`."""
        fields = storage.read_json(
            spark, storage.join_path(folder, "preprocessing.json")
        )
        fields["texts"] = {
            name: CategoricalFeature(**stats) for name, stats in fields["texts"].items()
        }
        table_path = storage.join_path(folder, "categories")
        return cls(
            **fields, categories=spark.read.schema(_CATEGORY_SCHEMA).parquet(table_path)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the categories as Parquet and the remaining fields as JSON."""
        self.categories.write.parquet(storage.join_path(folder, "categories"))
        fields = {
            name: getattr(self, name)
            for name in ("churned_rows", "active_rows", "medians")
        }
        fields["texts"] = {name: asdict(stats) for name, stats in self.texts.items()}
        path = storage.join_path(folder, "preprocessing.json")
        storage.write_text(spark, path, json.dumps(fields, indent=2))

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return self.churned_rows + self.active_rows

    @property
    def has_both_classes(self) -> bool:
        """Whether the rows hold both churned and active customers."""
        return self.churned_rows > 0 and self.active_rows > 0

    def places(self) -> dict[str, slice]:
        """Return each feature's slice of the feature vector: numeric first, then categorical."""
        widths = dict.fromkeys(self.medians, 1)
        widths |= {name: stats.slots for name, stats in self.texts.items()}
        bounds = pairwise(accumulate(widths.values(), initial=0))
        return {name: slice(*span) for name, span in zip(widths, bounds, strict=True)}

    def fill(self, rows: DataFrame) -> DataFrame:
        """Add imputed `<feature>_filled` columns, plus `<feature>_slot` for categorical features.

        The slot is the imputed value's category index, or one past the last index if unseen.
        Spark broadcasts the category table if it is small, and otherwise splits skewed partitions.
        """
        imputed = {
            name: coalesce(finite(name), lit(med)) for name, med in self.medians.items()
        }
        rows = rows.withColumns(
            {f"{name}_filled": value for name, value in imputed.items()}
        )
        for name, stats in self.texts.items():
            imputed_col = f"{name}_filled"
            slot = f"{name}_slot"
            lookup_df = self.categories.filter(col("feature") == name).select(
                "category", "slot"
            )
            meta = {"ml_attr": {"type": "nominal", "num_vals": stats.slots + 1}}
            rows = (
                rows.withColumn(imputed_col, coalesce(name, lit(stats.commonest)))
                .join(lookup_df.toDF(imputed_col, slot), imputed_col, "left")
                .withColumn(
                    slot, coalesce(slot, lit(stats.slots)).alias(slot, metadata=meta)
                )
            )
        return rows

    def slot_weights(self, feature: str, weights: Sequence[float]) -> DataFrame:
        """Extract a categorical feature's `weight` per `slot` from the full weight vector."""
        values = pa.array(weights[self.places()[feature]], pa.float64())
        table = pa.table(
            {"slot": pa.array(range(len(values)), pa.int32()), "weight": values}
        )
        return self.categories.sparkSession.createDataFrame(table)

    def weigh(self, df: DataFrame, weights: Sequence[float]) -> DataFrame:
        """Add each feature's term of the weighted sum, `<feature>_part`, to the `fill` output."""
        for name, weight in zip(self.medians, weights):
            df = df.withColumn(f"{name}_part", col(f"{name}_filled") * weight)
        for name in self.texts:
            slot, term_col = f"{name}_slot", f"{name}_part"
            df = df.join(
                self.slot_weights(name, weights).toDF(slot, term_col), slot, "left"
            )
            df = df.withColumn(term_col, coalesce(term_col, lit(0.0)))
        return df

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Apply `fill` and assemble the `features` vector column.

        The encoder drops only the last slot, which is reserved for unseen values. Every known
        category therefore has its own entry, and unseen categories encode as all zeros.
        """
        rows = self.fill(rows)
        one_hot = {f"{name}_slot": f"{name}_one_hot" for name in self.texts}
        if one_hot:
            encoder = OneHotEncoder(
                inputCols=list(one_hot), outputCols=list(one_hot.values())
            )
            rows = encoder.fit(rows).transform(rows)
        input_cols = [*(f"{name}_filled" for name in self.medians), *one_hot.values()]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            rows
        )


def fill_values(silver: Silver) -> DataFrame:
    """Report each feature's imputation value: exact median if numeric, mode if categorical."""
    labelled_df = features.select_labelled_rows(silver)
    medians = exact_medians(labelled_df, NUMERIC_FEATURES)
    median = coalesce(
        *(when(col("feature") == name, med) for name, med in medians.items())
    )
    report_df = (
        features.unpivot_features(labelled_df, FEATURES)
        .groupBy(
            "feature", "text", expr("number IS NULL AND text IS NULL AS is_missing")
        )
        .count()
        .groupBy("feature")
        .agg(
            expr("sum(if(is_missing, 0, count)) AS present_count"),
            expr("sum(if(is_missing, count, 0)) AS missing_count"),
            expr("min_by(text, struct(is_missing, -count, text)) AS fill_text"),
        )
    )
    count_cols = ["present_count", "missing_count"]
    return features.add_missing_feature_rows(report_df, FEATURES, count_cols).select(
        "feature", *count_cols, median.cast("double").alias("fill_number"), "fill_text"
    )


def encode_records(requests: Requests, silver: Silver) -> DataFrame:
    """Encode scoring records as feature vectors, using preprocessing fitted on silver."""
    prep = Preprocessing.fit(features.select_labelled_rows(silver))
    slots = dict.fromkeys(TEXT_FEATURES, lit(None))
    for name, stats in prep.texts.items():
        slots[name] = nullif(f"{name}_slot", lit(stats.slots))
    return prep.vectorize(features.distinct_request_records(requests)).select(
        "request_id",
        "record_no",
        *(col(f"{name}_filled").alias(name) for name in prep.medians),
        *(slot.cast("int").alias(f"{name}_slot") for name, slot in slots.items()),
        vector_to_array("features").alias("features"),
    )


def _count_values(rows: DataFrame, texts: Sequence[str]) -> dict:
    """Compute all `Preprocessing` fields except `medians`.

    The label is treated as a categorical feature so that it is counted in the same pass.
    """
    columns = [LABEL, *texts]
    counts_df = materialize(
        rows.select(*(col(name).cast("string") for name in columns))
        .unpivot([], columns, "feature", "category")
        .groupBy("feature", "category")
        .count(),
        "counts",
    )
    summary_df = counts_df.groupBy("feature").agg(
        count("category").alias("slots"),
        expr(
            "min_by(category, struct(category IS NULL, -count, category)) AS commonest"
        ),
        expr("sum(if(category IS NULL, count, 0)) AS missing"),
        *(
            expr(f"sum(if(category = '{n}', count, 0)) AS rows_with_{n}")
            for n in (0, 1)
        ),
    )
    non_null_df = counts_df.filter("category IS NOT NULL").withColumn("one", lit(1))
    indexed_df = materialize(
        with_running_aggregates(non_null_df, ["feature"], ["category"], sums=["one"])
        .withColumn("slot", col("one_before").cast("int"))
        .join(broadcast(summary_df), "feature"),
        "categories",
    )
    modes = {
        row.feature: row for row in indexed_df.filter("category = commonest").collect()
    }
    stats = {
        n: CategoricalFeature(row.slots, row.category, row.slot)
        for n, row in modes.items()
    }
    label_row = modes.get(LABEL)
    support_expr = "count + if(category = commonest, missing, 0) AS support_rows"
    return {
        "churned_rows": label_row.rows_with_1 if label_row else 0,
        "active_rows": label_row.rows_with_0 if label_row else 0,
        "texts": {name: stats[name] for name in texts if name in modes},
        "categories": indexed_df.filter(col("feature") != LABEL).selectExpr(
            "feature", "category", "slot", support_expr
        ),
    }

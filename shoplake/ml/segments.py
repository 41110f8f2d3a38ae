"""Customer segmentation using k-means on standardized numeric features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    element_at,
    expr,
    lit,
    max_by,
    stddev_pop,
)

from shoplake.concurrency import run_concurrently
from shoplake.functions.values import finite
from shoplake.ml.features import NUMERIC_FEATURES, SEED
from shoplake.quality.suites import value_rules_for
from shoplake.schemas import Silver
from shoplake.silver.versions import get_current_customers
from shoplake.sources.scratch import materialize

Point = Sequence[float]


def segment_customers(silver: Silver, segments: int = 5, starts: int = 2) -> DataFrame:
    """Cluster current customers into segments by age, income and order behaviour.

    Customers are included only if all four features are finite and pass their quality rules. The
    lowest-cost of `starts` k-means runs is used. `squared_distance` is measured to the mean of the
    customer's segment.
    """
    points_df = _standardize_features(
        materialize(_filter_valid_customers(silver), "customers")
    )
    centroids = (
        [] if points_df.isEmpty() else _fit_best_centroids(points_df, segments, starts)
    )
    centroids, means = _reseed_empty_clusters(points_df, centroids, segments)
    distances = array(*map(_squared_distance, means)).cast("array<double>")
    distance = element_at(distances, col("segment_no")).alias("squared_distance")
    return _assign_clusters(points_df, centroids).select(
        "customer_id", "churn", "segment_no", distance
    )


def _filter_valid_customers(silver: DataFrame) -> DataFrame:
    customers = get_current_customers(silver, *NUMERIC_FEATURES, "churn")
    for rule in value_rules_for(NUMERIC_FEATURES):
        customers = customers.filter(
            finite(rule.column).isNotNull() & ~rule.offends(customers)
        )
    return customers.select("customer_id", "churn", *NUMERIC_FEATURES)


def _standardize_features(customers: DataFrame) -> DataFrame:
    stats = customers.agg(
        *(array(avg(c), stddev_pop(c)) for c in NUMERIC_FEATURES)
    ).first()
    return customers.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(NUMERIC_FEATURES, stats, strict=True)
        }
    )


def _fit_best_centroids(
    points_df: DataFrame, segments: int, starts: int
) -> list[Point]:
    vectors_df = points_df.select(
        array_to_vector(array(*NUMERIC_FEATURES)).alias("features")
    )
    estimators = [
        KMeans(k=segments, seed=SEED + n, maxIter=100, tol=0.005) for n in range(starts)
    ]
    models = run_concurrently(
        points_df.sparkSession, [partial(e.fit, vectors_df) for e in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[Point], segments: int
) -> tuple[list[Point], list[Point]]:
    """Reseed empty clusters with the farthest points, and return the centroids and cluster means.

    A cluster whose centroid is a data point is never empty, so the loop ends after a few passes.
    """
    while True:
        clusters = (
            _assign_clusters(points_df, centroids)
            .groupBy("segment_no")
            .agg(
                array(*map(avg, NUMERIC_FEATURES)).alias("mean"),
                F.max("to_centre").alias("radius"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.segment_no)
        centroids = [centroids[cluster.segment_no - 1] for cluster in clusters]
        if len(clusters) == segments or not any(cluster.radius for cluster in clusters):
            return centroids, [cluster.mean for cluster in clusters]
        farthest_point = max_by(array(*NUMERIC_FEATURES), "to_centre")
        centroids.append(
            _assign_clusters(points_df, centroids).agg(farthest_point).first()[0]
        )


def _assign_clusters(points_df: DataFrame, centroids: list[Point]) -> DataFrame:
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    return points_df.withColumn("distances", distances).selectExpr(
        *points_df.columns,
        "array_min(distances) AS to_centre",
        "int(array_position(distances, array_min(distances))) AS segment_no",
    )


def _squared_distance(point: Point) -> Column:
    coordinates = zip(NUMERIC_FEATURES, point, strict=True)
    diffs = [f"({name} - double('{value!r}'))" for name, value in coordinates]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

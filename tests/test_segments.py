"""Test customer segmentation against the best of several NumPy k-means runs."""

import numpy as np
import pytest

from shoplake.ml import queries, segments
from shoplake.ml.features import NUMERIC_FEATURES
from shoplake.silver.sql import CURRENT_CUSTOMERS
from tests.exact_model import is_finite
from tests.support import index_by_key, customer, silver


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array([points[labels == n].mean(axis=0) for n in range(5)])


def best_kmeans_cost(points, n_init=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < 5:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(30):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def is_plausible(row):
    values = [row[name] for name in NUMERIC_FEATURES]
    return (
        all(is_finite(value) and value >= 0 for value in values) and row["age"] <= 120
    )


def test_segmentation_cost_is_close_to_reference_kmeans(spark, large_sample):
    valid_rows = list(filter(is_plausible, large_sample.rows(CURRENT_CUSTOMERS)))
    actual = index_by_key(
        queries.customer_segments(spark, large_sample.path).collect(), "customer_id"
    )
    assert actual.keys() == index_by_key(valid_rows, "customer_id").keys()
    assignments = [actual[(row["customer_id"],)] for row in valid_rows]

    points = np.array([[row[name] for name in NUMERIC_FEATURES] for row in valid_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment_no - 1 for row in assignments])
    distances = squared_distances(points, compute_centroids(points, labels))
    actual_distances = np.array([row.squared_distance for row in assignments])
    assert np.allclose(actual_distances, distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert actual_distances.sum() <= 1.15 * best_kmeans_cost(points)


@pytest.mark.parametrize("distinct_ages", [0, 2, 5])
def test_up_to_k_distinct_points_each_get_own_segment(spark, distinct_ages):
    ages = enumerate([*range(distinct_ages), *[0] * 40 * distinct_ages])
    rows = [
        customer(n, age=age, annual_income_usd=0.1, total_orders=3) for n, age in ages
    ]
    assignments = segments.segment_customers(silver(spark, rows), starts=1).collect()
    assert {row.segment_no for row in assignments} == set(range(1, distinct_ages + 1))
    assert [row.squared_distance for row in assignments] == pytest.approx(
        [0] * len(rows)
    )

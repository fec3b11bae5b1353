"""Tests for clustering against a pure-Python reference k-means that uses integer arithmetic."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import avg

from lapforge.llm.clustering import KMeans, Pivots, assign_clusters, cluster_vectors
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def reference_k_means(
    rows: list[tuple], config: KMeans
) -> tuple[list[tuple], list[list[int]]]:
    def get_sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    centroids = [
        vector for _, vector in sorted(vectors, key=get_sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in vectors]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ], centroids


def assert_matches_reference(
    spark, rows: list[tuple], config: KMeans, invalid_rows: list[tuple] = ()
):
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, *invalid_rows]).repartition(3),
        "vector cluster distance draw",
    )
    result = cluster_vectors(df, config)
    assignments, centroids = reference_k_means(rows, config)
    assert_rows(result.members.drop("measured"), assignments)
    assert result.centroids == centroids
    assert result.inertias == [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    return result


def test_well_separated_clusters_match_reference_with_few_distance_computations(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 6))[rng.integers(12, size=600)] + 0.03 * rng.normal(
        size=(600, 6)
    )
    result = assert_matches_reference(
        spark,
        list(enumerate(points.tolist())),
        KMeans(clusters=12, rounds=3, dimensions=6),
    )
    assert result.members.agg(avg("measured")).first()[0] < 3


@pytest.mark.parametrize("pivots", [0, 8])
def test_handles_ties_duplicate_rows_and_invalid_vectors(spark, pivots):
    grid = np.random.default_rng(2).integers(-2, 2, size=(90, 2)).astype(float).tolist()
    rows = [*enumerate(grid), *[(7, grid[7])] * 40, (None, [-0.5, 9.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [0.0] * 3,
    ]
    config = KMeans(rounds=3, dimensions=2, scale=1, pivots=pivots)
    assert_matches_reference(spark, rows, config, list(enumerate(invalid_vectors, 100)))


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_identical_vectors_than_clusters(spark, count):
    assert_matches_reference(
        spark, [(vec_id, [0.25, -0.3]) for vec_id in range(count)], KMeans(dimensions=2)
    )


@pytest.mark.parametrize("direction", [(0.5**0.5, 0.5**0.5), (1.0, 0.0)])
def test_results_are_exact_near_max_vector_norm(spark, direction):
    config = KMeans(clusters=1, rounds=1, dimensions=2, scale=1)
    boundary_vector = [
        (config.longest_vector - 0.001) * component for component in direction
    ]
    result = assert_matches_reference(
        spark,
        [
            (vec_id, [x * (-1) ** vec_id for x in boundary_vector])
            for vec_id in range(41)
        ],
        config,
    )
    assert result.inertias[0] > 2**63


def test_vector_with_one_large_component_is_not_dropped(spark):
    points = np.random.default_rng(4).normal(size=(30, 64))
    points[3, 5], points[4, 5] = 1e6, -1e6
    assert_matches_reference(spark, list(enumerate(points.tolist())), KMeans(rounds=2))


def test_assigns_new_vectors_to_nearest_centroid(spark):
    config = KMeans(dimensions=2, scale=2)
    centroids = [[0, 0], [4, 0], [4, 0], [0, 9]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.9, -0.1]),
        (2, [1.9, -0.1]),
        (None, [0.0, 4.0]),
        (4, None),
        (5, [math.nan, 0.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "vector cluster to_pivots"
    )
    assignments = assign_clusters(df, centroids, config)
    assert_rows(
        assignments.drop("measured"), [(1, 0, 4), (2, 1, 2), (2, 1, 2), (None, 3, 1)]
    )
    assert assign_clusters(df, [], config).isEmpty()
    assert assign_clusters(make_df(spark, SCHEMA, []), centroids, config).isEmpty()


@pytest.mark.parametrize(
    ("dimensions", "size"), [(1, 10**9), (2, 4), (2, 10**9), (64, 10**8)]
)
def test_lower_bound_holds_even_when_triangle_inequality_is_tight(dimensions, size):
    points = np.random.default_rng(3).integers(-size, size, size=(200, dimensions))
    points = np.concatenate([points, points + 1])
    pivots = Pivots(points, 8)
    bounds = pivots.lower_bounds(pivots.distances(points), pivots.distances(points))
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(2)
    assert (bounds <= squared_distances).all()
    assert (bounds[0] >= 0.999 * squared_distances[0] - 1)[
        squared_distances[0] > size
    ].all()

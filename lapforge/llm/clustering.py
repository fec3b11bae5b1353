"""Exact k-means on integer vectors, using Ptolemaic pivots to prune distance computations.

For any four points, d(x,c) d(p,q) >= |d(x,p) d(c,q) - d(x,q) d(c,p)| (Hetland, 2009). Each vector's distances to a
few fixed pivots are precomputed and stored with it. In every iteration they give a lower bound on its distance to each
centroid, and exact integer distances are computed only for the centroids that the bound cannot prune.

Each iteration is one scan with no shuffle of the vectors: only each task's partial sums per cluster are merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    col,
    concat,
    floor,
    lit,
    sha2,
    sqrt,
    transform,
)

from lapforge.llm.frames import iter_chunks, column, to_list_array, with_fields
from lapforge.runtime import materialize

_CHUNK_VALUES = 256 * 1024
# Well above the relative error of the few double-precision operations used to compute a bound.
_BOUND_TOLERANCE = 2.0**-40


@dataclass(frozen=True)
class KMeans:
    """K-means configuration. The pivots, and the ``pivot_sample`` they are selected from, never affect the clusters."""

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3
    pivots: int = 8
    pivot_sample: int = 256

    @property
    def longest_vector(self) -> int:
        """The maximum L2 norm of a scaled vector for which every squared distance fits in int64 after rounding."""
        return math.isqrt(2**63 - 1) // 2 - 2 * self.dimensions


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``."""

    members: DataFrame
    """Assignments: ``vec_id``, ``cluster``, squared ``distance`` and ``measured`` (exact distances computed)."""
    centroids: list[list[int]]
    inertias: list[int]
    """The sum of ``distance`` over each cluster."""


class Pivots:
    """Fixed reference points used to compute a lower bound on the distance between any two vectors."""

    def __init__(self, sample: np.ndarray, count: int):
        """Select up to ``count`` distinct vectors from ``sample`` by farthest-first traversal."""
        pivot_indices = []
        min_distances = np.full(len(sample), np.iinfo(np.int64).max)
        while len(pivot_indices) < count and min_distances.any():
            pivot_indices.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances, _squared_distances(sample, sample[pivot_indices[-1]])
            )
        self.points = sample[pivot_indices]
        self._between = self.distances(self.points)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each vector to each pivot."""
        squared = [_squared_distances(vectors, point) for point in self.points]
        return np.sqrt(np.reshape(squared, (len(self.points), len(vectors))).T)

    def lower_bounds(
        self, vector_dists: np.ndarray, centroid_dists: np.ndarray
    ) -> np.ndarray:
        """Return an integer lower bound on each squared vector-centroid distance, given their pivot ``distances``."""
        bounds = np.zeros((len(vector_dists), len(centroid_dists)))
        for p, q in combinations(range(len(self.points)), 2):
            pq_term = np.outer(vector_dists[:, p], centroid_dists[:, q])
            qp_term = np.outer(vector_dists[:, q], centroid_dists[:, p])
            np.maximum(
                bounds,
                (np.abs(pq_term - qp_term) - _BOUND_TOLERANCE * (pq_term + qp_term))
                / self._between[p, q],
                out=bounds,
            )
        return np.floor(bounds * bounds * (1 - _BOUND_TOLERANCE)).astype(np.int64)


class _NearestCentroidSearch:
    """Nearest-centroid search with pivot pruning. Ties go to the lowest centroid index."""

    def __init__(self, centroids: np.ndarray, pivots: Pivots):
        self.centroids = centroids
        self._pivots = pivots
        self._to_pivots = pivots.distances(centroids)
        num_clusters, num_dims = centroids.shape
        self.chunk_size = _CHUNK_VALUES * num_dims // max(num_clusters, num_dims)

    def nearest(
        self, vectors: pa.Array, pivot_distances: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index, squared distance and number of exact distances computed."""
        points = _to_matrix(vectors, np.int64)
        bounds = self._pivots.lower_bounds(
            _to_matrix(pivot_distances, np.float64), self._to_pivots
        )
        initial_ids = bounds.argmin(1).astype(np.int32)
        best_ids = initial_ids.copy()
        min_dists = _squared_distances(points, self.centroids[initial_ids])
        eval_counts = np.ones_like(initial_ids)
        for cluster_id, centroid in enumerate(self.centroids):
            candidates = np.flatnonzero(
                (bounds[:, cluster_id] <= min_dists) & (initial_ids != cluster_id)
            )
            dists = _squared_distances(points[candidates], centroid)
            is_better = (dists < min_dists[candidates]) | (
                dists == min_dists[candidates]
            ) & (cluster_id < best_ids[candidates])
            best_ids[candidates[is_better]], min_dists[candidates[is_better]] = (
                cluster_id,
                dists[is_better],
            )
            eval_counts[candidates] += 1
        return best_ids, min_dists, eval_counts


def cluster_vectors(
    embeddings: DataFrame,
    settings: KMeans = KMeans(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Run k-means on the vectors, quantizing each component x to the integer ``floor(scale * x)``.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<id>`` (null ids last) and updated to
    the floored mean of their members. An empty cluster keeps its centroid. Ties go to the lowest centroid index.

    Vectors are dropped if they are null, have the wrong dimensionality, contain a null or non-finite value, or have a
    norm above ``longest_vector``. Rows are not deduplicated, and other columns are ignored. The number of centroids
    is capped at the number of vectors, so empty input yields no centroids and no members.
    """
    vectors_df = _quantize_vectors(embeddings, settings, id_col, vector_col)
    sample_hash = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    ordered_df = vectors_df.select(sample_hash.alias("draw"), "vector").orderBy(
        asc_nulls_last("draw"), "vector"
    )
    sample = [
        row.vector
        for row in ordered_df.take(max(settings.clusters, settings.pivot_sample))
    ]
    sample = np.array(sample, np.int64).reshape(-1, settings.dimensions)
    pivots = Pivots(sample, settings.pivots)
    cached_df = materialize(_with_pivot_distances(vectors_df, pivots))

    search = _NearestCentroidSearch(sample[: settings.clusters], pivots)
    for _ in range(settings.rounds):
        new_centroids = _update_centroids(cached_df, search)
        if np.array_equal(new_centroids, search.centroids):
            break
        search = _NearestCentroidSearch(new_centroids, pivots)

    members_df = materialize(_assign_nearest_centroids(cached_df, search))
    inertias = dict(
        members_df.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(28, 0)")))
        .collect()
    )
    centroids = search.centroids.tolist()
    return Clustering(
        members_df,
        centroids,
        [int(inertias.get(cluster_id, 0)) for cluster_id in range(len(centroids))],
    )


def assign_clusters(
    embeddings: DataFrame,
    centroids: Sequence[Sequence[int]],
    settings: KMeans = KMeans(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign new vectors to the nearest of the previously fitted ``centroids``, in one scan without a shuffle.

    Output columns, tie-breaking and vector filtering match ``cluster_vectors``. Pivots are selected from the
    centroids. The result is empty if there are no centroids.
    """
    points = np.array(centroids, np.int64).reshape(len(centroids), settings.dimensions)
    pivots = Pivots(points, settings.pivots)
    vectors_df = _quantize_vectors(embeddings, settings, id_col, vector_col).filter(
        lit(len(points) > 0)
    )
    return _assign_nearest_centroids(
        _with_pivot_distances(vectors_df, pivots),
        _NearestCentroidSearch(points, pivots),
    )


def _quantize_vectors(
    embeddings: DataFrame, settings: KMeans, id_col: str, vector_col: str
) -> DataFrame:
    scaled = transform(column(vector_col), lambda x: x.cast("double") * settings.scale)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return (
        embeddings.select(column(id_col).alias("vec_id"), scaled.alias("vector"))
        .filter(
            (array_size("vector") == settings.dimensions)
            & (norm <= settings.longest_vector)
        )
        .withColumn("vector", transform("vector", lambda x: floor(x).cast("int")))
    )


def _assign_nearest_centroids(
    vectors_df: DataFrame, search: _NearestCentroidSearch
) -> DataFrame:
    output_schema = "cluster int, distance bigint, measured int"
    input_cols = (col("vector"), col("to_pivots"))
    return with_fields(
        vectors_df,
        search.nearest,
        output_schema,
        *input_cols,
        chunk_size=search.chunk_size,
    ).drop("vector", "to_pivots")


def _with_pivot_distances(vectors_df: DataFrame, pivots: Pivots) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> list[pa.Array]:
        distances = pivots.distances(_to_matrix(vectors, np.int64))
        return [
            to_list_array(
                np.arange(len(vectors) + 1) * len(pivots.points), distances.ravel()
            )
        ]

    return with_fields(
        vectors_df, compute_distances, "to_pivots array<double>", col("vector")
    )


def _update_centroids(
    vectors_df: DataFrame, search: _NearestCentroidSearch
) -> np.ndarray:
    """Run one k-means iteration, collecting only each cluster's per-dimension sums and count to the driver."""
    num_clusters, num_dims = search.centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_clusters, num_dims + 1), np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["vector"], search.chunk_size):
                assignments, _, _ = search.nearest(
                    batch["vector"][chunk], batch["to_pivots"][chunk]
                )
                order = assignments.argsort()
                cluster_ids, starts, counts = np.unique(
                    assignments[order], return_index=True, return_counts=True
                )
                totals[cluster_ids, :-1] += np.add.reduceat(
                    _to_matrix(batch["vector"][chunk], np.int64)[order], starts
                )
                totals[cluster_ids, -1] += counts
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"place": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partials_df = vectors_df.select("vector", "to_pivots").mapInArrow(
        sum_partition, "place bigint, total bigint"
    )
    merged = np.zeros((num_clusters, num_dims + 1), object)
    for flat_index, total in (
        partials_df.groupBy("place")
        .agg(F.sum(col("total").cast("decimal(28, 0)")))
        .collect()
    ):
        merged.flat[flat_index] = int(total)
    counts = merged[:, -1:]
    return np.where(
        counts > 0, merged[:, :-1] // np.maximum(counts, 1), search.centroids
    ).astype(np.int64)


def _to_matrix(list_array: pa.Array, dtype: type) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(list_array), -1)
    )


def _squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    differences = vectors - targets
    return np.einsum("ij,ij->i", differences, differences)

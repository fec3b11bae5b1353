"""Tests for near-duplicate vector detection, using brute-force pairwise cosine similarity as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from lapforge.llm import embeddings
from lapforge.llm.embeddings import (
    CellConfig,
    fit_centroids,
    find_near_duplicate_vectors,
)
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_deduplicate(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(n_links), component_ids[i], component_ids[i] == i)
        for i, n_links in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    "cells", [CellConfig(probes=None), CellConfig(count=3, steps=1, block_rows=40)]
)
def test_links_across_cell_and_block_boundaries_are_counted_exactly_once(spark, cells):
    rng = np.random.default_rng(1)
    # In four dimensions, many links cross a boundary. A third of the vectors form a cluster, and some are duplicated.
    vectors = np.vstack(
        [rng.normal(size=(400, 4)), 1 + rng.normal(size=(200, 4)) * 0.15]
    )
    vectors = np.vstack([vectors, vectors[::20], 3 * vectors[::30]])
    labels = rng.integers(0, 2, len(vectors))
    vectors_df = make_df(
        spark, SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df, cells=cells),
        brute_force_deduplicate(vectors, labels),
    )


def test_dense_cluster_link_counts_are_exact_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    row_counts = []
    original_compare = embeddings._compare
    # The noisier copies match only part of the cluster.
    noise = np.repeat([0.02, 0.2], [1500, 10])[:, None]
    vectors = np.vstack(
        [1 + noise * rng.normal(size=(len(noise), 16)), rng.normal(size=(100, 16))]
    )
    vectors = np.vstack([vectors, vectors[::50]])
    labels = rng.integers(0, 2, len(vectors))

    def compare_spy(members_df, *args):
        row_counts.append(members_df.count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(embeddings, "_compare", compare_spy)
    vectors_df = make_df(
        spark, SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df, cells=CellConfig(block_rows=40)),
        brute_force_deduplicate(vectors, labels),
    )
    assert sum(row_counts) < 4 * len(vectors)


@pytest.mark.parametrize("width", [64, 768])
def test_default_probes_give_high_recall_at_similarity_threshold(
    spark, monkeypatch, width
):
    rng = np.random.default_rng(4)
    row_counts = []
    original_compare = embeddings._compare
    base_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(1200, width, 2))
    ).Q.transpose(2, 0, 1)
    vectors = np.vstack(
        [
            base_vectors,
            0.9801 * base_vectors + (1 - 0.9801**2) ** 0.5 * orthogonal_vectors,
        ]
    )
    monkeypatch.setattr(
        embeddings,
        "_compare",
        lambda df, cosine: row_counts.append(df.count())
        or original_compare(df, cosine),
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, SCHEMA, [(*row, 0) for row in enumerate(vectors.tolist())])
    )
    assert result_df.filter(
        "n_links = 1 AND component_id = vec_id % 1200"
    ).count() > 0.97 * len(vectors)
    assert result_df.filter("n_links > 1").isEmpty()
    assert sum(row_counts) <= (1 + embeddings.PROBES) * len(vectors)


@pytest.mark.parametrize("block_rows", [None, 1400])
def test_diffuse_cluster_link_counts_are_exact_across_tiles(spark, block_rows):
    vectors = 1 + 0.26 * np.random.default_rng(5).normal(size=(2600, 16))
    vectors_df = make_df(
        spark, SCHEMA, [(*row, 0) for row in enumerate(vectors.tolist())]
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, cells=CellConfig(count=1, block_rows=block_rows)
    )
    assert_rows(result_df, brute_force_deduplicate(vectors, np.zeros(len(vectors))))


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [-1.0, -1.0], 1),
    ]
    expected_unlinked = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    rows += [(4, [1.0, 1.0, 0.0], 1), (5, [1.0, 1.0, 0.01], 1), (None, [1.0, 1.0], 1)]
    expected_linked = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "vector group first kept"
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        [*expected_unlinked, *expected_linked, (None, 0, None, True)],
    )


def test_centroids_are_unit_vectors_that_move_towards_the_data(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = make_df(
        spark, "digest_a long, vector array<double>", enumerate(vectors.tolist())
    )
    points_df = points_df.withColumns(
        {"digest_b": xxhash64("digest_a"), "group": lit(0)}
    )
    initial, fitted = (
        fit_centroids(points_df, CellConfig(count=6, steps=steps)) for steps in (0, 3)
    )
    assert np.linalg.norm(fitted, axis=1) == pytest.approx(np.ones(6))
    assert (unit_vectors @ fitted.T).max(axis=1).mean() > (
        unit_vectors @ initial.T
    ).max(axis=1).mean() + 0.03

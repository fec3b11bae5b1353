"""Near-duplicate vector detection using spherical k-means cells and blocked cosine similarity.

Comparing vectors only within their own cell (Abbas et al., 2023) misses pairs that span a cell boundary. But if two
unit vectors are at most ``d`` apart, one of them is within ``d / 2`` of that boundary, so each vector also probes the
cells whose boundaries are that close. In high dimensions most boundaries are, so by default only the nearest few are
probed, which finds nearly all links with bounded replication. Probing all of them gives exact results, and the
centroids then affect only the cost. Large cells are split into blocks, and each task multiplies one pair of blocks,
tile by tile. It returns each vector's link count and a spanning forest, never the pairs themselves.

A cell's core is the set of vectors within half the threshold angle of its centroid. By the triangle inequality any two
of them are linked, so their links are counted without pairwise comparison. Centroids are deduplicated, so a large
cluster of near duplicates falls into the core of a single cell and is processed in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_prepend,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from lapforge.llm.components import find_connected_components, with_component
from lapforge.llm.frames import (
    iter_chunks,
    column,
    prepare_join_side,
    to_list_array,
    sum_vectors,
    with_fields,
)
from lapforge.llm.texts import lengths_to_bounds
from lapforge.operators.joins import lookup
from lapforge.runtime import materialize

MIN_COSINE = 0.98
PROBES = 3
BLOCK_VALUES = 2_000_000
TILE_ROWS = 1024
MAX_CENTROID_VALUES = 4_000_000
SAMPLE_ROWS_PER_CELL = 64
KMEANS_STEPS = 4

_DIGEST = ["digest_a", "digest_b"]
_PRODUCTS_PER_CHUNK = 1_000_000
_ROUNDING = 1e-6


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into k-means cells.

    ``count`` is the maximum number of cells and defaults to the square root of the largest group's size. K-means runs
    ``steps`` iterations on a sample of about ``sample_rows_per_cell`` vectors per cell, and the centroids hold at most
    ``MAX_CENTROID_VALUES`` values. Each task multiplies two blocks of about ``block_rows`` vectors, by default sized
    to ``BLOCK_VALUES`` values each. A vector probes up to ``probes`` other cells. With ``probes=None`` the result is
    exact, and the other settings affect only the cost.
    """

    count: int | None = None
    steps: int = KMEANS_STEPS
    sample_rows_per_cell: int = SAMPLE_ROWS_PER_CELL
    block_rows: int | None = None
    probes: int | None = PROBES


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cells: CellConfig = CellConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two rows are linked if they are in the same group and their double-precision cosine similarity is at least
    ``min_cosine``. With ``group_col=None`` all rows form one group. ``kept`` flags the lowest id in each component.

    A row has no links if its id, group or vector is null, or if the vector is empty, zero, or contains a null or
    non-finite value. Rows with a null id are kept, with a null component. Vectors of different dimensions are never
    linked. Duplicate rows count as separate vectors, and rows with the same id share a component. Other columns are
    ignored, and empty input returns no rows.
    """
    rows_df = _select_vectors_with_digest(vectors, id_col, vector_col, group_col)
    points = materialize(
        rows_df.filter("digest_a IS NOT NULL")
        .groupBy(*_DIGEST, "group")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
    )
    assigned_df = materialize(
        _with_cells(
            points, fit_centroids(points, cells, min_cosine), min_cosine, cells.probes
        )
    )
    matches_df = materialize(
        _compare(
            _replicate_to_block_pairs(assigned_df, cells.block_rows), min_cosine
        ).unionByName(_find_core_links(assigned_df))
    )

    link_totals_df = matches_df.groupBy(*_DIGEST).agg(F.sum("links").alias("links"))
    counts_df = lookup(
        points.select(*_DIGEST, "first", "copies"), link_totals_df, _DIGEST
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    rows_df = materialize(
        lookup(rows_df, counts_df, _DIGEST).select(
            "vec_id", "first", n_links.alias("n_links")
        )
    )
    edges_df = (
        rows_df.select("vec_id", "first")
        .union(matches_df.select("root", "first"))
        .filter("vec_id != first")
    )
    rows_df = with_component(
        rows_df, "vec_id", find_connected_components(edges_df, "vec_id")
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return rows_df.select(
        col("vec_id").alias(id_col),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )


def fit_centroids(
    points: DataFrame, cells: CellConfig, min_cosine: float = MIN_COSINE
) -> np.ndarray:
    """Fit unit centroids with spherical k-means (Dhillon and Modha, 2001) on vectors of the most common dimension.

    Each iteration is one Spark job that sums the sampled vectors by nearest centroid. A centroid is dropped if its
    cosine similarity to an earlier one is at least ``min_cosine``, since the two cells would just probe each other.
    """
    group_sizes_df = points.groupBy("group", size("vector").alias("width")).count()
    dim_stats_df = group_sizes_df.groupBy("width").agg(
        F.sum("count").alias("rows"), F.max("count").alias("largest")
    )
    dim, num_rows, max_group_size = dim_stats_df.orderBy(
        desc("rows"), "width"
    ).first() or (1, 0, 0)
    num_cells = max(
        1,
        min(
            cells.count or math.isqrt(max_group_size),
            num_rows,
            MAX_CENTROID_VALUES // dim,
        ),
    )
    sample_modulus = max(1, num_rows // (num_cells * cells.sample_rows_per_cell))
    sample = materialize(
        points.filter(
            (size("vector") == dim) & (pmod("digest_a", lit(sample_modulus)) == 0)
        )
    )
    seeds = (
        sample.orderBy("digest_b")
        .limit(num_cells)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = (
        _deduplicate_centroids(_normalize_vectors(seeds), min_cosine)
        if len(seeds)
        else np.eye(1, dim)
    )
    for _ in range(cells.steps if len(centroids) > 1 else 0):
        centroids = _deduplicate_centroids(
            _update_centroids(sample.select("vector"), centroids), min_cosine
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    is_duplicate = np.zeros(len(centroids), bool)
    chunk_rows = max(1, _PRODUCTS_PER_CHUNK // len(centroids))
    for start in range(0, len(centroids), chunk_rows):
        is_similar = (
            centroids[start : start + chunk_rows] @ centroids[: start + chunk_rows].T
            >= min_cosine
        )
        is_duplicate[start : start + chunk_rows] = np.tril(is_similar, start - 1).any(
            axis=1
        )
    return centroids[~is_duplicate]


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        for chunk in iter_chunks(batch["vector"], _chunk_size(centroids)):
            unit_vectors = _normalize_vectors(batch["vector"][chunk])
            np.add.at(
                acc.reshape(centroids.shape),
                (unit_vectors @ centroids.T).argmax(axis=1),
                unit_vectors,
            )

    sums = sum_vectors(sample, accumulate, centroids.size).reshape(centroids.shape)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > _ROUNDING)


def _select_vectors_with_digest(
    vectors: DataFrame, id_col: str, vector_col: str, group_col: str | None
) -> DataFrame:
    """Select the id, group and vector, adding a 128-bit digest of the group and vector to rows valid for matching."""
    rows_df = vectors.select(
        column(id_col).cast("long").alias("vec_id"),
        (column(group_col) if group_col else lit(0)).alias("group"),
        column(vector_col).cast("array<double>").alias("vector"),
    )

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_normalizable = forall("vector", is_finite) & exists(
        "vector", lambda value: value != 0
    )
    is_valid = col("vec_id").isNotNull() & col("group").isNotNull() & is_normalizable
    return rows_df.withColumns(
        {
            name: when(is_valid, xxhash64(lit(name), "group", "vector"))
            for name in _DIGEST
        }
    )


def _with_cells(
    points: DataFrame, centroids: np.ndarray, min_cosine: float, probes: int | None
) -> DataFrame:
    """Add each vector's nearest cell (``home``), core membership (``in_core``) and probed cells (``visits``).

    Vectors whose dimension differs from the centroids' are assigned to cell 0, outside the core and with no probes.
    """
    core_cosine = math.sqrt(max(0.0, 1 + min_cosine) / 2) + _ROUNDING
    probe_radius = math.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2

    def assign_cells(vectors: pa.Array) -> tuple:
        valid_rows = np.flatnonzero(
            pc.list_value_length(vectors).to_numpy() == centroids.shape[1]
        )
        cosines = (
            _normalize_vectors(vectors.take(valid_rows)).reshape(
                len(valid_rows), centroids.shape[1]
            )
            @ centroids.T
        )
        nearest = cosines.argmax(axis=1)
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        cosine_gaps[np.arange(len(valid_rows)), nearest] = np.inf
        if probes is not None and probes < len(centroids):
            np.put_along_axis(
                cosine_gaps,
                cosine_gaps.argpartition(probes, axis=1)[:, probes:],
                np.inf,
                axis=1,
            )
        # The distance to a boundary is the cosine gap divided by the distance between the centroids (at most 2).
        row, cell = np.nonzero(cosine_gaps <= 2 * probe_radius + _ROUNDING)
        home_cells, home_idx = np.unique(nearest[row], return_inverse=True)
        centroid_distances = np.sqrt(
            np.maximum(0, 2 - 2 * (centroids[home_cells] @ centroids.T)[home_idx, cell])
        )
        should_probe = (
            cosine_gaps[row, cell] <= centroid_distances * probe_radius + _ROUNDING
        )
        home = np.zeros(len(vectors), np.int32)
        in_core = np.zeros(len(vectors), bool)
        home[valid_rows], in_core[valid_rows] = (
            nearest,
            cosines.max(axis=1) >= core_cosine,
        )
        probe_counts = np.bincount(
            valid_rows[row[should_probe]], minlength=len(vectors)
        )
        return (
            home,
            in_core,
            to_list_array(
                lengths_to_bounds(probe_counts), cell[should_probe].astype(np.int32)
            ),
        )

    schema = "home int, in_core boolean, visits array<int>"
    return with_fields(
        points, assign_cells, schema, col("vector"), chunk_size=_chunk_size(centroids)
    )


def _find_core_links(assigned_df: DataFrame) -> DataFrame:
    """Return each core vector's link count within its core (``links``) and the core's minimum id (``root``)."""
    members = assigned_df.filter("in_core").select(
        *_DIGEST, "first", "copies", "group", "home"
    )
    cores_df = members.groupBy("group", "home").agg(
        F.min("first").alias("root"), F.sum("copies").alias("size")
    )
    return lookup(members, cores_df, ["group", "home"]).selectExpr(
        *_DIGEST, "first", "root", "size - copies AS links"
    )


def _replicate_to_block_pairs(
    assigned_df: DataFrame, block_rows: int | None
) -> DataFrame:
    """Replicate each vector to its comparison tasks, keyed by cell, ``host_block`` and ``other_block``.

    A cell's blocks hold its core vectors first, then its non-core vectors, then probing vectors from other cells.
    All block pairs are compared except core-core and probe-probe pairs.
    """
    members = assigned_df.withColumn(
        "cell", explode(array_prepend("visits", col("home")))
    )
    members = members.withColumns(
        {"width": size("vector"), "is_home": col("cell") == col("home")}
    )
    # A hash collision is harmless: the colliding cells are just split into more blocks than necessary.
    members = members.withColumn("cell_hash", xxhash64("group", "width", "cell"))
    block_rows = block_rows or ceil(BLOCK_VALUES / F.max("width"))
    block_counts_df = members.groupBy("cell_hash").agg(
        ceil(count_if(col("is_home") & col("in_core")) / block_rows).alias(
            "core_blocks"
        ),
        ceil(count_if(col("is_home") & ~col("in_core")) / block_rows).alias(
            "rim_blocks"
        ),
        ceil(count_if(~col("is_home")) / block_rows).alias("guest_blocks"),
        F.count("*").alias("size"),
    )
    block_counts_df = block_counts_df.filter(
        "core_blocks + rim_blocks > 0 AND rim_blocks + guest_blocks > 0 AND size > 1"
    )
    members = members.join(prepare_join_side(block_counts_df.drop("size")), "cell_hash")
    block_id = expr(
        """CASE WHEN NOT is_home THEN core_blocks + rim_blocks + pmod(digest_b, guest_blocks)
                WHEN NOT in_core THEN core_blocks + pmod(digest_b, rim_blocks)
                ELSE pmod(digest_b, core_blocks) END"""
    )
    paired_blocks = sequence(
        expr("if(is_home AND in_core, core_blocks, 0)"),
        expr("core_blocks + rim_blocks + if(is_home, guest_blocks, 0) - 1"),
    )
    members = members.withColumn("block", block_id).withColumn(
        "partner", explode(paired_blocks)
    )
    pair_cols = {
        "host_block": least("block", "partner"),
        "other_block": greatest("block", "partner"),
    }
    return members.withColumns(pair_cols).drop(
        *block_counts_df.columns, "is_home", "in_core", "partner"
    )


def _compare(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked vector's link count (``links``) and minimum reachable id (``root``) per block pair."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        min_ids = table["first"].to_numpy()
        copies = table["copies"].to_numpy()
        link_counts = np.zeros(len(table))
        parent = np.arange(len(table))
        for left, right in _iter_linked_pairs(table, min_cosine):
            link_counts += np.bincount(left, copies[right], len(table)) + np.bincount(
                right, copies[left], len(table)
            )
            parent = _union_components(parent, left, right)
        roots = min_ids.copy()
        np.minimum.at(roots, parent, min_ids)
        result = table.select([*_DIGEST, "first"]).append_column(
            "root", [roots[parent]]
        )
        return result.append_column("links", [link_counts.astype(np.int64)]).filter(
            link_counts > 0
        )

    block_pairs = members.groupBy("group", "width", "cell", "host_block", "other_block")
    return block_pairs.applyInArrow(
        compare_block_pair,
        "digest_a long, digest_b long, first long, root long, links long",
    )


def _iter_linked_pairs(
    table: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked pairs this task is responsible for counting, one tile at a time."""
    cell, left_block, right_block = (
        table[name][0].as_py() for name in ("cell", "host_block", "other_block")
    )
    block = table["block"].to_numpy()
    home = table["home"].to_numpy()
    probed_cells = table["visits"].combine_chunks()
    unit_vectors = _normalize_vectors(table["vector"].combine_chunks())

    def split_into_tiles(block_id: int) -> list[np.ndarray]:
        rows = np.flatnonzero(block == block_id)
        return [
            rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)
        ]

    for left_rows, right_rows in product(
        split_into_tiles(left_block), split_into_tiles(right_block)
    ):
        if left_block == right_block and left_rows[0] > right_rows[0]:
            continue
        is_linked = unit_vectors[left_rows] @ unit_vectors[right_rows].T >= min_cosine
        if left_rows[0] == right_rows[0]:
            is_linked = np.triu(is_linked, 1)
        # Vectors that probe each other's cells are compared twice. Count the pair only in the lower-numbered cell.
        left_probes = probed_cells.take(left_rows)
        probe_rows = pc.list_parent_indices(left_probes).to_numpy()
        probe_targets = left_probes.flatten().to_numpy()
        for lower_cell in np.unique(
            home[right_rows][is_linked.any(axis=0) & (home[right_rows] < cell)]
        ):
            is_linked[
                np.ix_(
                    probe_rows[probe_targets == lower_cell],
                    home[right_rows] == lower_cell,
                )
            ] = False
        if is_linked.any():
            left, right = np.nonzero(is_linked)
            yield left_rows[left], right_rows[right]


def _union_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a flat union-find forest by hooking roots and pointer jumping, and return each node's root."""
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors of equal length into matrix rows. Prescaling avoids overflow and underflow."""
    if not len(vectors):
        return np.empty((0, 0))
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _chunk_size(centroids: np.ndarray) -> int:
    """Return a chunk size, in vector elements, that keeps the vector-centroid similarity matrix small."""
    num_centroids, dim = centroids.shape
    return min(_PRODUCTS_PER_CHUNK, _PRODUCTS_PER_CHUNK * dim // num_centroids)

"""Near-duplicate detection by cosine similarity of embeddings.

Spherical k-means assigns each vector to a few cells, and vectors within a cell are compared by
block matrix multiplication (based on Abbas et al., "SemDeDup", 2023). The triangle inequality
guarantees that vectors in the same core match, so their edges are counted without computing
similarities. Pairs exist only within a task, which emits a count and at most one edge per vector.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_groups
from starmart.llm.components import connected_components, spanning_forest_edges
from starmart.llm.identity import (
    RUNTIME_BLOOM_FILTER_CONF,
    prepare_id_filter,
    deduplicate_by_id,
)
from starmart.llm.tiles import TILE_KEYS, replicate_to_tiles, get_candidate_pairs
from starmart.llm.vector_cells import IndexConfig, assign_cells, unit_vectors
from starmart.operators.joins import join_lookup
from starmart.scratch import keeps_only_result, materialize
from starmart.session import configured


@keeps_only_result
def embedding_duplicates(
    df: DataFrame,
    index: IndexConfig = IndexConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Find near duplicates. Return each vector's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared only if they have the same dimension and the same non-null ``within``
    value. Every edge meets the threshold in double precision, but pairs that share no cell are
    missed. Each component is identified by its smallest id, and that vector is kept. Null, empty
    and zero vectors, and those with null or non-finite elements, have no edges. Rows with null ids
    are dropped, duplicate ids count once, and empty input returns an empty result.
    """
    is_float32 = dict(df.select(vector_col).dtypes)[vector_col] == "array<float>"
    all_vectors = deduplicate_by_id(df, id_col, vector_col).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("label"),
    )
    valid_vectors = all_vectors.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector"))
    ).select("id", "vector", F.xxhash64("label", F.size("vector")).alias("scope"))
    with configured(df.sparkSession, RUNTIME_BLOOM_FILTER_CONF):
        assignments, layouts = assign_cells(valid_vectors, index)
    edges = materialize(
        _find_cell_edges(valid_vectors, assignments, layouts, index).unionByName(
            _find_core_edges(assignments)
        )
    )

    components = connected_components(edges.filter(F.col("lower") < F.col("id")))
    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    component_id = F.coalesce("component_id", "id")
    return (
        all_vectors.join(degrees, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and has only finite, non-null elements.

    Spark sorts NaN above infinity, so the min and max are enough to detect non-finite values.
    """
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    return (max_abs > 0) & (max_abs < float("inf")) & ~F.exists(vector, F.isnull)


def _find_cell_edges(
    vectors: DataFrame, assignments: DataFrame, layouts: DataFrame, index: IndexConfig
) -> DataFrame:
    tiles = replicate_to_tiles(
        join_lookup(assignments, layouts, "cell"), index.cell_size
    )
    tiles_by_id = tiles.groupBy("id", "core").agg(
        F.collect_set("cell").alias("cells"),
        F.collect_list(F.struct(*TILE_KEYS, "block")).alias("tiles"),
    )
    vectors_with_tiles = vectors.join(prepare_id_filter(tiles_by_id), "id")
    return map_groups(
        vectors_with_tiles.select("id", "vector", "core", "cells", F.inline("tiles")),
        TILE_KEYS,
        ["id"],
        partial(_compare_tile, threshold=index.threshold),
        "id bigint, links bigint, lower bigint",
    )


def _find_core_edges(assignments: DataFrame) -> DataFrame:
    members = (
        assignments.filter(F.col("core").isNotNull()).select("id", "core").distinct()
    )
    core_stats = members.groupBy("core").agg(
        (F.count("*") - 1).alias("links"), F.min("id").alias("lower")
    )
    return join_lookup(members, core_stats, "core").drop("core")


def _compare_tile(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, int, int]]:
    left, right, is_candidate = get_candidate_pairs(tile)
    vectors = unit_vectors(tile["vector"])
    rows, columns = np.nonzero(
        is_candidate & (vectors[left] @ vectors[right].T >= threshold)
    )
    left, right = left[rows], right[columns]
    is_lowest_cell = ~_shares_lower_cell(tile, left, right)
    left = left[is_lowest_cell]
    right = right[is_lowest_cell]

    ids = tile["id"].to_numpy()
    degrees = np.bincount(np.append(left, right), minlength=len(ids))
    parent_ids = dict(spanning_forest_edges(ids, left, right))
    for vec_id, degree in zip(ids[degrees > 0].tolist(), degrees[degrees > 0].tolist()):
        yield vec_id, degree, parent_ids.get(vec_id, vec_id)


def _shares_lower_cell(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, so each pair is counted only once."""
    current_cell = tile["cell"][0].as_py()
    cell_counts = tile["cells"].value_lengths().to_numpy()
    cells = np.full((len(tile), cell_counts.max()), current_cell)
    cells[np.arange(cell_counts.max()) < cell_counts[:, None]] = (
        tile["cells"].flatten().to_numpy()
    )
    right_cells = cells[right]
    shares_lower = np.zeros(len(left), bool)
    for left_cell in cells[left].T:
        shares_lower |= (left_cell < current_cell) & (
            left_cell[:, None] == right_cells
        ).any(axis=1)
    return shares_lower

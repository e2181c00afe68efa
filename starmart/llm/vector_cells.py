"""Clustering of similar vectors into cells using hierarchical spherical k-means.

All vectors in a scope start in one cell. An oversized cell is split by fitting centroids on a
bounded sample and reassigning its vectors to their nearest child cells. Each vector keeps only its
top-scoring cells overall, so the index size does not grow with depth. Centroids are stored in a
DataFrame, so the tree can have any number of cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform
from starmart.llm.batches import map_groups
from starmart.llm.identity import prepare_id_filter
from starmart.llm.tiles import cell_layouts
from starmart.operators.joins import join_lookup
from starmart.scratch import materialize, store_with_metrics

_KMEANS_ITERATIONS = 8

# A cell larger than this fraction of its parent is not split again and is compared in tiles.
_MAX_SHARE_OF_PARENT = 0.75

_MEMBERSHIP_SCHEMA = "id bigint, cell bigint, score double, core bigint, limit double"


@dataclass(frozen=True)
class IndexConfig:
    """Vector index settings, including the minimum cosine similarity for a match.

    Each vector is assigned to up to ``probes`` cells of about ``cell_size`` vectors. A cell has at
    most ``max_children`` children, fitted on about ``samples_per_child`` vectors each.
    """

    threshold: float = 0.93
    probes: int = 4
    cell_size: int = 1024
    max_children: int = 256
    samples_per_child: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.max_children <= self.probes
            or self.probes < 1
        ):
            raise ValueError(
                "need a threshold in (0, 1], a probe, and more children than probes"
            )

    @property
    def core_cosine(self) -> float:
        """Cosine of half the threshold angle. Vectors this close to one centroid all match."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9


def assign_cells(vectors: DataFrame, index: IndexConfig) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to cells, returning memberships (``id``, ``cell``, ``core``) and cell layouts.

    ``vectors`` must have ``id``, ``vector`` and ``scope`` columns. A vector's ``core`` identifies a
    centroid with a similarity of at least ``index.core_cosine``, or is null if there is none.
    """
    memberships = vectors.select(
        "id",
        F.col("scope").alias("cell"),
        F.lit(1.0).alias("score"),
        F.lit(None).cast("bigint").alias("core"),
        F.lit(math.inf).alias("limit"),
    )
    while True:
        layouts = materialize(cell_layouts(memberships))
        is_large = F.col("loose") > index.cell_size
        sizes = layouts.filter(is_large).select(
            "cell", (F.col("loose") + F.col("settled")).alias("size")
        )
        should_split = F.coalesce(F.col("size") <= F.col("limit"), F.lit(False))
        with_sizes, metrics = store_with_metrics(
            materialize,
            join_lookup(memberships, sizes, "cell", "left"),
            moving=F.count_if(should_split),
        )
        if not metrics["moving"]:
            return memberships.select("id", "cell", "core"), layouts
        reassigned = _split_cells(
            vectors, with_sizes.filter(should_split).select("id", "cell", "size"), index
        )
        memberships = materialize(
            _select_top_cells(
                with_sizes.filter(~should_split).drop("size"), reassigned, index.probes
            )
        )


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert nonzero vectors of equal dimension to a float64 matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``k`` centroids with a pairwise cosine similarity of at most ``max_cosine``.

    ``points`` must be unit vectors in random order. The similarity cap gives a tight cluster of any
    size a single centroid, so it is not split.
    """
    centroids = _drop_similar_points(points[: 4 * k], max_cosine)[:k]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centroids))[:, None]) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = _drop_similar_points(
            means[np.argsort(-norms[:, 0], kind="stable")], max_cosine
        )
    return centroids


def _drop_similar_points(points: np.ndarray, max_cosine: float) -> np.ndarray:
    return points[~np.tril(points @ points.T > max_cosine, -1).any(axis=1)]


def _split_cells(
    vectors: DataFrame, members: DataFrame, index: IndexConfig
) -> DataFrame:
    """Assign members to child cells, salting large cells by ``lane`` to distribute the work."""
    target_children = F.ceil(F.col("size") * 2 * index.probes / index.cell_size)
    members = members.withColumns(
        {
            "children": F.least(target_children, F.lit(index.max_children)),
            "draw": fast_uniform(index.seed, "cell sample", F.struct("cell", "id")),
        }
    )
    points = vectors.select("id", "vector")
    is_sampled = (
        F.col("draw") * F.col("size") < F.col("children") * index.samples_per_child
    )
    centroids = materialize(
        map_groups(
            points.join(prepare_id_filter(members.filter(is_sampled)), "id"),
            ["cell"],
            ["draw", "id"],
            partial(_fit_cell, index=index),
            f"cell bigint, size bigint, number int, vector {dict(points.dtypes)['vector']}",
        )
    )

    num_lanes = F.ceil(F.col("size") / (4 * index.cell_size))
    replicated_centroids = centroids.select(
        "cell",
        "size",
        F.explode(F.sequence(F.lit(0), num_lanes - 1)).alias("lane"),
        F.xxhash64("cell", "number").alias("id"),
        "vector",
        F.lit(True).alias("is_centroid"),
    )
    salted_points = points.join(prepare_id_filter(members), "id").select(
        "cell",
        "size",
        F.floor(F.col("draw") * num_lanes).alias("lane"),
        "id",
        "vector",
        F.lit(False).alias("is_centroid"),
    )
    return map_groups(
        replicated_centroids.unionByName(salted_points),
        ["cell", "lane"],
        [F.desc("is_centroid"), "id"],
        partial(_choose_children, index=index),
        _MEMBERSHIP_SCHEMA,
    )


def _select_top_cells(
    unchanged: DataFrame, reassigned: DataFrame, probes: int
) -> DataFrame:
    candidates = F.collect_list(F.struct("score", "cell", "limit"))
    top_cells = F.slice(F.sort_array(candidates, asc=False), 1, probes)
    return (
        unchanged.unionByName(reassigned)
        .groupBy("id")
        .agg(F.min("core").alias("core"), top_cells.alias("places"))
        .select("id", "core", F.inline("places"))
    )


def _fit_cell(sample: pa.RecordBatch, index: IndexConfig) -> Iterator[tuple]:
    cell, size, num_children = (
        sample[name][0].as_py() for name in ("cell", "size", "children")
    )
    centroids = spherical_kmeans(
        unit_vectors(sample["vector"]), num_children, index.threshold
    )
    for centroid_index, centroid in enumerate(centroids.tolist()):
        yield cell, size, centroid_index, centroid


def _choose_children(lane: pa.RecordBatch, index: IndexConfig) -> Iterator[tuple]:
    """Assign each vector to its nearest centroids, pruning cells too distant to hold a match."""
    num_centroids = lane["is_centroid"].true_count
    ids = lane["id"].to_numpy()
    centroids, points = np.split(unit_vectors(lane["vector"]), [num_centroids])
    cosines = points @ centroids.T
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : index.probes]
    scores = np.take_along_axis(cosines, nearest, axis=1)

    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * (centroids @ centroids.T)[nearest[:, :1], nearest], 0)
    )
    match_radius = math.sqrt(2 - 2 * index.threshold)
    max_split_size = lane["size"][0].as_py() * _MAX_SHARE_OF_PARENT
    for point, rank in np.argwhere(
        scores[:, :1] - scores <= match_radius * centroid_distances
    ).tolist():
        child = int(ids[nearest[point, rank]])
        score = float(scores[point, rank])
        core = child if score >= index.core_cosine else None
        yield int(ids[num_centroids + point]), child, score, core, max_split_size

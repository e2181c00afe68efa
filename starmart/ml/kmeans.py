"""K-means over a few standardised columns, in a handful of passes over the rows.

The starting centres come from a weighted grid of bounded size that summarises all rows, so the
dozens of early iterations cost no job. Exact Lloyd passes over the rows then settle the centres.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.values import clamp, case_when

Point = tuple[float, ...]

MAX_ITERATIONS = 300
# Clusters are settled when at most this share of the rows is nearer to another cluster's mean,
# and moving those rows would shift no mean by more than this many deviations.
CONVERGENCE_REASSIGNED_FRACTION = 0.005
CONVERGENCE_SHIFT = 0.02

# Cells are a sixth of a deviation wide and the outermost ones are open-ended, so the grid
# has at most 65 cells per column, however many rows there are.
_CELLS_PER_STDDEV = 6
_MAX_CELL_INDEX = 32
_NUM_INITS = 6
_GRID_TOLERANCE = 1e-3

# Squared distances below this are rounding noise.
_SAME_POINT_TOLERANCE = 1e-20


class Cluster(NamedTuple):
    """A centre, and the mean of the rows that are nearest to it."""

    centre: Point
    mean: Point


def nearest_centre_index(columns: Sequence[str], centres: Sequence[Point]) -> Column:
    """The position in ``centres`` of the one nearest to each row. Ties go to the first."""
    distances = _squared_distances(columns, centres)
    if len(distances) < 2:
        return F.lit(0)
    least = F.least(*distances)
    return case_when(
        [(distance == least, place) for place, distance in enumerate(distances)]
    )


def fit(rows: DataFrame, columns: Sequence[str], k: int, seed: int) -> list[Cluster]:
    """Find ``k`` non-empty clusters, or as many as there are distinct points.

    ``columns`` hold z-scores. ``rows`` are read several times, so they should be cheap to read.
    """
    centres = _cluster_grid(rows, columns, k, seed)
    earlier = None
    if not centres:
        return []

    for _ in range(MAX_ITERATIONS):
        if len(centres) < k and (farthest := _farthest_point(rows, columns, centres)):
            centres, earlier = [*centres, farthest], None
        means, moved_share = _lloyd_pass(rows, columns, centres, earlier or centres)
        none_emptied = len(means) == len(centres)
        shift = max(map(math.dist, means, centres)) if none_emptied else math.inf
        if (
            earlier
            and moved_share <= CONVERGENCE_REASSIGNED_FRACTION
            and shift <= CONVERGENCE_SHIFT
        ):
            break
        centres, earlier = means, centres if none_emptied else None
    return list(map(Cluster, earlier or centres, centres))


def _cluster_grid(
    rows: DataFrame, columns: Sequence[str], k: int, seed: int
) -> list[Point]:
    cell = {
        f"_cell_{name}": clamp(
            F.floor(F.col(name) * _CELLS_PER_STDDEV), -_MAX_CELL_INDEX, _MAX_CELL_INDEX
        )
        for name in columns
    }
    means = (F.avg(name).alias(name) for name in columns)
    summaries = (
        rows.withColumns(cell).groupBy(*cell).agg(*means, F.count("*").alias("weight"))
    )
    grid = summaries.toArrow().sort_by([(name, "ascending") for name in cell])
    points = np.column_stack([grid[name].to_numpy() for name in columns])
    if len(points) > k:
        weights = grid["weight"].to_numpy()
        random = np.random.default_rng(abs(seed))
        tries = (
            _weighted_kmeans(points, weights, k, random) for _ in range(_NUM_INITS)
        )
        _, points = min(tries, key=lambda outcome: outcome[0])
    return [tuple(point) for point in points.tolist()]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> tuple[float, np.ndarray]:
    """The squared error and the centres that one k-means++ start leads to."""
    axes = np.ascontiguousarray(points.T)

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((axes - centres[:, :, None]) ** 2).sum(axis=1)

    centres, odds = points[:0], weights
    for _ in range(k):
        centres = np.vstack([centres, random.choice(points, p=odds / odds.sum())])
        odds = weights * distances(centres).min(axis=0)
    for _ in range(MAX_ITERATIONS):
        shares = weights * (distances(centres).argmin(axis=0) == np.arange(k)[:, None])
        sizes = shares.sum(axis=1, keepdims=True)
        earlier = centres
        sums = np.einsum("cp,ap->ca", shares, axes)
        centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        if np.abs(centres - earlier).max() < _GRID_TOLERANCE:
            break
    return (weights * distances(centres).min(axis=0)).sum(), centres


def _lloyd_pass(
    rows: DataFrame,
    columns: Sequence[str],
    centres: Sequence[Point],
    earlier: Sequence[Point],
) -> tuple[list[Point], float]:
    """The means of the non-empty clusters, and the share of rows that changed cluster."""
    moved = F.col("cluster") != nearest_centre_index(columns, earlier)
    clusters = (
        rows.withColumn("cluster", nearest_centre_index(columns, centres))
        .groupBy("cluster")
        .agg(
            _mean(columns), F.count("*").alias("size"), F.count_if(moved).alias("moved")
        )
        .collect()
    )
    moved_share = sum(row.moved for row in clusters) / sum(row.size for row in clusters)
    return [tuple(row.mean) for row in sorted(clusters)], moved_share


def _farthest_point(
    rows: DataFrame, columns: Sequence[str], centres: Sequence[Point]
) -> Point | None:
    """The point that lies farthest from its centre; None if all lie on one."""
    distance = F.array_min(F.array(*_squared_distances(columns, centres)))
    points = rows.select(distance.alias("distance"), F.array(*columns).alias("point"))
    farthest = points.orderBy(F.desc("distance"), "point").first()
    return tuple(farthest.point) if farthest.distance > _SAME_POINT_TOLERANCE else None


def _mean(columns: Sequence[str]) -> Column:
    return F.array(*map(F.avg, columns)).alias("mean")


def _squared_distances(
    columns: Sequence[str], centres: Sequence[Point]
) -> list[Column]:
    def to(centre: Point) -> Column:
        gaps = (
            f"(`{name}` - {coordinate!r}D)" for name, coordinate in zip(columns, centre)
        )
        return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps))

    return [to(centre) for centre in centres]

"""Distributed connected components, computed without collecting the graph on one machine."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_dimensions
from starmart.scratch import materialize, store_with_metrics

EDGE_SCHEMA = "id bigint, lower bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``component_id``, the smallest id in its component.

    ``edges_df`` is a materialized table of edges from ``id`` to a ``lower`` id. In each iteration,
    every vertex selects its smallest neighbour as its parent. Parent edges are redirected to the
    grandparent, and other edges to their endpoints' parents, until only star graphs remain. The
    iteration count is roughly logarithmic in the longest path (Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019). High-degree roots are salted to limit skew.
    """
    edges_df = edges_df.select("id", "lower")
    while True:
        parents_df = edges_df.groupBy("id").agg(F.min("lower").alias("parent"))
        joined_df = join_dimensions(
            edges_df, [parents_df, parents_df.toDF("lower", "onward")]
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        dst = F.coalesce("onward", "lower")
        src = F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent"))
        updated_df = (
            joined_df.filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("id"), F.least(src, dst).alias("lower"))
            .agg(
                F.bool_or(~is_parent_edge | F.col("onward").isNotNull()).alias("moved")
            )
        )
        stored_df, metrics = store_with_metrics(
            materialize, updated_df, moved=F.count_if("moved")
        )
        edges_df = stored_df.drop("moved")
        if not metrics["moved"]:
            return edges_df.toDF("id", "component_id")


def spanning_forest_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Build a spanning forest, at most one edge per id, from index pairs into ascending ``ids``."""
    parents = np.arange(len(ids))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    non_root_idx = np.flatnonzero(parents != np.arange(len(ids)))
    return zip(ids[non_root_idx].tolist(), ids[parents[non_root_idx]].tolist())

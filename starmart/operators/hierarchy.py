"""Traversal of parent-child hierarchies of any depth, allowing for missing parents and cycles.

All traversals use pointer doubling: each iteration doubles the distance a node jumps, so a
path of depth d takes about log2(d) joins. The state stays at one row per node; the transitive
closure is never built.

Every iteration is materialized as Parquet. A checkpoint would inherit its plan's size estimate,
which each self-join squares, until the planner stalls on a number with millions of digits. Only
the result is checkpointed, and the intermediate files are then removed.

The input has a unique, non-null ``node`` and its ``parent``, which is null at a root.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import windows
from starmart.operators.joins import join_lookup, with_presence
from starmart.scratch import (
    checkpoint,
    discarding_intermediates,
    materialize,
    store_with_metrics,
)


@discarding_intermediates()
def trace_to_top(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its path ``status``, its ``top`` ancestor and its ``depth``.

    A path is ``rooted`` if it ends at a root, ``broken`` if it ends at a node whose parent
    does not exist, and ``loop`` if it enters a cycle, in which case top and depth are null.
    """
    has_parent = F.col("parent_exists")
    terminal_status = F.when(F.col("parent").isNull(), "rooted").when(
        ~has_parent, "broken"
    )
    is_active = F.col("status").isNull()
    state = _with_parent_exists(edges).select(
        "node",
        terminal_status.alias("status"),
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("top"),
        has_parent.cast("bigint").alias("depth"),
    )
    for stride in _strides():
        state, active_count, max_depth = _checkpoint_iteration(
            state, is_active, "depth"
        )
        if not active_count or _only_cycles_remain(max_depth, stride):
            break
        state = _join_pointer_target(state, F.when(is_active, F.col("top"))).select(
            "node",
            "ahead.status",
            "ahead.top",
            (
                F.col("depth") + F.when(is_active, F.col("ahead.depth")).otherwise(0)
            ).alias("depth"),
        )

    result = state.select(
        "node",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(~is_active, F.col("top")).alias("top"),
        F.when(~is_active, F.col("depth")).alias("depth"),
    )
    return checkpoint(result)


@discarding_intermediates()
def measure_descendants(edges: DataFrame) -> DataFrame:
    """Return the ``children`` and ``descendants`` counts and ``height`` of each non-leaf ``node``.

    The height is the maximum distance from any descendant to the node. In a cycle, every
    member is counted once, and no node is its own descendant.
    """
    has_valid_parent = F.col("parent_exists") & (F.col("parent") != F.col("node"))
    state, cycle_node_count = _aggregate_subtrees(
        _with_parent_exists(edges).select(
            "node", F.when(has_valid_parent, F.col("parent")).alias("parent")
        )
    )
    metrics = state.filter(~F.col("reached")).select("node", "size", "height")
    if cycle_node_count:
        metrics = metrics.unionByName(_compute_cycle_metrics(state))
    child_counts = state.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    parents = metrics.join(child_counts, "node").withColumn(
        "descendants", F.col("size") - 1
    )
    return checkpoint(parents.select("node", "children", "descendants", "height"))


def _aggregate_subtrees(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's subtree ``size`` and ``height``, and the number of nodes in cycles.

    At the start of an iteration, a node has aggregated everything fewer than ``stride`` levels
    below it, and it propagates that to its ancestor ``stride`` levels up. Fewer nodes are
    ``reached`` each time, until only cycle members remain. Their metrics are not meaningful.
    """
    state = materialize(
        edges.selectExpr("*", "parent AS target", "1L AS size", "0L AS height")
    )
    for stride in _strides():
        propagated = state.groupBy(F.col("target").alias("node")).agg(
            F.sum("size").alias("far_size"), F.max("height").alias("far_height")
        )
        joined = _join_pointer_target(state, "target").join(propagated, "node", "left")
        next_state = joined.select(
            "node",
            "parent",
            "ahead.target",
            (F.col("size") + F.zeroifnull("far_size")).alias("size"),
            F.coalesce(F.col("far_height") + stride, "height").alias("height"),
            F.col("far_size").isNotNull().alias("reached"),
        )
        state, active_count, max_height = _checkpoint_iteration(
            next_state, F.col("reached"), "height"
        )
        if not active_count or _only_cycles_remain(max_height, stride):
            break
    return state, active_count


def _compute_cycle_metrics(state: DataFrame) -> DataFrame:
    """Compute each cycle member's ``size`` and ``height`` over the whole cycle and its branches."""
    branches = (
        state.filter(~F.col("reached"))
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum("size").alias("branch_size"),
            (F.max("height") + 1).alias("branch_height"),
        )
    )
    # ``reach`` is the distance to the leader from the deepest node that enters the cycle here.
    members = materialize(
        _find_cycle_leaders(state.filter("reached"))
        .join(branches, "node", "left")
        .withColumn("reach", F.col("steps") + F.zeroifnull("branch_height"))
    )
    cycles = members.groupBy("leader").agg(
        F.count("*").alias("length"),
        F.sum(F.zeroifnull("branch_size") + 1).alias("size"),
        F.max("reach").alias("longest_reach"),
    )
    # Paths that enter between a member and the leader must wrap around, adding the cycle length.
    window = windows.SkewAwareWindow(members, ["leader"], ["steps"])
    max_distance = F.greatest("longest_reach", F.col("reach_past") + F.col("length"))
    with_running_max = window.look_back(
        members, reach_past=windows.maximum(F.col("reach"))
    )
    return join_lookup(with_running_max, cycles, "leader", origin=members).select(
        "node", "size", (max_distance - F.col("steps")).alias("height")
    )


def _find_cycle_leaders(members: DataFrame) -> DataFrame:
    """Return each member's ``leader`` (the smallest node in its cycle) and the ``steps`` to it."""
    state = members.select(
        "node",
        F.col("parent").alias("target"),
        F.col("node").alias("leader"),
        F.lit(0).cast("bigint").alias("steps"),
    )
    found_smaller = F.col("ahead.leader") < F.col("leader")
    for stride in _strides():
        next_state = _join_pointer_target(state, "target").select(
            "node",
            "ahead.target",
            F.least("leader", "ahead.leader").alias("leader"),
            F.when(found_smaller, F.col("ahead.steps") + stride)
            .otherwise(F.col("steps"))
            .alias("steps"),
            found_smaller.alias("improved"),
        )
        state, updated_count, _ = _checkpoint_iteration(
            next_state, F.col("improved"), "steps"
        )
        if not updated_count:
            break
    return state.select("node", "leader", "steps")


def _with_parent_exists(edges: DataFrame) -> DataFrame:
    return with_presence(edges, "parent", edges.select("node"), "parent_exists")


def _join_pointer_target(state: DataFrame, pointer: Column | str) -> DataFrame:
    """Add an ``ahead`` struct holding the row of the node that ``pointer`` references.

    A node with a null pointer joins to its own row, which avoids skew on the null key.
    """
    targets = state.select(
        F.col("node").alias("_pointed_at"), F.struct(*state.columns).alias("ahead")
    )
    sources = state.withColumn("_pointed_at", F.coalesce(pointer, "node"))
    return join_lookup(sources, targets, "_pointed_at", "left")


def _strides() -> Iterator[int]:
    return (2**iteration for iteration in count())


def _checkpoint_iteration(
    state: DataFrame, is_active: Column, distance_col: str
) -> tuple[DataFrame, int, int]:
    """Return the materialized state, the active row count and the other rows' maximum distance."""
    max_distance = F.coalesce(F.max(F.when(~is_active, F.col(distance_col))), F.lit(-1))
    materialized, metrics = store_with_metrics(
        materialize, state, open=F.count_if(is_active), longest=max_distance
    )
    return materialized, metrics["open"], metrics["longest"]


def _only_cycles_remain(max_distance: int, stride: int) -> bool:
    """Return whether only cycles can remain once all distances below ``stride`` are resolved.

    Distances along a path are consecutive, so if no node is at ``stride - 1``, none is beyond it.
    """
    return max_distance < stride - 1

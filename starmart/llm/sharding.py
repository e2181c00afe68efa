"""Byte-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

Differencing needs all of its items in one task, so groups are hashed into buckets that are
partitioned in parallel. Groups too large to balance within a bucket are assigned first, in a
separate pass of the same algorithm. Each bucket then starts from a proportional share of the
existing shard loads, so it corrects its share of the imbalance.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_groups
from starmart.operators.joins import join_lookup
from starmart.scratch import keeps_only_result, materialize, store_with_metrics

# A group is large if fewer than this many groups of its size fill one shard's part of a bucket.
_SMALL_GROUPS_PER_PART = 16
_ROWS_PER_RANGE = 2048

# (total load, item indices)
Subset = tuple[float, list[int]]


@keeps_only_result
def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group_col: str | None = None,
    carry: Sequence[str] = (),
    groups_per_part: int = 512,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign rows to shards, returning the id, ``size``, ``shard``, ``slot`` and ``carry`` columns.

    A row's size is the UTF-8 byte length of its text plus one for a separator; null is treated as
    empty. Rows with the same text (or ``group_col`` value, if given) always share a shard, even at
    the expense of balance. ``slot`` is the row's zero-based position within its shard, in a seeded
    random order. Duplicate rows and rows with a null id are assigned slots too, and empty input
    returns an empty result. Each task partitions about ``num_shards * groups_per_part`` groups at
    a time.
    """
    if num_shards < 1 or groups_per_part <= _SMALL_GROUPS_PER_PART:
        raise ValueError(
            f"need a shard, and over {_SMALL_GROUPS_PER_PART} groups per part"
        )
    group_key = F.coalesce(F.col(group_col or text_col).cast("string"), F.lit(""))
    rows, metrics = store_with_metrics(
        materialize,
        docs.select(
            F.struct(id_col, *carry).alias("row"),
            (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1).alias(
                "size"
            ),
            # Hash collisions are harmless: the colliding groups just share a shard.
            F.xxhash64(group_key).alias("group"),
        ),
        rows=F.count("*"),
    )
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    sharded = materialize(
        join_lookup(
            rows, _assign_groups_to_shards(groups, num_shards, groups_per_part), "group"
        )
    )
    num_ranges = max(math.ceil(metrics["rows"] / (num_shards * _ROWS_PER_RANGE)), 1)
    return _with_shard_positions(sharded, num_ranges, seed).select(
        F.col("row")[id_col].alias(id_col),
        "size",
        "shard",
        "slot",
        *(F.col("row")[name].alias(name) for name in carry),
    )


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> list[list[int]]:
    """Return the indices into ``sizes`` assigned to each shard, given the shards' initial loads.

    Each item starts as a partial partition with one non-empty subset. The two partitions with the
    largest spread are merged, pairing the heaviest subset with the lightest, until one remains
    (Karmarkar and Karp, 1982). Subsets are stored by descending load and empty ones are omitted.
    """
    num_shards = len(initial_loads)

    def make_heap_entry(
        tiebreaker: int, subsets: list[Subset]
    ) -> tuple[float, int, list[Subset]]:
        subsets.sort(key=lambda subset: -subset[0])
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], tiebreaker, subsets

    # Negative items are sentinels that identify the shard a subset belongs to.
    heap = [
        make_heap_entry(
            -1, [(load, [~shard]) for shard, load in enumerate(initial_loads)]
        )
    ]
    heap += [make_heap_entry(item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(
            heap,
            make_heap_entry(
                tiebreaker, _merge_partial_partitions(left, right, num_shards)
            ),
        )

    items_by_shard = {~min(items): items for _, items in heap[0][2]}
    return [
        [item for item in items_by_shard[shard] if item >= 0]
        for shard in range(num_shards)
    ]


def _merge_partial_partitions(
    left: list[Subset], right: list[Subset], num_shards: int
) -> list[Subset]:
    """Merge subsets in opposite load order. Subsets paired with an empty one are unchanged."""
    left_unpaired = num_shards - len(right)
    right_unpaired = num_shards - len(left)
    merged = left[:left_unpaired] + right[:right_unpaired]
    for (left_load, left_items), (right_load, right_items) in zip(
        left[left_unpaired:], right[right_unpaired:][::-1]
    ):
        shorter, longer = sorted((left_items, right_items), key=len)
        longer.extend(shorter)
        merged.append((left_load + right_load, longer))
    return merged


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_part: int
) -> DataFrame:
    """Map each ``group`` to a ``shard``. Few groups can be large, so the recursion is shallow."""
    num_groups, total_bytes, max_bytes = groups.agg(
        F.count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    num_buckets = max(math.ceil(num_groups / (num_shards * groups_per_part)), 1)
    threshold = (
        total_bytes / (num_groups / groups_per_part * _SMALL_GROUPS_PER_PART)
        if num_groups
        else 0
    )
    if num_buckets == 1 or max_bytes <= threshold:
        return _assign_shards_by_bucket(groups, num_buckets, [0.0] * num_shards)

    large_groups = groups.filter(F.col("bytes") > threshold)
    small_groups = groups.filter(F.col("bytes") <= threshold)
    large_assignments = _assign_groups_to_shards(
        large_groups, num_shards, groups_per_part
    )
    loads = dict(
        large_assignments.join(large_groups, "group")
        .groupBy("shard")
        .sum("bytes")
        .collect()
    )
    remaining_bytes = total_bytes - sum(loads.values())
    loads_per_byte = [
        loads.get(shard, 0) / remaining_bytes for shard in range(num_shards)
    ]
    return large_assignments.unionByName(
        _assign_shards_by_bucket(small_groups, num_buckets, loads_per_byte)
    )


def _assign_shards_by_bucket(
    groups: DataFrame, num_buckets: int, loads_per_byte: list[float]
) -> DataFrame:
    return materialize(
        map_groups(
            groups.withColumn("bucket", F.pmod("group", F.lit(num_buckets))),
            ["bucket"],
            ["group"],
            partial(_shard_bucket, loads_per_byte=loads_per_byte),
            "group bigint, shard int",
        )
    )


def _shard_bucket(
    bucket: pa.RecordBatch, loads_per_byte: list[float]
) -> Iterator[tuple[int, int]]:
    groups = bucket["group"].to_pylist()
    sizes = bucket["bytes"].to_pylist()
    total_bytes = sum(sizes)
    for shard, items in enumerate(
        partition_by_differencing(
            sizes, [load * total_bytes for load in loads_per_byte]
        )
    ):
        yield from ((groups[item], shard) for item in items)


def _with_shard_positions(sharded: DataFrame, num_ranges: int, seed: int) -> DataFrame:
    """Compute ``slot`` as the row number within a small range of a shard plus the range offset."""
    with_ranges = sharded.withColumn(
        "draw", F.xxhash64(F.lit(seed), "row", "group")
    ).withColumn("range", F.pmod("draw", F.lit(num_ranges)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    range_offsets = (
        with_ranges.groupBy("shard", "range")
        .count()
        .select("shard", "range", (running_count - F.col("count")).alias("first"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "range").orderBy("draw")) - 1
    )
    return with_ranges.join(range_offsets, ["shard", "range"]).withColumn(
        "slot", F.col("first") + row_index
    )

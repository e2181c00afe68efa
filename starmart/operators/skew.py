"""Skew detection for groups that are too large for a single task.

Skew is measured in rows, not bytes: duplicates compress to almost nothing, which hides them from
Spark's built-in skew handling. Detected skew affects only the query plan, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.values import integer_array
from starmart.session import shuffle_partitions

# Session config key for the row count at or below which a group is not worth splitting.
MIN_HOT_ROWS = "spark.starmart.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "100000"
_BUCKETS_PER_PARTITION = 16

# Session config key for the target row count of a task that holds its rows in memory.
ROWS_PER_TASK = "spark.starmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "250000"

Transform = Callable[[DataFrame], DataFrame]


class SkewProfile:
    """Cached bucket counts for a table, so the steps of a job can share a single scan."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._buckets: dict[tuple[str, ...], tuple[Column, dict[int, int]]] = {}

    def buckets(
        self, groupings: Sequence[Sequence[str]]
    ) -> list[tuple[Column, dict[int, int]]]:
        """Return the bucket expression and per-bucket row counts for each grouping."""
        cache_keys = [tuple(group_cols) for group_cols in groupings]
        if missing := [key for key in cache_keys if key not in self._buckets]:
            self._buckets.update(zip(missing, _count_buckets(self._rows, missing)))
        return [self._buckets[key] for key in cache_keys]

    def size(self) -> int | None:
        """Return the total row count, or None if no buckets have been counted yet."""
        return next(
            (sum(bucket_sizes.values()) for _, bucket_sizes in self._buckets.values()),
            None,
        )


def estimate_splits(
    rows: DataFrame, group_cols: Sequence[str], fan_out: int = 1
) -> Column | None:
    """Estimate the splits each group needs so that none exceeds half the average partition size.

    Returns None if no group needs splitting. Counts hash buckets instead of groups, so it scans
    the group columns once and shuffles and collects only a few counts per task, regardless of
    cardinality. Small groups sharing a bucket with a large group are split too. Each row is
    weighted by ``fan_out``, the maximum number of rows a task produces from it.
    """
    return estimate_splits_per_grouping(rows, [group_cols], fan_out)[0]


def estimate_splits_per_grouping(
    rows: DataFrame,
    groupings: Sequence[Sequence[str]],
    fan_out: int = 1,
    profile: SkewProfile | None = None,
) -> list[Column | None]:
    """Compute ``estimate_splits`` for multiple groupings in a single scan.

    If ``profile`` is given, its counts are used as is, without applying ``fan_out``.
    """
    if not groupings:
        return []
    bucket_stats = (
        profile.buckets(groupings)
        if profile
        else _count_buckets(rows, groupings, fan_out)
    )
    return [
        _split_count_column(rows.sparkSession, bucket, bucket_sizes)
        for bucket, bucket_sizes in bucket_stats
    ]


def _count_buckets(
    rows: DataFrame, groupings: Sequence[Sequence[str]], fan_out: int = 1
) -> list[tuple[Column, dict[int, int]]]:
    """Return the bucket expression and the sizes of non-empty buckets for each grouping."""
    num_buckets = shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_PARTITION
    bucket_exprs = [
        F.pmod(F.xxhash64(*group_cols), F.lit(num_buckets)).cast("int")
        for group_cols in groupings
    ]
    exploded_df = rows.select(
        F.posexplode(F.array(*bucket_exprs)).alias("grouping", "bucket")
    )
    bucket_sizes: list[dict[int, int]] = [{} for _ in groupings]
    for grouping, bucket, row_count in (
        exploded_df.groupBy("grouping", "bucket").count().collect()
    ):
        bucket_sizes[grouping][bucket] = row_count * fan_out
    return list(zip(bucket_exprs, bucket_sizes))


def _split_count_column(
    spark: SparkSession, bucket: Column, bucket_sizes: dict[int, int]
) -> Column | None:
    num_partitions = shuffle_partitions(spark)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS, _DEFAULT_MIN_HOT_ROWS))
    max_split_size = sum(bucket_sizes.values()) / (2 * num_partitions)
    split_counts = {
        bucket_id: math.ceil(size / max_split_size)
        for bucket_id, size in bucket_sizes.items()
        if size > max(max_split_size, min_hot_rows)
    }
    return (
        F.get(integer_array(split_counts.get(n, 1) for n in range(num_buckets)), bucket)
        if split_counts
        else None
    )


def hot_group_condition(
    rows: DataFrame, group_cols: Sequence[str], fan_out: int = 1
) -> Column | None:
    """Return a predicate matching groups that need splitting, or None if there are none."""
    num_splits = estimate_splits(rows, group_cols, fan_out)
    return None if num_splits is None else num_splits > 1


def transform_by_group_size(
    rows: DataFrame, is_hot: Column | None, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply separate but equivalent transforms to non-skewed and hot groups, and union them."""
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def transform_in_sized_partitions(
    rows: DataFrame,
    group_cols: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform_by_group_size`` for an in-memory step, such as a high-cardinality aggregate.

    ``ordinary`` receives whole groups, already repartitioned according to ``ROWS_PER_TASK``, so
    more rows produce more tasks rather than larger ones. A single scan counts the rows and detects
    hot groups. If ``rows`` is expensive to compute, pass its source as ``origin`` to scan instead.
    """
    spark = rows.sparkSession
    [(bucket, bucket_sizes)] = _count_buckets(
        rows if origin is None else origin, [group_cols]
    )
    num_splits = _split_count_column(spark, bucket, bucket_sizes)
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, _DEFAULT_ROWS_PER_TASK))
    num_partitions = math.ceil(sum(bucket_sizes.values()) / rows_per_task)
    return transform_by_group_size(
        rows,
        None if num_splits is None else num_splits > 1,
        lambda df: ordinary(_repartition(df, group_cols, num_partitions)),
        hot,
    )


def _repartition(
    rows: DataFrame, group_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by group. Without a count, Spark may coalesce to one partition per core."""
    spark = rows.sparkSession
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*group_cols)
    return rows.repartition(num_partitions, *group_cols)

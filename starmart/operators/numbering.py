"""Consecutive row numbering without a single-partition window.

Rows are range-partitioned by sort order and assigned a position within their range. Materializing
them keeps those positions stable even if executors are lost later. A row's number is its position
plus the sizes of all preceding ranges; only those sizes, one per range, are collected.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from starmart.functions.values import is_not_true, integer_array
from starmart.operators.tables import VERSION, split_versions, union_all
from starmart.scratch import checkpoint, materialize
from starmart.session import shuffle_partitions, create_local_df

# monotonically_increasing_id stores the row's position within its partition in these low bits,
# and the partition id in the upper bits.
_POSITION_BITS = 33

# Id ranges are hash-partitioned, so each task needs many ranges to balance the load. Range
# bounds come from a sample, which these limits cap at about a million ids.
_RANGES_PER_PARTITION = 64
_MIN_ROWS_PER_RANGE = 2_000
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 20

# Roughly 1 MB of rows, the size below which Spark would coalesce shuffle partitions if allowed.
_MIN_ROWS_PER_TASK = 16_000


class NumberedRows(NamedTuple):
    """Numbered rows and their count."""

    rows: DataFrame
    size: int


class NumberedEvents(NamedTuple):
    """Numbered events, unnumbered events, and the count of numbered events."""

    counted: DataFrame
    others: DataFrame
    size: int

    @property
    def rows(self) -> DataFrame:
        return self.counted.unionByName(self.others)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> NumberedRows:
    """Add row numbers from ``start`` as ``output_col``. ``order_by`` must have no ties."""
    positioned_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    offset, row_count = _range_offsets(
        positioned_df, F.shiftright(output_col, _POSITION_BITS), start
    )
    position = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return NumberedRows(
        positioned_df.withColumn(output_col, offset + position), row_count
    )


def number_in_file_order(
    scan_df: DataFrame, columns: Sequence[Column], output_col: str
) -> DataFrame:
    """Select columns from a file scan, numbering rows by file path and position in the file.

    Spark's file blocks serve as the ranges, so the rows do not need to be sorted.
    """
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    position = F.monotonically_increasing_id().alias("_place")
    positioned_df = materialize(
        scan_df.select(
            *columns, file_path.alias("_file"), block_start.alias("_block"), position
        )
    )

    block_stats = sorted(
        positioned_df.groupBy("_file", "_block")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    offsets = accumulate((size for *_, size in block_stats), initial=1)
    offsets_df = create_local_df(
        scan_df.sparkSession,
        [
            (*block_key, offset - min_position)
            for (*block_key, min_position, _), offset in zip(block_stats, offsets)
        ],
        "_file string, _block bigint, _shift bigint",
    )
    return (
        positioned_df.join(offsets_df, ["_file", "_block"])
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .select(*dict.fromkeys([*positioned_df.columns[: len(columns)], output_col]))
    )


def number_events(
    events_df: DataFrame,
    ids_df: DataFrame,
    condition: Column,
    output_col: str,
    start: int = 1,
    id_count: int | None = None,
    num_versions: int = 1,
) -> NumberedEvents:
    """Deduplicate events and number those matching ``condition`` in id order.

    Other events get a null number and are stored separately. ``ids_df`` holds the events' non-null
    integer id column, taken from a table that is cheap to scan; ``id_count`` is its row count, if
    known. It is only used to choose the ranges, so ``events_df`` is computed once, and a single
    shuffle both deduplicates and sorts. With multiple versions, as produced by ``union_versions``,
    each version is numbered independently and gets as many tasks as it would alone.
    """
    (key,) = ids_df.columns
    id_count = max(ids_df.count() if id_count is None else id_count, 1)
    bounds, has_hot_id = _sample_bounds(ids_df, id_count)
    if has_hot_id:
        events_df = union_all(
            df.dropDuplicates([key]) for df in split_versions(events_df, num_versions)
        )

    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=key, outputCol="_range"
    )
    bucketed_df = bucketizer.transform(
        events_df.withColumn("_counted", ~is_not_true(condition))
    )
    bucketed_df = bucketed_df.withColumn("_range", F.col("_range").cast("int"))
    if num_versions > 1:
        num_tasks = min(
            shuffle_partitions(ids_df.sparkSession),
            math.ceil(id_count / _MIN_ROWS_PER_TASK),
        )
        bucketed_df = bucketed_df.repartition(
            num_tasks * num_versions, VERSION, "_counted", "_range"
        )
    positioned_df, range_ends = _materialize_positions(
        bucketed_df, key, output_col, num_versions
    )
    version_results = [
        _assign_event_numbers(
            version_df,
            [end for end in range_ends if end.version == version],
            key,
            output_col,
            start,
        )
        for version, version_df in enumerate(
            split_versions(positioned_df, num_versions)
        )
    ]
    numbered_dfs, unnumbered_dfs, counts = zip(*version_results)
    return NumberedEvents(
        union_all(numbered_dfs), union_all(unnumbered_dfs), sum(counts)
    )


def _assign_event_numbers(
    positioned_df: DataFrame,
    range_ends: Sequence[Row],
    key: str,
    output_col: str,
    start: int,
) -> NumberedEvents:
    """Convert one version's within-range positions to consecutive event numbers."""
    range_sizes = {end.range: end.size for end in range_ends}
    offset, row_count = _range_offsets(
        positioned_df, F.col("_range"), start, range_sizes
    )
    numbered_df = positioned_df.filter("_counted").withColumn(
        output_col, offset + F.col(output_col)
    )

    # A range's unnumbered events follow its numbered ones, so the first may duplicate the last.
    is_duplicate = (F.col(output_col) == 0) & F.array_contains(
        integer_array(end.id for end in range_ends), F.col(key)
    )
    unnumbered_df = positioned_df.filter(~F.col("_counted") & ~is_duplicate).withColumn(
        output_col, F.lit(None).cast("long")
    )
    return NumberedEvents(
        *(df.drop("_range", "_counted") for df in (numbered_df, unnumbered_df)),
        row_count,
    )


def _materialize_positions(
    events_df: DataFrame, key: str, output_col: str, num_versions: int
) -> tuple[DataFrame, list[Row]]:
    """Materialize unique events with positions, and collect each range's last counted id and size.

    The window's sort order matches what the partitioned write needs, so rows are sorted only once.
    """
    partition_cols = [VERSION, "_counted"] if num_versions > 1 else ["_counted"]
    range_window = Window.partitionBy(*partition_cols, "_range").orderBy(key)
    positioned_df = events_df.withColumns(
        {
            output_col: F.dense_rank().over(range_window) - 1,
            "_copy": F.lag(key).over(range_window).eqNullSafe(F.col(key)),
            "_last": F.lead(key).over(range_window).isNull() & F.col(key).isNotNull(),
        }
    )
    range_end = F.struct(
        (F.col(VERSION) if num_versions > 1 else F.lit(0)).alias("version"),
        F.col("_range").alias("range"),
        F.col(key).alias("id"),
        (F.col(output_col) + 1).alias("size"),
    )
    observation = Observation()
    range_ends = F.collect_list(F.when(F.col("_last") & F.col("_counted"), range_end))
    deduplicated_df = (
        positioned_df.observe(observation, range_ends.alias("ends"))
        .filter(~F.col("_copy"))
        .drop("_copy", "_last")
    )
    return (
        materialize(deduplicated_df, partition_by=partition_cols),
        observation.get["ends"],
    )


def _sample_bounds(ids_df: DataFrame, id_count: int) -> tuple[list[float], bool]:
    """Return bounds for roughly equal ranges, and whether any id's duplicates overflow a range."""
    target_ranges = shuffle_partitions(ids_df.sparkSession) * _RANGES_PER_PARTITION
    num_ranges = min(
        math.ceil(id_count / _MIN_ROWS_PER_RANGE), target_ranges, _MAX_RANGES
    )
    sample_df = ids_df.sample(
        min(num_ranges * _SAMPLES_PER_RANGE / id_count, 1.0), seed=0
    )
    frequencies = Counter(value for (value,) in sample_df.collect())
    bounds = {float(value) for value in sorted(frequencies)[::_SAMPLES_PER_RANGE]}
    return (
        sorted(bounds) or [0.0],
        max(frequencies.values(), default=0) > _SAMPLES_PER_RANGE,
    )


def _range_offsets(
    positioned_df: DataFrame,
    range_id: Column,
    start: int,
    range_sizes: dict[int, int] | None = None,
) -> tuple[Column, int]:
    """Return the starting offset of each row's range, and the sum of ``range_sizes``."""
    range_index = range_id.cast("int")
    if range_sizes is None:
        range_sizes = dict(positioned_df.groupBy(range_index).count().collect())
    preceding_sizes = (
        range_sizes.get(index, 0) for index in range(max(range_sizes, default=0))
    )
    offsets = integer_array(accumulate(preceding_sizes, initial=start))
    return F.get(offsets, range_index), sum(range_sizes.values())

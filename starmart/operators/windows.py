"""Skew-aware window aggregates over a group's preceding rows.

A standard window sorts each group in one task. Non-skewed groups still use that, in one shuffle.
Hot groups are range-partitioned by sort order: each range is windowed independently, then
combined with the aggregate of the group's preceding ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators import skew
from starmart.scratch import materialize
from starmart.session import shuffle_partitions


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate to compute over preceding rows.

    ``fold`` aggregates rows, or ranges, in order. ``combine`` merges the result of preceding
    ranges with that of the current range; either may be null.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> WindowAggregate:
    """Return an aggregate for the sum of preceding values."""
    return WindowAggregate(
        value, F.sum, lambda prefix, local: F.coalesce(prefix + local, prefix, local)
    )


def maximum(value: Column) -> WindowAggregate:
    """Return an aggregate for the maximum of preceding values."""
    return WindowAggregate(value, F.max, F.greatest)


def previous(*columns: str) -> WindowAggregate:
    """Return an aggregate for the previous row's ``columns``, as a struct."""
    return WindowAggregate(
        F.struct(*columns),
        lambda value: F.last(value, ignorenulls=True),
        lambda prefix, local: F.coalesce(local, prefix),
    )


class SkewAwareWindow:
    """A window partitioned by ``group_cols`` and ordered by ``order_cols``.

    The ordering must have no ties within a group. The constructor scans the group columns of
    ``rows`` to detect hot groups. The window applies to ``rows`` or any DataFrame derived from it.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self.group = list(group_cols)
        self.order = list(order_cols)
        self.is_hot = skew.hot_group_condition(rows, group_cols)

    def look_back(self, rows: DataFrame, **figures: WindowAggregate) -> DataFrame:
        """Add one column per aggregate. Each is null for the first row of a group."""
        default_transform = partial(self._whole_groups, figures=figures)
        hot_transform = partial(self._split_groups, figures=figures)
        return skew.transform_by_group_size(
            rows, self.is_hot, default_transform, hot_transform
        )

    def _whole_groups(
        self, rows: DataFrame, figures: dict[str, WindowAggregate]
    ) -> DataFrame:
        window = _earlier_rows(self.group, self.order)
        return rows.withColumns(
            {name: agg.fold(agg.value).over(window) for name, agg in figures.items()}
        )

    def _split_groups(
        self, rows: DataFrame, figures: dict[str, WindowAggregate]
    ) -> DataFrame:
        # Range bounds are sampled, so materialize to keep them consistent for both uses below.
        partitioned_df = rows.repartitionByRange(
            shuffle_partitions(rows.sparkSession), *self.group, *self.order
        )
        partitioned_df = materialize(
            partitioned_df.withColumns(
                {"_group": F.struct(*self.group), "_range": F.spark_partition_id()}
            )
        )
        range_keys = ["_group", "_range"]
        local_window = _earlier_rows(range_keys, self.order)
        partial_df = partitioned_df.withColumns(
            {
                name: agg.fold(agg.value).over(local_window)
                for name, agg in figures.items()
            }
        )

        sort_key = F.struct(*self.order)
        range_aggs_df = partial_df.groupBy(*range_keys).agg(
            *(
                F.max_by(agg.combine(F.col(name), agg.value), sort_key).alias(name)
                for name, agg in figures.items()
            )
        )
        prefix_window = _earlier_rows(["_group"], ["_range"])
        prefix_aggs = F.struct(
            *(
                agg.fold(F.col(name)).over(prefix_window).alias(name)
                for name, agg in figures.items()
            )
        )
        combined_cols = {
            name: agg.combine(F.col("_carried")[name], F.col(name))
            for name, agg in figures.items()
        }
        return (
            partial_df.join(
                range_aggs_df.select(*range_keys, prefix_aggs.alias("_carried")),
                range_keys,
            )
            .withColumns(combined_cols)
            .select(*rows.columns, *figures)
        )


def _earlier_rows(group_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

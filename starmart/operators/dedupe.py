"""Deduplication by key.

Spark applies the row number limit on both sides of the shuffle (``WindowGroupLimit`` in the
plan). Each map task therefore emits one row per key, so a hot key does not overload its reducer.
Unused columns are still pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.values import all_not_null

STAGED_ORDER = ("src_seq",)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = STAGED_ORDER
) -> DataFrame:
    """Return the first row for each non-null key, ordered by ``order_by``."""
    return _top_row_per_key(df, key, [F.asc(name) for name in order_by])


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = STAGED_ORDER
) -> DataFrame:
    """Return the last row for each non-null key, ordered by ``order_by``."""
    return _top_row_per_key(df, key, [F.desc(name) for name in order_by])


def _top_row_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.filter(all_not_null(key))
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )

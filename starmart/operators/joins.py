"""Joins that handle key skew in the left table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import skew
from starmart.session import fits_broadcast


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join potentially skewed ``rows`` to a lookup table with one row per key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise, the keys of ``rows`` are
    counted first and hot keys are salted: their rows are spread over several tasks, and their
    lookup row is replicated to each. If ``rows`` is expensive to compute, pass its source table
    as ``origin`` to count the keys there instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _join(rows, [(lookup, keys)], how, rows if origin is None else origin)


def join_dimensions(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    profile: skew.SkewProfile | None = None,
) -> DataFrame:
    """Left join each dimension on its first column, handling skew like ``join_lookup``.

    Pass a ``profile`` of the facts to cache their key counts for later steps.
    """
    lookups = [(dimension, dimension.columns[:1]) for dimension in dimensions]
    return _join(facts, lookups, "left", facts, profile)


def with_presence(
    rows: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether ``column`` is in ``keys``, a single column of unique values."""
    lookup = keys.toDF(column).withColumn(flag_col, F.lit(True))
    return join_lookup(rows, lookup, column, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _join(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    how: str,
    origin: DataFrame,
    profile: skew.SkewProfile | None = None,
) -> DataFrame:
    """Join each lookup, deriving all salts from the input partition id before the first join.

    Only the partition distinguishes duplicate rows, and a retried task reads the same rows again.
    """
    shuffle_keys = {
        index: keys
        for index, (lookup, keys) in enumerate(lookups)
        if not rows.isStreaming and not fits_broadcast(lookup)
    }
    groupings = list(shuffle_keys.values())
    splits_by_lookup = dict(
        zip(
            shuffle_keys,
            skew.estimate_splits_per_grouping(origin, groupings, profile=profile),
        )
    )
    joins, salt_cols = [], []
    for index, (lookup, keys) in enumerate(lookups):
        if (num_splits := splits_by_lookup.get(index)) is not None:
            if rows.select(keys).dtypes != lookup.select(keys).dtypes:
                raise TypeError(
                    f"{keys} need the same types on both sides to hash alike"
                )
            salt_col = f"_salt_{len(salt_cols)}"
            rows = rows.withColumn(salt_col, F.spark_partition_id() % num_splits)
            lookup = lookup.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), num_splits - 1))
            )
            keys, salt_cols = [*keys, salt_col], [*salt_cols, salt_col]
        joins.append((lookup, keys))

    for lookup, keys in joins:
        rows = rows.join(lookup, keys, how)
    return rows.drop(*salt_cols)

"""Idempotent merges of a batch into a target table.

The target is only joined to the batch, never aggregated, so it is not shuffled as long as the
batch is small enough to broadcast.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import windows
from starmart.operators.joins import join_lookup
from starmart.operators.numbering import number_rows
from starmart.scratch import materialize, store_with_metrics

# The approximate number of buckets that a batch's key range is split into, and the maximum number
# of ranges of non-empty buckets used to filter the target scan.
_KEY_BUCKETS = 4096
_MAX_KEY_RANGES = 32


def split_into_batches(
    rows: DataFrame, order: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into similarly sized consecutive ranges of a non-null numeric column."""
    if num_batches < 2:
        return [rows]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx(order, fractions, accuracy=100 * num_batches)
    bounds = rows.agg(quantiles).first()[0] or [0] * len(fractions)
    order_col = F.col(order)
    middle = [
        rows.filter((order_col > low) & (order_col <= high))
        for low, high in pairwise(bounds)
    ]
    return [
        rows.filter(order_col <= bounds[0]),
        *middle,
        rows.filter(order_col > bounds[-1]),
    ]


def split_by_rank(rows: DataFrame, order: str, num_batches: int) -> list[DataFrame]:
    """Split like ``split_into_batches``, but by exact rank. Requires at least two batches.

    Of ``n`` distinct values, the ``i``-th lowest goes to batch ``ceil(num_batches * i / n)``.
    """
    ranked, distinct_count = number_rows(
        rows.select(order).distinct(), [order], "_rank"
    )
    end_ranks = [distinct_count * i // num_batches for i in range(1, num_batches)]
    # Using the next batch's first value as an exclusive upper bound also handles empty batches.
    boundary_rows = ranked.filter(F.col("_rank").isin([rank + 1 for rank in end_ranks]))
    start_values = dict(boundary_rows.select("_rank", order).collect())
    lower_bounds = [F.col(order) >= start_values.get(rank + 1, 0) for rank in end_ranks]
    predicates = [F.lit(True), *lower_bounds, F.lit(False)]
    return [
        rows.filter(current & ~following) for current, following in pairwise(predicates)
    ]


def unseen(
    batch: DataFrame, target: DataFrame, key: str, origin: DataFrame | None = None
) -> DataFrame:
    """Return the batch rows whose integer key is not yet in ``target``.

    With monotonically increasing keys, a batch of only new keys needs no join. Otherwise a plain
    anti join would shuffle the target keys, so they are first semi-joined to the batch keys, which
    Spark broadcasts if they are few enough, and only ranges containing batch keys are read. If the
    batch is expensive to compute, pass its source table as ``origin`` to read the keys from there.
    """
    batch_keys = (batch if origin is None else origin).select(key)
    low, high = batch_keys.agg(F.min(key), F.max(key)).first()
    candidates = target.select(key).filter(F.col(key).between(F.lit(low), F.lit(high)))
    if candidates.isEmpty():
        return batch
    shift_bits = ((high - low) // _KEY_BUCKETS).bit_length()
    buckets = F.collect_set(F.shiftright(key, shift_bits))
    distinct_keys, batch_metrics = store_with_metrics(
        materialize, batch_keys.distinct(), stretches=buckets
    )
    in_ranges = _key_range_predicate(
        F.col(key), batch_metrics["stretches"], 2**shift_bits, low, high
    )
    matches = candidates.filter(in_ranges).join(distinct_keys, key, "left_semi")
    existing_keys, match_metrics = store_with_metrics(
        materialize, matches, keys=F.count("*")
    )
    return (
        join_lookup(batch, existing_keys, key, "left_anti")
        if match_metrics["keys"]
        else batch
    )


def _key_range_predicate(
    key: Column, buckets: Sequence[int], width: int, low: int, high: int
) -> Column:
    """Build a Parquet pushdown predicate that covers the key range except its widest gaps."""
    ranges = [(bucket * width, (bucket + 1) * width - 1) for bucket in sorted(buckets)]
    gaps = [
        (end, start) for (_, end), (start, _) in pairwise(ranges) if start > end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
    bounds = sorted([low, high, *(bound for gap in widest_gaps for bound in gap)])
    return reduce(or_, map(key.between, bounds[0::2], bounds[1::2]))


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``rows`` upserted by ``key``, using null-safe equality."""
    keys = rows.select(*(F.col(name).alias(f"_new_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_new_{name}")) for name in key]
    return target.join(keys, join_condition, "left_anti").unionByName(rows)


def newer_rows(
    batch: DataFrame, target: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows that have a new key or a higher version than the target row.

    Each side must have one row per key.
    """
    version = F.struct(*version_cols)
    existing = (
        target.join(batch.select(key), key, "left_semi")
        .select(key, version)
        .toDF("_key", "_held")
    )
    return batch.join(
        existing,
        (F.col(key) == F.col("_key")) & (F.col("_held") >= version),
        "left_anti",
    )


def scd2_changes(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    order: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the SCD Type 2 versions that a batch inserts or closes.

    ``history`` has the key, ``version``, the tracked columns, ``from_seq`` and ``to_seq``.
    A version starts whenever the tracked values differ from the key's previous row (using
    null-safe equality), and closes the previous version. Batches must arrive in ``order``; rows
    that are not later than their key's current version are ignored as replays.
    """
    incoming = batch.filter(F.col(key).isNotNull()).select(
        key, *tracked_cols, F.col(order).alias("from_seq")
    )
    window = windows.SkewAwareWindow(incoming, [key], ["from_seq"])
    open_versions = history.filter(F.col("to_seq").isNull())
    current = open_versions.select(
        key,
        F.struct(*tracked_cols).alias("_current"),
        F.col("version").alias("_current_version"),
        F.col("from_seq").alias("_current_from"),
    )
    new_rows = join_lookup(incoming, current, key, "left").filter(
        F.col("_current_from").isNull() | (F.col("from_seq") > F.col("_current_from"))
    )
    changes = window.look_back(
        new_rows, _before=windows.previous(*tracked_cols)
    ).filter(~F.struct(*tracked_cols).eqNullSafe(F.coalesce("_before", "_current")))
    version = F.zeroifnull("_current_version") + F.zeroifnull("_earlier_changes") + 1
    numbered = window.look_back(changes, _earlier_changes=windows.total(F.lit(1)))
    new_versions = materialize(
        numbered.select(
            key, version.cast("int").alias("version"), *tracked_cols, "from_seq"
        )
    )

    end_seqs = new_versions.select(
        key, (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq")
    )
    closed_versions = open_versions.drop("to_seq").join(end_seqs, [key, "version"])
    return closed_versions.unionByName(
        new_versions.join(end_seqs, [key, "version"], "left")
    )

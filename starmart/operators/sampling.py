"""Deterministic sampling with exact sample sizes.

Candidates are indexed and each random draw selects an index, so sampling is a lookup rather
than a cross join. The same seed gives the same result regardless of row order.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform, random_int_between
from starmart.functions.values import integer_array
from starmart.operators.joins import join_lookup, with_presence
from starmart.operators.numbering import number_rows

_MAX_COLLECTED_CANDIDATES = 5_000
_HISTOGRAM_BINS = 4096
_MAX_ROWS_TO_SORT = 10_000


class CandidatePool:
    """A pool of ids to sample from, given as one column of distinct, non-null integers.

    Ids are indexed by a distributed sort. With ``expect_few`` (e.g. departments or days), a
    bounded collect is tried first; if it returns every id, they are inlined as a plan literal.
    """

    def __init__(self, ids: DataFrame, expect_few: bool = False):
        (self.column,) = ids.columns
        self._spark = ids.sparkSession
        self._few = _collect_if_small(ids) if expect_few else None
        if self._few is None:
            self._numbered, self.size = number_rows(ids, [self.column], "_candidate")
        else:
            self.size = len(self._few)

    def flag_members(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``column``'s value is in the pool."""
        if self._few is None:
            return with_presence(rows, column, self._numbered.select(self.column), name)
        in_list = ", ".join([*map(str, self._few), "NULL"])
        return rows.withColumn(name, F.expr(f"(`{column}` IN ({in_list})) IS TRUE"))

    def assign(self, rows: DataFrame, draw: Column) -> DataFrame:
        """Assign each row the candidate selected by ``draw``, or null if the pool is empty."""
        return self._resolve(
            rows.withColumn("_candidate", random_int_between(draw, 1, self.size))
        )

    def bootstrap(self, num_draws: int, seed: int) -> DataFrame:
        """Sample with replacement. Return one row per sampled id, with its count in ``draws``."""
        draws_df = self._spark.range(num_draws if self.size else 0)
        index = random_int_between(fast_uniform(seed, "bootstrap", "id"), 1, self.size)
        counts_df = draws_df.groupBy(index.alias("_candidate")).agg(
            F.count("*").alias("draws")
        )
        return self._resolve(counts_df).select(self.column, "draws")

    def sample_per_key(self, keys: DataFrame, size: int, seed: int) -> DataFrame:
        """Sample ``size`` candidates per key without replacement, or all if the pool is smaller.

        Uses Floyd's algorithm, which needs exactly one random draw per sampled candidate.
        """
        (key,) = keys.columns
        sample_cols: list[str] = []
        for upper_bound in range(max(self.size - size, 0) + 1, self.size + 1):
            index = random_int_between(
                fast_uniform(seed, f"pick {len(sample_cols)}", key), 1, upper_bound
            )
            already_sampled = index.isin(*map(F.col, sample_cols))
            sample_cols.append(f"_pick_{len(sample_cols)}")
            keys = keys.withColumn(
                sample_cols[-1], F.when(already_sampled, upper_bound).otherwise(index)
            )
        indices = F.array(*sample_cols).cast("array<bigint>")
        return self._resolve(keys.select(key, F.explode(indices).alias("_candidate")))

    def _resolve(self, sampled_df: DataFrame) -> DataFrame:
        """Replace the index in ``_candidate`` with the corresponding candidate id."""
        if self._few is None:
            join_type = "inner" if self.size else "left"
            resolved_df = join_lookup(
                sampled_df, self._numbered, "_candidate", join_type
            )
        else:
            index = (F.col("_candidate") - 1).cast("int")
            resolved_df = sampled_df.withColumn(
                self.column, F.get(integer_array(self._few), index)
            )
        return resolved_df.drop("_candidate")


def _collect_if_small(ids: DataFrame) -> list[int] | None:
    first_rows = ids.orderBy(*ids.columns).take(_MAX_COLLECTED_CANDIDATES + 1)
    return (
        [value for (value,) in first_rows]
        if len(first_rows) <= _MAX_COLLECTED_CANDIDATES
        else None
    )


def held_out(rows: DataFrame, key: str, fraction: float, seed: int) -> Column:
    """Return a predicate selecting a random holdout of exactly ``fraction`` of rows, rounded up.

    The holdout is the rows with the lowest random values. Successive histograms narrow down the
    cutoff until few enough rows remain to sort, so the full table is never sorted or shuffled.
    ``key`` must be unique.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the share to hold out must be between 0 and 1, not {fraction}"
        )
    draw = fast_uniform(seed, "hold out", key)
    remaining_df = rows.select(draw.alias("draw"), F.col(key).alias("key"))

    rank = None
    num_bins = 1.0
    remaining_count = math.inf
    while remaining_count > _MAX_ROWS_TO_SORT and num_bins < 2**50:
        num_bins *= _HISTOGRAM_BINS
        bin_index = F.floor(F.col("draw") * num_bins)
        histogram = sorted(remaining_df.groupBy(bin_index).count().collect())
        if rank is None:
            rank = math.ceil(
                Fraction(str(fraction)) * sum(count for _, count in histogram)
            )
        if rank == 0:
            return F.lit(False)
        cutoff_bin, remaining_count, rank = _find_bin_for_rank(rank, histogram)
        remaining_df = remaining_df.filter(bin_index == cutoff_bin)

    cutoff = remaining_df.orderBy("draw", "key").offset(rank - 1).first()
    return (draw < cutoff.draw) | ((draw == cutoff.draw) & (F.col(key) <= cutoff.key))


def _find_bin_for_rank(
    rank: int, histogram: list[tuple[int, int]]
) -> tuple[int, int, int]:
    """Return the bin containing ``rank``, the bin's size, and the rank within that bin."""
    for bin_index, count in histogram:
        if rank <= count:
            return bin_index, count, rank
        rank -= count
    raise ValueError("the table changed while it was being split")

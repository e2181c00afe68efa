"""Aggregate expressions. Sums use decimal arithmetic, so results are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide a scale-2 total by a count or another such total; null if the divisor is 0 or null.

    Operands are scaled to integers, so equal fractions give the same double and tie in rankings.
    """
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def exact_sum(value: Column | str) -> Column:
    """Sum scale-2 decimals with enough precision for at least 16 integer digits.

    A plain ``sum`` of grades allows 13 and overflows after about 10^11 rows. Inputs are widened
    to precision 8, the maximum at which Spark can still sum them as 64-bit integers.
    """
    return F.sum(F.coalesce(value, F.lit(None).cast("decimal(8,2)")))


def exact_mean(value: Column | str) -> Column:
    """Average the non-null values without ``avg``'s limit of four extra decimal places."""
    return safe_divide(exact_sum(value), F.count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return F.zeroifnull(exact_sum(value)).cast(TOTAL_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch, which is compact and exact at low cardinality."""
    return F.hll_sketch_agg(value, _SKETCH_BITS)


def id_bitmap_bucket(id_col: str) -> Column:
    """Return the bitmap bucket for an id. Each bucket covers 64 consecutive integers."""
    return F.shiftright(id_col, 6)


def count_distinct_in_bucket(id_col: str) -> Column:
    """Return the exact distinct count of non-null ids when grouped by ``id_bitmap_bucket``.

    Each id sets one bit in a 64-bit bitmap. For dense ids, this shuffles up to 64 times fewer rows
    than ``count_distinct``, and it never shuffles more.
    """
    return F.zeroifnull(
        F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")))
    )

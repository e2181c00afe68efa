"""Scalar expressions for lookups, clamping and conditional logic."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null."""
    return ~condition.eqNullSafe(True)


def case_when(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs and a default."""
    case_expr = F.when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def look_up(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a small static mapping, returning the default if no key matches exactly."""
    return case_when(
        [(value == key, result) for key, result in mapping.items()], default
    )


def allowed_or_default(
    value: Column, allowed: Sequence, default: object = None
) -> Column:
    """Replace nulls and values with no exact match in ``allowed`` with the default."""
    return F.when(value.isin(*allowed), value).otherwise(default)


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp a value to a range. Preserves nulls, unlike ``least`` and ``greatest`` alone."""
    return F.when(
        value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def to_hundredths(col_name: str) -> Column:
    """Convert a scale-2 decimal of up to 15 digits to integer hundredths for fast multiplication."""
    return F.rint(F.col(col_name).cast("double") * 100).cast("bigint")


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array from one string, avoiding the JVM call per element of ``lit``."""
    return F.regexp_extract_all(F.lit(str(list(values))), F.lit(r"-?\d+"), 0).cast(
        "array<bigint>"
    )

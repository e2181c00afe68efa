"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

Unlike ``rand``, they do not depend on row order or partitioning, so a task retried after an
executor failure produces the same values. Different salts give independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the first 52 bits of the MD5 of ``seed|salt|key``.

    Used for data repairs because an auditor can reproduce it in any SQL database.
    """
    digest = F.md5(F.concat_ws("|", F.lit(f"{seed}|{salt}"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / float(2**52)


def fast_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Return a uniform value in [0, 1) using the much cheaper xxHash64, for large tables."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}|{salt}"), key), 12) / float(
        2**52
    )


def random_int_between(sample: Column, low: Column | int, high: Column | int) -> Column:
    """Map a uniform sample to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(sample * (high - low + 1)) + low


def random_choice(sample: Column, choices: Sequence) -> Column:
    """Map a uniform sample to an element of a short list of constants."""
    return F.element_at(
        F.lit(list(choices)), random_int_between(sample, 1, len(choices)).cast("int")
    )

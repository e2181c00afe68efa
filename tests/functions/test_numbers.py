import hashlib
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import aggregates, draws, values
from starmart.session import create_local_df
from tests.helpers import evaluate_expression, rows


def test_uniform_draw_is_reproducible_outside_spark(spark):
    digest = hashlib.md5(b"42|salary|7").hexdigest()
    actual = evaluate_expression(
        spark, draws.uniform(42, "salary", "value"), [7], "bigint"
    )
    assert actual == [int(digest[:13], 16) / 2**52]


@pytest.mark.parametrize("uniform", [draws.uniform, draws.fast_uniform])
def test_draws_are_uniform_and_independent_across_seeds_and_purposes(spark, uniform):
    streams = [(1, "a"), (2, "a"), (1, "b")]
    coin_flips = [
        draws.random_choice(uniform(seed, purpose, "value"), "HT")
        for seed, purpose in streams
    ]
    outcomes = Counter(
        evaluate_expression(spark, F.concat(*coin_flips), list(range(8000)), "bigint")
    )
    assert len(outcomes) == 8
    assert all(880 < count < 1120 for count in outcomes.values())


def test_random_int_between_includes_both_bounds(spark):
    year = draws.random_int_between(F.col("value"), 2019, 2025)
    assert evaluate_expression(spark, year, [0.0, 1 - 2**-52], "double") == [2019, 2025]


def test_clamp_preserves_nulls(spark):
    clamped = values.clamp(F.col("value"), 0, 100)
    assert evaluate_expression(spark, clamped, [-1, 50, 101, None], "int") == [
        0,
        50,
        100,
        None,
    ]


def test_mean_is_unrounded_and_empty_sum_is_zero(spark):
    grades = [(Decimal(0),), (Decimal(0),), (Decimal("0.01"),), (None,)]
    df = create_local_df(spark, grades, "grade decimal(5,2)")
    agg_exprs = aggregates.exact_mean("grade"), aggregates.sum_or_zero("grade")
    assert rows(df.agg(*agg_exprs)) == [(1 / 300, Decimal("0.01"))]
    assert rows(df.limit(0).agg(*agg_exprs)) == [(None, 0)]


def test_exact_sum_widens_precision_to_avoid_overflow(spark):
    df = create_local_df(spark, [], "grade decimal(5,2), amount decimal(15,2)")
    totals = df.agg(*map(aggregates.exact_sum, df.columns))
    assert [dtype for _, dtype in totals.dtypes] == ["decimal(18,2)", "decimal(25,2)"]

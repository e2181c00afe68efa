import random

import pytest
from pyspark.sql import functions as F

from starmart.operators import skew, windows
from starmart.session import configured, create_local_df
from tests.helpers import rows


def generate_skewed_readings() -> list[tuple]:
    """Generate rows with two hot keys (one of them null) and many low-frequency keys."""
    rng = random.Random(5)
    groups = [None] * 30 + [0] * 40 + list(range(1, 30))
    return [(rng.choice(groups), n, rng.choice([None, -3, 1, n])) for n in range(900)]


@pytest.mark.parametrize("min_hot_rows", [1, 10_000])
def test_window_aggregates_cover_exactly_the_preceding_rows_in_group(
    spark, min_hot_rows
):
    df = create_local_df(
        spark, generate_skewed_readings(), "grp int, place int, value int"
    )
    with configured(spark, {skew.MIN_HOT_ROWS: min_hot_rows}):
        window = windows.SkewAwareWindow(df, ["grp"], ["place"])
    assert (window.is_hot is not None) == (min_hot_rows == 1)
    result_df = window.look_back(
        df,
        total=windows.total(F.col("value")),
        peak=windows.maximum(F.col("value")),
        before=windows.previous("value"),
    )

    expected, values_by_group = [], {}
    for group, position, value in generate_skewed_readings():
        preceding = values_by_group.setdefault(group, [])
        non_null = [x for x in preceding if x is not None]
        previous = (preceding[-1],) if preceding else None
        expected.append(
            (
                position,
                sum(non_null) if non_null else None,
                max(non_null, default=None),
                previous,
            )
        )
        preceding.append(value)
    assert rows(result_df, "place", "total", "peak", "before") == expected


def test_detects_hot_keys_with_few_false_positives(spark, small_groups_are_hot):
    df = create_local_df(
        spark, generate_skewed_readings(), "grp int, place int, value int"
    )
    hot_keys = {
        row.grp for row in df.filter(skew.hot_group_condition(df, ["grp"])).collect()
    }
    assert {None, 0} <= hot_keys
    assert len(hot_keys) < 5

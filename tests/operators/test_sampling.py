from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform
from starmart.operators import sampling
from starmart.operators.sampling import CandidatePool, held_out
from starmart.session import create_local_df
from tests.helpers import collect_as_dict, rows


def make_candidates(spark, count: int, expect_few: bool = False) -> CandidatePool:
    return CandidatePool(spark.range(0, count * 10, 10).toDF("choice"), expect_few)


@pytest.mark.parametrize("expect_few", [False, True])
@pytest.mark.parametrize("count", [0, 7, 6_000])
def test_assign_maps_uniform_value_to_candidate_index(spark, count, expect_few):
    draws_df = spark.range(64).withColumn("draw", F.col("id") / 64)
    assigned_df = make_candidates(spark, count, expect_few).assign(
        draws_df, F.col("draw")
    )
    expected = {n: n * count // 64 * 10 if count else None for n in range(64)}
    assert collect_as_dict(assigned_df, "id", "choice") == expected


@pytest.mark.parametrize("expect_few", [False, True])
@pytest.mark.parametrize("ids", [[], [-(2**63), -1, 2**63 - 1]])
def test_membership_check_handles_bigint_boundary_ids(spark, ids, expect_few):
    pool = CandidatePool(create_local_df(spark, zip(ids), "choice bigint"), expect_few)
    references_df = create_local_df(spark, zip([*ids, 1, None]), "used bigint")
    flags = collect_as_dict(
        pool.flag_members(references_df, "used", "known"), "used", "known"
    )
    assert flags == dict.fromkeys(ids, True) | {1: False, None: False}
    assert rows(pool.sample_per_key(spark.range(1), 3, seed=1), "choice") == list(
        zip(ids)
    )


def test_bootstrap_sample_has_exact_size_and_is_uniform(spark):
    draw_counts = collect_as_dict(
        make_candidates(spark, 4_000).bootstrap(5_000, seed=42), "choice", "draws"
    )
    assert sum(draw_counts.values()) == 5_000
    assert len(draw_counts) == pytest.approx(
        4_000 * (1 - (1 - 1 / 4_000) ** 5_000), abs=80
    )
    decile_counts = Counter()
    for choice, count in draw_counts.items():
        decile_counts[choice // 4_000] += count
    assert all(420 < decile_counts[decile] < 580 for decile in range(10))


def test_sample_per_key_is_uniform_over_combinations(spark):
    samples_by_key = defaultdict(list)
    for key, choice in rows(
        make_candidates(spark, 5).sample_per_key(spark.range(5_000), 3, seed=1)
    ):
        samples_by_key[key].append(choice)
    combination_counts = Counter(map(tuple, samples_by_key.values()))
    assert all(len(set(sample)) == len(sample) == 3 for sample in combination_counts)
    assert len(combination_counts) == 10
    assert all(420 < count < 580 for count in combination_counts.values())


@pytest.mark.parametrize("count", [0, 2])
def test_returns_all_candidates_when_sample_size_exceeds_pool(spark, count):
    sampled_df = make_candidates(spark, count).sample_per_key(spark.range(2), 8, seed=1)
    assert rows(sampled_df) == [(key, n * 10) for key in range(2) for n in range(count)]


@pytest.mark.parametrize(
    ("size", "share", "expected"),
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (10, 0.3, 3),
        (11, 0.3, 4),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_holdout_size_is_exact_and_rounded_up(spark, size, share, expected):
    df = spark.range(size)
    assert df.filter(held_out(df, "id", share, seed=42)).count() == expected


def test_holdout_threshold_search_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_ROWS_TO_SORT", 2)
    df = spark.range(50_000).repartition(5)
    expected_df = df.orderBy(fast_uniform(42, "hold out", "id")).limit(15_000)
    assert rows(df.filter(held_out(df, "id", 0.3, seed=42))) == rows(expected_df)


def test_rejects_out_of_range_holdout_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        held_out(spark.range(3), "id", 30, seed=42)

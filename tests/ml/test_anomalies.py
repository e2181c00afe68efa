import random
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from starmart.ml import anomalies, isolation_trees
from starmart.ml.isolation_forest import SAMPLE_SIZE, TREES, IsolationForest
from starmart.session import create_local_df
from starmart.warehouse.star import build_history_star
from tests.helpers import collect_as_dict, rows


def make_payments(amounts: list) -> list[dict]:
    transaction_types = ("Expense", "Expense", "Revenue")
    return [
        {
            "department_id": 1 + n % 2,
            "transaction_type": transaction_types[n % 3],
            "amount": amount,
        }
        for n, amount in enumerate(amounts)
    ]


def compute_isolation_depth(
    value: float, sample: list[float], rng: random.Random
) -> float:
    """Return a reference path length for one point, using random splits up to a depth of 8."""
    depth = 0
    while depth < 8 and min(sample) < max(sample):
        threshold = rng.uniform(min(sample), max(sample))
        sample = [
            other for other in sample if (other > threshold) == (value > threshold)
        ]
        depth += 1
    return depth + isolation_trees.expected_path_length(len(sample))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    values = sorted(rng.lognormvariate(0, 1) for _ in range(3_000))
    df = create_local_df(spark, enumerate(values), "id bigint, value double")
    forest = IsolationForest.fit(df, "id", ["value"], seed=42)
    scores = collect_as_dict(forest.transform(df), "id", "score")
    for index in (0, 300, 1_500, 2_700, 2_970, 2_999):
        samples = (rng.sample(values, SAMPLE_SIZE) for _ in range(800))
        depths = [
            compute_isolation_depth(values[index], sample, rng) for sample in samples
        ]
        assert scores[index] == pytest.approx(2 ** (-fmean(depths) / 10.2448), abs=0.03)


@pytest.mark.parametrize("size", [100, 300, 20_000, 200_000])
def test_trees_reach_max_depth_for_any_table_size(spark, size):
    trees = IsolationForest.fit(spark.range(size), "id", ["id"], seed=42).trees
    expected_leaves = 128 if size < SAMPLE_SIZE else SAMPLE_SIZE
    assert [len(tree.path_lengths) for tree in trees] == [expected_leaves] * TREES
    assert len({tree.cuts[0] for tree in trees}) == TREES


def test_lookup_table_scores_match_tree_traversal():
    rng = np.random.default_rng(1)
    points = np.column_stack([rng.normal(size=256), rng.integers(2, size=256)])
    trees = [
        isolation_trees.grow(points, np.array([False, True]), rng) for _ in range(20)
    ]
    boundary_points = [
        (threshold, 1) for threshold in trees[0].cuts if np.isfinite(threshold)
    ]
    cases = np.vstack([points, points * (9, 1), boundary_points])
    lookup_scores = isolation_trees.score_grid(trees, 2).look_up(cases)
    assert (lookup_scores == isolation_trees.walk(trees, cases)).all()


@pytest.mark.parametrize("contamination", [0.0, 0.05, 0.6])
def test_flags_match_scores_at_split_boundaries(spark, contamination):
    df = spark.range(3_000).selectExpr(
        "id", "exp(4 * sin(id)) AS x", "id % 3 = 0 AS kind"
    )
    forest = IsolationForest.fit(
        df, "id", ["x", "kind"], 42, contamination, watched=["x"]
    )
    thresholds = np.concatenate(
        [tree.cuts[np.isfinite(tree.cuts)] for tree in forest.trees]
    )
    values = np.concatenate(
        [thresholds, np.nextafter(thresholds, np.inf), [-1e9, 1e9]]
    ).tolist()
    cases_df = create_local_df(
        spark, product(values, (False, True)), "x double, kind boolean"
    )
    scored_pdf = forest.transform(cases_df).toPandas()
    assert (scored_pdf["flagged"] == (scored_pdf["score"] > forest.cut)).all()


def test_anomaly_reports_do_not_use_python_udfs(stage):
    rng = random.Random(3)
    records = make_payments([rng.lognormvariate(7, 1) for _ in range(1_000)])
    scored_df = anomalies.score_transactions(
        build_history_star(stage(finance_records=records)), seed=42
    )
    for report_df in (
        anomalies.get_flagged_records(scored_df),
        anomalies.summarize_anomalies(scored_df),
    ):
        assert (
            "EvalPython"
            not in report_df._jdf.queryExecution().executedPlan().toString()
        )


def test_injected_outliers_are_flagged_in_top_five_percent(stage):
    rng = random.Random(2)
    amounts = [
        10**7,
        10**8,
        -(10**7),
        *(rng.lognormvariate(7, 1) for _ in range(2_000)),
    ]
    invalid_records = [
        {"amount": 1},
        {"amount": 1, "department_id": 1, "transaction_type": "expense"},
    ]
    records = make_payments([*amounts, *[500] * 1_000, None]) + invalid_records
    scored_df = anomalies.score_transactions(
        build_history_star(stage(finance_records=records)), seed=42
    )

    ids, scores, labels = map(
        np.array, zip(*rows(anomalies.labelled_scores(scored_df)))
    )
    assert len(ids) == 3_003
    assert ((scores > 0) & (scores <= 1)).all()
    assert ((labels == -1) == (scores > np.percentile(scores, 95))).all()
    assert len(set(scores[-1_000:])) == 2

    flagged_amounts = collect_as_dict(
        anomalies.get_flagged_records(scored_df), "record_id", "amount"
    )
    assert {1, 2, 3} < flagged_amounts.keys() == set(ids[labels == -1])
    total, count, percent, avg_amount, max_amount = anomalies.summarize_anomalies(
        scored_df
    ).first()
    assert (total, count, max_amount) == (3_003, len(flagged_amounts), 10**8)
    assert 4.5 < percent < 5.1
    assert avg_amount == pytest.approx(fmean(flagged_amounts.values()))
    by_department_df = anomalies.summarize_anomalies(scored_df, "department_name")
    physics_count = sum(record_id % 2 for record_id in flagged_amounts)
    expected_counts = {"Physics": physics_count, "Finance": count - physics_count}
    assert (
        collect_as_dict(by_department_df, "department_name", "anomaly_count")
        == expected_counts
    )


@pytest.mark.parametrize("copies", [1, 600])
def test_single_distinct_point_is_not_flagged(stage, copies):
    star = build_history_star(stage(finance_records=make_payments([5]) * copies))
    labelled_df = anomalies.labelled_scores(anomalies.score_transactions(star, seed=42))
    assert rows(labelled_df, "score", "anomaly") == [(0.5, 1)] * copies


def test_model_is_unchanged_by_row_order_and_save_load(spark, tmp_path):
    df = spark.range(2_000).selectExpr("id", "sin(id) AS x", "id % 7 AS y")
    forest = IsolationForest.fit(df, "id", ["x", "y"], seed=42)
    IsolationForest.fit(df.repartition(3), "id", ["x", "y"], seed=42).save(
        spark, str(tmp_path)
    )
    loaded_forest = IsolationForest.load(spark, str(tmp_path))
    assert rows(loaded_forest.transform(df)) == rows(forest.transform(df))

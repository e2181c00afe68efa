from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from starmart.ml import passing
from starmart.ml.passing import PassModel
from starmart.sources.staging import Staging
from starmart.warehouse.star import build_history_star
from tests.helpers import rows


@pytest.fixture(scope="module")
def split(spark, larger_sample_dir):
    return passing.split_results(
        build_history_star(Staging(spark, larger_sample_dir)), seed=42
    )


@pytest.fixture(scope="module")
def model(split):
    return PassModel.fit(split, seed=42)


def predict_example_cases(spark, model) -> list[tuple]:
    return rows(passing.predict_outcomes(passing.example_cases(spark), model))


def test_evaluation_summary_matches_row_level_predictions(split, model):
    results = split.collect()
    test_rows = (row for row in results if row.split == "test")
    holdout = sorted((row.record_id, int(row.grade >= 50)) for row in test_rows)
    predictions = rows(passing.holdout_predictions(split, model))
    assert len(holdout) == (3 * len(results) + 9) // 10
    assert [prediction[:2] for prediction in predictions] == holdout
    matrix = Counter(prediction[1:] for prediction in predictions)
    assert {
        row[:2]: row[2] for row in rows(passing.confusion_matrix(split, model))
    } == matrix

    summary = passing.evaluate(split, model).first()
    assert (summary.train_rows, summary.test_rows) == (
        len(results) - len(holdout),
        len(holdout),
    )
    assert summary.accuracy == (matrix[0, 0] + matrix[1, 1]) / len(holdout) >= 0.99
    assert summary.grade_importance > summary.attendance_importance >= 0
    assert summary.grade_importance + summary.attendance_importance == pytest.approx(1)
    assert summary.pass_rate == pytest.approx(
        100 * fmean(row.passed for row in results)
    )
    assert summary.avg_grade == pytest.approx(fmean(row.grade for row in results))


def test_aggregating_duplicates_preserves_metrics(split, model):
    aggregated_df = passing.aggregate_duplicate_results(split)
    assert aggregated_df.count() < split.count()
    summary_df = passing.evaluate(aggregated_df, PassModel.fit(aggregated_df, seed=42))
    assert rows(summary_df) == rows(passing.evaluate(split, model))


def test_model_predicts_from_grade_and_is_unchanged_by_save_load(
    spark, model, tmp_path
):
    outcomes = [
        (*case, outcome) for *case, _, outcome in predict_example_cases(spark, model)
    ]
    assert outcomes == [(60, 75, "PASS"), (85, 65, "PASS"), (95, 45, "FAIL")]
    assert passing.rank_features(spark, model).first().feature == "grade"
    model.save(spark, str(tmp_path))
    assert predict_example_cases(
        spark, PassModel.load(spark, str(tmp_path))
    ) == predict_example_cases(spark, model)


def test_model_is_independent_of_holdout_labels_and_row_order(spark, split, model):
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("passed")).otherwise(
        F.col("passed")
    )
    refit_model = PassModel.fit(
        split.withColumn("passed", flipped_label).repartition(5), seed=42
    )
    assert refit_model.importances == model.importances
    assert predict_example_cases(spark, refit_model) == predict_example_cases(
        spark, model
    )


def test_attendance_only_model_beats_always_pass_baseline(split):
    attendance_model = PassModel.fit(split, seed=42, features=["attendance_percent"])
    summary = passing.evaluate(split, attendance_model).first()
    baseline_accuracy = split.filter("split = 'test'").agg(F.avg("passed")).first()[0]
    assert baseline_accuracy < summary.accuracy < 0.99
    assert (summary.grade_importance, summary.attendance_importance) == (None, 1)


def test_single_class_model_predicts_base_rate(spark, split, tmp_path):
    PassModel.fit(split.filter("passed = 0"), seed=42).save(spark, str(tmp_path))
    loaded_model = PassModel.load(spark, str(tmp_path))
    assert {example[2:] for example in predict_example_cases(spark, loaded_model)} == {
        (0, "FAIL")
    }

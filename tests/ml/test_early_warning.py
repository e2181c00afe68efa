import random
from datetime import UTC, date, datetime, timedelta
from statistics import fmean

import pandas as pd
import pytest

from starmart.ml import early_warning
from starmart.operators.skew import MIN_HOT_ROWS
from starmart.session import configured
from starmart.sources.staging import Staging
from starmart.warehouse.star import build_history_star
from tests.helpers import collect_as_dict, rows

YEAR_START_DATE = date(2025, 1, 1)
YEAR_START_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (num_positive + 1) / 2) / num_negative


@pytest.mark.parametrize("min_hot_rows", [1, 10_000])
def test_prior_avg_grade_uses_only_earlier_loads(spark, awkward_dir, min_hot_rows):
    required_columns = ["student_id", "grade", "created_ts"]
    results_df = Staging(spark, awkward_dir)["academic_records"].dropna(
        subset=required_columns
    )
    with configured(spark, {MIN_HOT_ROWS: min_hot_rows}):
        actual = collect_as_dict(
            early_warning.with_prior_grades(results_df), "record_id", "prior_avg_grade"
        )

    records, expected = results_df.collect(), {}
    for record in records:
        student_records = (
            row for row in records if row.student_id == record.student_id
        )
        prior_grades = [
            row.grade for row in student_records if row.created_ts < record.created_ts
        ]
        expected[record.record_id] = fmean(prior_grades) if prior_grades else None
    assert actual == pytest.approx(expected)


def test_risk_scores_meet_attendance_baseline_auc_and_are_calibrated(
    spark, larger_sample_dir
):
    star = build_history_star(Staging(spark, larger_sample_dir))
    risks_df = early_warning.failure_risks(star, YEAR_START_DATE)
    attendance_df = star["fact_academics"].selectExpr(
        "record_id", "double(attendance_percent)"
    )
    scored_pdf = risks_df.join(attendance_df, "record_id").toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(-scored_pdf.attendance_percent, scored_pdf.failed)
    assert compute_roc_auc(scored_pdf.risk, scored_pdf.failed) >= baseline_auc

    bands = early_warning.calibration(risks_df).collect()
    assert sum(band.record_count for band in bands) == len(scored_pdf)
    for band in bands:
        assert (band.band - 1) / 10 <= band.avg_risk <= band.band / 10
        assert band.failure_rate == pytest.approx(
            band.avg_risk, abs=2 / band.record_count**0.5
        )


def test_scored_records_do_not_leak_into_training(stage):
    rng = random.Random(1)
    train_records = [
        {"student_id": n, "attendance_percent": n, "grade": n + rng.randint(-20, 20)}
        | {"created_ts": YEAR_START_TIMESTAMP - timedelta(microseconds=1)}
        for n in range(100)
    ]

    def predict_risks(grade: int) -> list[tuple]:
        test_record = {
            "student_id": -1,
            "attendance_percent": 30,
            "created_ts": YEAR_START_TIMESTAMP,
            "grade": grade,
        }
        star = build_history_star(
            stage(academic_records=train_records + [test_record] * 100)
        )
        return rows(early_warning.failure_risks(star, YEAR_START_DATE), "risk")

    all_failed_risks = predict_risks(grade=0)
    assert all_failed_risks == predict_risks(grade=100) == all_failed_risks[:1] * 100
    assert all_failed_risks[0][0] > 0.5

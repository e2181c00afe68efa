"""Test the ML queries on valid edge-case input distributions."""

import random
from datetime import timedelta

import pytest

from starmart.ml import queries
from starmart.streaming.queries import stream_anomaly_alerts
from tests.helpers import collect_as_dict, rows
from tests.ml.test_early_warning import YEAR_START_TIMESTAMP, compute_roc_auc

GRADES_AND_ATTENDANCE = {
    "few fail": lambda n, rng: (
        rng.uniform(50, 100) if n % 25 else rng.uniform(0, 49.9),
        100,
    ),
    "six grades": lambda n, _: (45 + n % 6 * 10, 100),
    "attendance mirrors the grade": lambda n, rng: (n / 50, n / 50 + rng.gauss(0, 1)),
}

AMOUNT_DISTRIBUTIONS = {
    "capped": lambda rng: [min(rng.uniform(100, 1_500), 1_000) for _ in range(5_000)],
    "three prices": lambda rng: rng.choices([100, 250, 500], k=60_000),
}


@pytest.mark.parametrize(("lowest", "highest"), [(99.5, 100), (100, 140)])
def test_early_warning_is_robust_to_attendance_scale(spark, stage, lowest, highest):
    rng, records = random.Random(1), []
    for student_id in range(3_000):
        fraction = rng.random()
        records.append(
            {
                "student_id": student_id,
                "attendance_percent": round(lowest + fraction * (highest - lowest), 2),
                "grade": 100 * fraction + rng.gauss(0, 10),
                "created_ts": YEAR_START_TIMESTAMP - timedelta(days=student_id % 2),
            }
        )
    risks_pdf = queries.early_warning_model(
        spark, stage(academic_records=records).folder
    ).toPandas()
    attendance = risks_pdf.student_id.map(
        lambda student_id: records[student_id]["attendance_percent"]
    )
    baseline_auc = compute_roc_auc(-attendance, risks_pdf.failed)
    assert (
        compute_roc_auc(risks_pdf.risk, risks_pdf.failed) >= baseline_auc - 0.02 > 0.9
    )


@pytest.mark.parametrize("case", GRADES_AND_ATTENDANCE)
def test_pass_model_predicts_from_grade(spark, stage, case):
    rng = random.Random(2)
    pairs = (GRADES_AND_ATTENDANCE[case](n, rng) for n in range(5_000))
    records = [
        {
            "student_id": 1,
            "grade": grade,
            "attendance_percent": attendance,
            "fee_paid": 1,
        }
        for grade, attendance in pairs
    ]
    staging_dir = stage(academic_records=records).folder
    summary = queries.pass_prediction(spark, staging_dir).first()
    assert (
        summary.accuracy >= 0.99
        and summary.grade_importance > summary.attendance_importance
    )
    misclassified_df = queries.pass_holdout_predictions(spark, staging_dir).where(
        "predicted <> passed"
    )
    assert misclassified_df.count() <= 0.01 * summary.test_rows
    probabilities = collect_as_dict(
        queries.pass_what_if(spark, staging_dir), "grade", "pass_probability"
    )
    assert probabilities == pytest.approx({45: 0, 65: 1, 75: 1}, abs=0.1)


@pytest.mark.parametrize("case", AMOUNT_DISTRIBUTIONS)
def test_flags_outlier_not_sampled_by_any_tree(spark, stage, case):
    amounts = [10**7, *AMOUNT_DISTRIBUTIONS[case](random.Random(3))]
    payments = [
        {"date_key": 20190701, "department_id": 1, "amount": amount}
        | {"transaction_type": ("Expense", "Revenue")[n % 2]}
        for n, amount in enumerate(amounts)
    ]
    new_payments = [
        payments[0] | {"record_id": -amount, "date_key": 20250314, "amount": amount}
        for amount in (10**7, max(amounts[1:]))
    ]
    staging_dir = stage(finance_records=payments + new_payments).folder
    assert (1,) in rows(
        queries.finance_anomaly_detection(spark, staging_dir), "record_id"
    )
    assert (
        collect_as_dict(
            queries.finance_anomaly_scores(spark, staging_dir), "record_id", "anomaly"
        )[1]
        == -1
    )
    summary = queries.finance_anomaly_summary(spark, staging_dir).first()
    assert summary.max_anomaly_amount == 10**7 and summary.anomaly_percent <= 5.5
    assert [
        flagged for *_, flagged in rows(stream_anomaly_alerts(spark, staging_dir))
    ] == [True, False]

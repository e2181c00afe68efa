"""Test catalog queries against hand-calculated results on a small college dataset."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.catalog import QUERIES
from tests.helpers import rows
from tests.inputs import (
    make_enrolment,
    make_records,
    make_review,
    make_minimal_inputs,
    write_inputs,
)

SPRING = 20250314
SUMMER = 20250616
LONG_AGO = 20190701
UNKNOWN_DAY = 5


@pytest.fixture(scope="module")
def college_dir(tmp_path_factory) -> str:
    """Write the test dataset. Employee 1 is a long-serving Physics professor; 2 is in Finance."""
    inputs = make_minimal_inputs()
    inputs["raw_calendar"].append({"date_key": SUMMER, "calendar_date": "2025-06-16"})
    inputs["raw_students"] += make_records(
        "student_id birth_date admission_year program last_name",
        (3, "2004-01-01", 2023, "BA", None),
        (1, "2005-05-06", 2023, "BS Electrical", " o'neil "),
        (2, "unknown", 2024, "PhD", None),
        (4, "2004-01-01", 1999, None, None),
        (None, "2004-01-01", 2023, "BA", None),
    )
    inputs["raw_employees"] += make_records(
        "employee_id job_title salary department_id",
        (3, "Lecturer", "50000", 1),
        (2, "IT Support", "50000", 2),
        (2, "IT Support", "55000", 8),
        (4, "Lecturer", "50000", 9),
    )
    inputs["enrolments"].append(make_enrolment(1))
    inputs["staff_reviews"] = [
        make_review(
            1, employee_id=1, base_rating=4.75, overtime_hours=1.25, leave_days_taken=2
        ),
        make_review(
            1, employee_id=1, base_rating=4.75, overtime_hours=1.25, leave_days_taken=2
        ),
        make_review(2, employee_id=1, base_rating=2.45, overtime_hours=-0.25),
        make_review(3, employee_id=2, base_rating=2, date_key=SUMMER),
        make_review(
            4, employee_id=2, base_rating=5, date_key=LONG_AGO, leave_days_taken=7
        ),
    ]
    inputs["academic_records"] = make_records(
        "date_key student_id course_id employee_id grade attendance_percent fee_paid",
        (SPRING, 1, 1, 1, 80, 90, 100),
        (SPRING, 1, 1, 1, 80, 90, 100),
        (SPRING, 3, 1, 3, 40, 70, 100),
        (SUMMER, 2, 2, 3, 40, 70, 100),
        (LONG_AGO, 2, 2, 3, None, None, 50),
        (UNKNOWN_DAY, 9, None, None, 50, None, None),
    )
    inputs["finance_records"] = make_records(
        "date_key department_id transaction_type amount",
        (LONG_AGO, 1, "Revenue", 300),
        (SPRING, 1, "Expense", 1200),
        (SPRING, 1, "Revenue", 100),
        (SUMMER, 1, "Expense", -100),
        (SPRING, 2, "Expense", 125),
        (SPRING, 2, "expense", 7),
        (UNKNOWN_DAY, 2, "Expense", 1),
        (SPRING, 2, None, None),
    )
    return write_inputs(tmp_path_factory.mktemp("college"), **inputs)


EXPECTED_RESULTS = {
    # The professor's ratings increase by 0.5: 5.25 is capped at 5, and 2.95 rounds to 3.
    "department_performance": [("Finance", 500, 2.0, 1), ("Physics", 1000, 4.0, 2)],
    "transaction_totals": [
        (None, None),
        ("Expense", 1226),
        ("Revenue", 400),
        ("expense", 7),
    ],
    "cohort_retention": [(2023, 2, 2, 2, 1.0), (2024, 1, 1, 1, 1.0)],
    "program_semester_performance": [
        ("BA", "Spring 2025", 2, 200 / 3, 250 / 3, 200 / 3),
        ("MA", "Summer 2025", 1, 40, 70, 0),
    ],
    "course_level_outcomes": [
        (None, "Intermediate", 3, 200 / 3, 200 / 3, 300),
        (None, "Introductory", 2, 40, 0, 150),
    ],
    "instructor_grading_gap": [
        (1, 2, 1, 80, 200 / 3),
        (3, 2, 2, 40, (200 / 3 + 40) / 2),
    ],
    "department_budget_use": [
        (1, 2025, 1100, 1000, 1.1, True),
        (2, 2025, 125, 500, 0.25, False),
    ],
    "department_running_balance": [
        (1, 2019, 7, 300, 300),
        (1, 2025, 3, -1100, -800),
        (1, 2025, 6, 100, -700),
        (2, 2025, 3, -125, -125),
    ],
    "quarterly_overtime_leave": [
        (1, 2025, 1, 2, 1, 1, 2),
        (2, 2019, 3, 1, 1, 0, 7),
        (2, 2025, 2, 1, 1, 0, 0),
    ],
    # The bonus is 5% of salary per point of the unrounded rating.
    "quarterly_bonus_cost": [
        (1, 2025, 1, 2, 25_000 + 14_750, 4.0),
        (2, 2025, 2, 1, 5_000, 2.0),
    ],
    "attendance_grade_correlation": [("BA", 3, 1.0, 2.0), ("MA", 1, None, None)],
    "feed_outcome_totals": [
        ("enrolments", "accepted", 2, 1),
        ("enrolments", "student", 1, 1),
        ("postings", "accepted", 1, 1),
        ("postings", "period", 1, 1),
        ("staff_reviews", "accepted", 4, 3),
        ("staff_reviews", "period", 1, 1),
    ],
    "duplicate_result_audit": [(1, 2, 2, 1, 1)],
    "repair_audit_log": [
        ("department_docs", "manager_id", 2, None),
        ("raw_employees", "department_id", 4, "9"),
        ("raw_students", "admission_year", 4, "1999"),
    ],
    "undefined_department_ids": [(9, 1)],
    "dimension_cleansing_summary": [
        ("dim_account", 2, 0, 0, 0, 2),
        ("dim_course", 3, 0, 0, 0, 3),
        ("dim_date", 3, 0, 0, 0, 3),
        ("dim_department", 2, 0, 0, 0, 2),
        ("dim_employee", 6, 0, 0, 2, 4),
        ("dim_student", 7, 1, 1, 1, 4),
        ("dim_vendor", 1, 0, 0, 0, 1),
    ],
    "standardized_features": [
        (1, 1, 1, 0),
        (2, 1, 1, 0),
        (3, -1, -1, 0),
        (4, -1, -1, 0),
    ],
    "student_dimension_upsert": [
        (1, 4, "O'Neil", date(2005, 5, 6), "BS Electrical Engineering", None),
        (2, 2, None, date(1990, 1, 1), "MA", None),
        (3, 3, None, date(2004, 1, 1), "BA", None),
        (4, 6, None, date(2004, 1, 1), None, None),
    ],
    "employee_change_history": [
        (1, 1, "Professor", "100000", 1, 1, None),
        (2, 1, "IT Support", "50000", 2, 2, 5),
        (2, 2, "IT Support", "55000", 8, 5, None),
        (3, 1, "Lecturer", "50000", 1, 3, None),
        (4, 1, "Lecturer", "50000", 9, 6, None),
    ],
    "course_summary_merge": [
        (None, 1, 1, 1, 50),
        (1, 3, 3, 2, 200 / 3),
        (2, 2, 1, 0, 40),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_result(spark, college_dir, name):
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows(QUERIES[name](spark, college_dir))
    ]
    assert actual == [pytest.approx(row) for row in EXPECTED_RESULTS[name]]

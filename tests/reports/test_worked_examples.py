"""Report tests on small inputs with hand-calculated expected results."""

from starmart.reports import academics, dashboard, finance, pay, staff, support
from starmart.warehouse.star import build_history_star
from tests.helpers import rows
from tests.inputs import make_records, make_review

MARCH_CALENDAR_ROWS = [
    {"date_key": day, "calendar_date": f"2025-03-{day:02d}"} for day in range(1, 32)
]


def test_retake_counts_toward_average_grade_but_adds_no_credits(stage):
    attempts = [
        (1, 60, 10),
        (1, 80, 10),
        (2, 30, None),
        (99, 100, 5),
        (None, 100, None),
    ]
    records = make_records("course_id grade fee_paid", *attempts, student_id=7)
    transcripts_df = academics.transcripts(
        build_history_star(stage(academic_records=records))
    )
    assert rows(transcripts_df) == [(7, 5, 3, 3, (60 * 3 + 80 * 3 + 30 * 2) / 8, 25)]


def test_tied_students_share_a_rank_and_leave_a_gap(stage):
    records = make_records(
        "student_id grade", (1, 40), (1, 90), (2, 90), (3, 70), course_id=1
    )
    ranks_df = academics.class_ranks(
        build_history_star(stage(academic_records=records))
    )
    assert rows(ranks_df.drop("course_id")) == [
        (1, 90, 1, 3),
        (2, 90, 1, 3),
        (3, 70, 3, 3),
    ]


def test_histogram_keeps_empty_bins_and_includes_max_grade_in_last_bin(stage):
    records = [{"grade": grade} for grade in (-0.01, 0, 24.99, 75, 100, 100.01)]
    histogram_df = academics.grade_histogram(
        build_history_star(stage(academic_records=records)), width=25
    )
    assert rows(histogram_df) == [(1, 0, 2), (2, 25, 0), (3, 50, 0), (4, 75, 2)]


def test_same_day_attempts_do_not_count_as_retakes(stage):
    attempts = [(1, 1, 30), (1, 1, 40), (1, 9, 55), (2, 1, 20), (2, 1, 80)]
    records = make_records("student_id date_key grade", *attempts, course_id=1)
    star = build_history_star(
        stage(raw_calendar=MARCH_CALENDAR_ROWS, academic_records=records)
    )
    assert rows(academics.retake_outcomes(star)) == [(1, 2, 1, 1, 15)]


def test_repeat_payment_is_compared_with_previous_matching_payment(stage):
    common_fields = {"transaction_type": "Expense", "vendor_id": 1, "amount": 9}
    payment_rows = [(15, "A"), (1, "A"), (30, "A"), (30, "A"), (2, "B")]
    payments = make_records("date_key reference_number", *payment_rows, **common_fields)
    star = build_history_star(
        stage(raw_calendar=MARCH_CALENDAR_ROWS, finance_records=payments)
    )
    assert rows(finance.repeat_payments(star)) == [(1, 2, 1, 9, 14), (4, 3, 1, 9, 0)]


def test_null_category_is_distinguished_from_subtotal(stage):
    entries = [("Revenue", 5), ("Expense", 2), ("revenue", 100)]
    payments = make_records(
        "transaction_type amount", *entries, account_id=1, date_key=20250314
    )
    star = build_history_star(
        stage(raw_accounts=[{"account_id": 1}], finance_records=payments)
    )
    assert rows(finance.category_subtotals(star)) == [
        (0, None, None, None, 3, 5, 2),
        (1, 2025, None, None, 3, 5, 2),
        (2, 2025, 1, None, 3, 5, 2),
        (3, 2025, 1, None, 3, 5, 2),
    ]


def test_top_vendor_share_is_relative_to_all_known_vendors(stage):
    expense_rows = [(1, 20), (2, 40), (3, 40), (99, 500)]
    payments = make_records(
        "vendor_id amount", *expense_rows, transaction_type="Expense", department_id=1
    )
    vendors = [{"vendor_id": vendor_id} for vendor_id in (1, 2, 3)]
    star = build_history_star(stage(raw_vendors=vendors, finance_records=payments))
    assert rows(finance.top_vendors(star, top=1)) == [(1, 1, 2, None, 40, 0.4)]


def test_department_scorecard_avoids_join_fan_out(stage):
    staging = stage(
        academic_records=make_records(
            "student_id grade", (1, 60), (1, 80), (2, None), employee_id=1
        ),
        staff_reviews=[
            make_review(review_id, employee_id=1, overtime_hours=3)
            for review_id in (1, 2, 2)
        ],
        finance_records=[
            {"department_id": 1, "transaction_type": "Revenue", "amount": 5}
        ]
        * 2,
    )
    assert rows(
        staff.department_scorecard(
            build_history_star(staging), staging["staff_reviews"]
        )
    ) == [
        (1, "Physics", 1, 2, 70, 6, 10, 0),
        (2, "Finance", 1, 0, None, 0, 0, 0),
    ]


def test_failing_students_are_ranked_and_compared_with_all_failed_results(stage):
    students = [
        {"student_id": student_id, "birth_date": "2000-01-01"}
        for student_id in range(1, 5)
    ]
    attempts = [
        (1, 10, 60),
        (1, 70, 70),
        (2, 40, 70),
        (3, 49.99, 90),
        (4, 20, 60),
        (4, 80, 100),
    ]
    records = make_records(
        "student_id grade attendance_percent", *attempts, date_key=20250314
    )
    star = build_history_star(stage(raw_students=students, academic_records=records))
    assert rows(support.support_list(star).drop("semester", "program")) == [
        (1, 40, 65, 70, "attendance", 1),
        (2, 40, 70, 70, "academic", 1),
        (3, 49.99, 90, 70, "academic", 3),
    ]


def test_ignore_case_merges_job_titles_before_selecting_top_n(stage):
    titles = ["Dean", "Dean", "Dean", "CLERK", "clerk", "clerk", "Clerk ", None]
    star = build_history_star(
        stage(raw_employees=make_records("employee_id job_title", *enumerate(titles)))
    )
    assert rows(dashboard.top_job_titles(star, top=1)) == [("Dean", 3)]
    assert rows(dashboard.top_job_titles(star, top=1, ignore_case=True)) == [
        ("clerk", 3)
    ]


def test_bonus_discrepancies_beyond_rating_rounding_tolerance_are_flagged(stage):
    bonuses = [6_000, 6_100, 6_101, 0, -6_000, 600_000, None]
    records = make_records(
        "bonus_amount", *zip(bonuses), salary_amount=40_000, performance_rating=3
    )
    discrepancies_df = pay.bonus_discrepancies(
        stage(staff_records=records)["staff_records"]
    )
    assert rows(discrepancies_df, "record_id", "expected_bonus", "finding") == [
        (3, 6_000, "other"),
        (4, 6_000, "unpaid"),
        (5, 6_000, "reversed"),
        (6, 6_000, "hundredfold"),
    ]


def test_latest_salary_per_year_is_compared_with_previous_recorded_year(stage):
    salary_rows = [
        (20190701, 90),
        (20190701, 100),
        (20250314, 125),
        (20250314, 0),
        (5, 999),
    ]
    staging = stage(
        staff_records=make_records(
            "date_key salary_amount", *salary_rows, employee_id=7
        )
    )
    progression_df = pay.salary_progression(
        build_history_star(staging), staging["staff_records"]
    )
    assert rows(progression_df) == [
        (7, 2019, 100, None, None),
        (7, 2025, 125, 2019, 25),
    ]

import json
from decimal import Decimal

from starmart.schemas import FEEDS
from starmart.settings import DEFAULTS
from starmart.warehouse import facts
from starmart.warehouse.star import repaired_star, validate_feed
from tests.helpers import rows
from tests.inputs import make_enrolment, make_posting, make_review


def validate_staged_feed(staging, feed: str):
    return validate_feed(feed, staging[feed], repaired_star(staging), DEFAULTS.as_of)


def values(staging, feed: str, *columns: str) -> list[tuple]:
    """Validate the feed and return the given columns, ordered by event ID."""
    return [
        row[1:]
        for row in rows(validate_staged_feed(staging, feed), FEEDS[feed].key, *columns)
    ]


def test_grade_attendance_and_fee_rules(stage):
    staging = stage(
        enrolments=[
            make_enrolment(1),
            make_enrolment(
                2, course_id=2, student_id=2, base_grade=95, discounted=True
            ),
            make_enrolment(3, course_id=3, base_grade=2),
            make_enrolment(4, base_grade=70.04, attendance_delta=0.01),
            make_enrolment(5, base_grade=None),
        ]
    )
    assert values(staging, "enrolments", "grade", "attendance_percent", "fee_paid") == [
        (70, 75, 750),
        (100, 100, 400),
        (0, 60, 1000),
        (70, Decimal("70.1"), 750),
        (None, None, 750),
    ]


def test_bonus_is_computed_from_unrounded_rating(stage):
    staging = stage(
        staff_reviews=[
            make_review(1, base_rating=3.25, overtime_hours=-0.25),
            make_review(2, employee_id=1),
            make_review(3, employee_id=1, base_rating=4.9),
            make_review(4, base_rating=None),
        ]
    )
    columns = ("performance_rating", "bonus_amount", "overtime_hours")
    assert values(staging, "staff_reviews", *columns) == [
        (Decimal("3.3"), 8_125, Decimal("-0.3")),
        (Decimal("3.5"), 17_500, None),
        (5, 25_000, None),
        (None, None, None),
    ]


def test_posting_transaction_type_surcharge_and_description_rules(stage):
    surcharged = make_posting(
        2, account_id=2, department_id=2, base_amount=-0.03, reference_no=None
    )
    staging = stage(postings=[make_posting(1), surcharged])
    columns = ("transaction_type", "amount", "description", "reference_number")
    assert values(staging, "postings", *columns) == [
        ("Expense", 100, "Expense for Rent - Acme Llc", "REF12345"),
        ("Revenue", Decimal("-0.05"), "Revenue for Grants - Acme Llc", None),
    ]


def test_rejection_reason_is_first_failed_check(stage):
    staging = stage(
        enrolments=[
            make_enrolment(1, date_key=None, student_id=99),
            make_enrolment(2, student_id=99, course_id=99),
            make_enrolment(3, course_id=None, employee_id=2),
            make_enrolment(4, employee_id=99),
            make_enrolment(5, employee_id=2),
        ]
    )
    reasons = [reason for (reason,) in values(staging, "enrolments", "reason")]
    assert reasons == ["date", "student", "course", "employee", "not_teaching"]


def test_rule_is_skipped_when_no_dimension_row_satisfies_it(stage):
    staging = stage(
        raw_employees=[
            {"employee_id": 1},
            {"employee_id": 2, "job_title": "professor"},
        ],
        raw_calendar=[{"date_key": 20250314, "calendar_date": "unknown"}],
        enrolments=[make_enrolment(1)],
        staff_reviews=[make_review(1)],
        postings=[make_posting(1)],
    )
    for feed in FEEDS:
        assert values(staging, feed, "reason") == [(None,)]


def test_rejected_event_preserves_original_payload(stage):
    rejected_review = make_review(7, date_key=20190701, overtime_hours=1.25)
    events = validate_staged_feed(
        stage(staff_reviews=[make_review(1), rejected_review]), "staff_reviews"
    )
    [(*metadata, payload)] = rows(facts.rejected_events(events, FEEDS["staff_reviews"]))
    assert metadata == ["staff_reviews", 7, "period"]
    default_fields = {
        "leave_days_taken": None,
        "recorded_at": "2025-03-14T12:00:00.000000Z",
    }
    assert json.loads(payload) == rejected_review | default_fields

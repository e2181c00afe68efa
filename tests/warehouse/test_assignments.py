import math
from collections import Counter

import pytest

from starmart.warehouse import queries
from tests.helpers import collect_as_dict, rows


def test_bootstrap_samples_only_valid_students(spark, awkward_dir):
    draw_counts = collect_as_dict(
        queries.bootstrap_student_sample(spark, awkward_dir), "student_id", "draws"
    )
    valid_students = collect_as_dict(
        queries.dim_student_build(spark, awkward_dir), "student_id", "age"
    )
    assert draw_counts.keys() == valid_students.keys()
    assert sum(draw_counts.values()) == 5_000
    mean = 5_000 / len(valid_students)
    assert all(
        abs(draws - mean) < 5 * math.sqrt(mean) for draws in draw_counts.values()
    )


def test_every_course_is_assigned_to_teaching_staff(spark, larger_sample_dir):
    result = queries.random_instructor_assignment(spark, larger_sample_dir)
    assignments = collect_as_dict(result, "course_id", "employee_id")
    roster = queries.teaching_staff_roster(spark, larger_sample_dir)
    staff = collect_as_dict(roster, "employee_id", "job_title")
    assigned_ids = set(assignments.values())
    assert (
        len(assignments) == queries.dim_course_build(spark, larger_sample_dir).count()
    )
    assert assigned_ids <= staff.keys()
    expected = len(staff) * (1 - (1 - 1 / len(staff)) ** len(assignments))
    assert len(assigned_ids) == pytest.approx(expected, abs=math.sqrt(len(assignments)))


def test_assignment_falls_back_to_all_employees_when_no_teaching_staff(spark, stage):
    data_dir = stage(raw_employees=[{"employee_id": 5, "job_title": "Cook"}]).folder
    assert rows(queries.random_instructor_assignment(spark, data_dir)) == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]


@pytest.mark.parametrize(
    ("months", "reviews", "chosen_from"), [((3, 4), 8, {3}), ((4, 5), 4, {4, 5})]
)
def test_review_dates_are_distinct_and_prefer_review_months(
    spark, stage, months, reviews, chosen_from
):
    calendar = [
        {"date_key": month * 100 + day, "calendar_date": f"2025-0{month}-{day}"}
        for month in months
        for day in range(10, 25)
    ]
    employees = [{"employee_id": i % 20} for i in range(30)]
    data_dir = stage(raw_calendar=calendar * 2, raw_employees=employees).folder
    schedule = rows(queries.review_date_sample(spark, data_dir))
    assert len(set(schedule)) == len(schedule)
    assert Counter(employee_id for employee_id, _ in schedule) == dict.fromkeys(
        range(20), reviews
    )
    assert {date_key // 100 for _, date_key in schedule} == chosen_from

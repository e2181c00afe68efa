"""Compare approximate and exact aggregates on enough data to force sketch compression."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from starmart.quality.queries import approx_staging_profile
from starmart.reports import queries
from tests.helpers import rows
from tests.inputs import write_inputs

RNG = random.Random(4)
DATES_BY_KEY = {1: "2024-01-10", 2: "2024-10-10", 3: "2025-06-10", 4: "unknown"}
PERIODS = {1: "Spring 2024", 2: "Fall 2024", 3: "Summer 2025"}


def generate_skewed_id() -> int | None:
    return RNG.choice([None, 1, 1, 1, 2, RNG.randrange(300)])


ACADEMIC_RESULTS = [
    {
        "date_key": RNG.randint(1, 5),
        "employee_id": generate_skewed_id(),
        "course_id": generate_skewed_id(),
        "student_id": RNG.choice([None, 7, *RNG.sample(range(30_000), 4)]),
        "grade": RNG.choice([None, 50, RNG.randrange(400) / 4]),
    }
    for _ in range(60_000)
] + [{"employee_id": -1}]
PAYMENTS = [
    {
        "department_id": generate_skewed_id(),
        "transaction_type": RNG.choice(["Revenue", "Expense", "expense"]),
        "amount": RNG.choice([None, 20, -5, round(RNG.lognormvariate(8, 3))]),
    }
    for _ in range(60_000)
]
STUDENTS = [
    {"last_name": f"n{n % 20_000}", "city": ("", " ", None)[n % 3]}
    for n in range(30_000)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("estimates"),
        raw_calendar=[
            {"date_key": key, "calendar_date": day} for key, day in DATES_BY_KEY.items()
        ],
        raw_students=STUDENTS,
        academic_records=ACADEMIC_RESULTS,
        finance_records=PAYMENTS,
    )


def assert_distinct_counts(estimates: list[tuple], groups: dict) -> None:
    assert {key for key, *_ in estimates} == groups.keys()
    for key, count, distinct_count in estimates:
        assert count == len(groups[key])
        assert distinct_count == pytest.approx(len(set(groups[key]) - {None}), rel=0.03)


def assert_quantiles(
    estimates: list[tuple], groups: dict, probabilities: tuple, error: float
) -> None:
    assert len(estimates) == len(groups)
    for *key, count, low, middle, high in estimates:
        values = sorted(groups[tuple(key)])
        assert count == len(values)
        for probability, estimate in zip(probabilities, (low, middle, high)):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + error) * count + 1
            assert upper_rank >= (probability - error) * count - 1


def test_students_per_instructor(spark, folder):
    students_by_instructor = defaultdict(list)
    for record in ACADEMIC_RESULTS:
        students_by_instructor[record["employee_id"]].append(record.get("student_id"))
    del students_by_instructor[None]
    assert_distinct_counts(
        rows(queries.approx_students_per_instructor(spark, folder)),
        students_by_instructor,
    )


def test_active_students_are_deduplicated_in_period_rollups(spark, folder):
    students_by_period = defaultdict(list)
    for record in ACADEMIC_RESULTS:
        semester = PERIODS.get(record.get("date_key"))
        if semester and record["student_id"] is not None:
            for period in (semester, semester[-4:], "all"):
                students_by_period[period].append(record["student_id"])
    assert_distinct_counts(
        rows(queries.approx_active_students(spark, folder)), students_by_period
    )


def test_grade_quartiles(spark, folder):
    grades = defaultdict(list)
    for record in ACADEMIC_RESULTS:
        if None not in (record.get("course_id"), record.get("grade")):
            grades[(record["course_id"],)].append(record["grade"])
    estimates = rows(queries.approx_course_grade_quartiles(spark, folder))
    assert_quantiles(estimates, grades, (0.25, 0.5, 0.75), error=0.005)


def test_amount_thresholds(spark, folder):
    amounts = defaultdict(list)
    for department_id, transaction_type, amount in map(dict.values, PAYMENTS):
        if None not in (department_id, amount) and transaction_type != "expense":
            amounts[department_id, transaction_type].append(amount)
    estimates = rows(queries.approx_amount_thresholds(spark, folder))
    assert_quantiles(estimates, amounts, (0.5, 0.95, 0.99), error=0.001)


def test_staging_profile_distinguishes_null_empty_and_blank_strings(spark, folder):
    profile = {row[:2]: row[2:] for row in rows(approx_staging_profile(spark, folder))}
    assert profile["raw_students", "city"] == (10_000, 10_000, 1, 2)
    assert profile["raw_students", "last_name"] == (
        0,
        0,
        6,
        pytest.approx(20_000, rel=0.03),
    )
    assert profile["raw_students", "gender"] == (30_000, 0, None, 0)
    assert profile["raw_employees", "salary"] == (0, 0, None, 0)

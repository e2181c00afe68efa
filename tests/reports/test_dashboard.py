"""Tests for row ordering, tie-breaking and options, which the SQL cross-check does not cover."""

from starmart.reports import dashboard
from starmart.warehouse.star import build_history_star
from tests.helpers import get_physical_plan

MONTHLY_CALENDAR_ROWS = [
    {"date_key": n, "calendar_date": f"2024-{n:02d}-01"} for n in range(1, 13)
]


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_grade_distribution_is_sorted_and_uses_pushdown_and_column_pruning(stage):
    star = build_history_star(
        stage(academic_records=[{"grade": grade} for grade in (90, None, -1, 9)])
    )
    report_df = dashboard.grade_distribution(star)
    assert "PushedFilters: [IsNotNull(grade)]" in get_physical_plan(report_df)
    assert "ReadSchema: struct<grade:decimal(5,2)>" in get_physical_plan(report_df)
    assert column(report_df, "grade") == [-1, 9, 90]


def test_semesters_sort_by_name_or_optionally_chronologically(stage):
    records = [{"date_key": month, "grade": 50} for month in (1, 5, 9)]
    star = build_history_star(
        stage(raw_calendar=MONTHLY_CALENDAR_ROWS, academic_records=records)
    )
    spring = "Spring 2024"
    summer = "Summer 2024"
    fall = "Fall 2024"
    assert column(dashboard.semester_grades(star), "semester") == [fall, spring, summer]
    chronological_df = dashboard.semester_grades(star, chronological=True)
    assert column(chronological_df, "semester") == [spring, summer, fall]


def test_monthly_report_returns_earliest_or_latest_months(stage):
    calendar = [*MONTHLY_CALENDAR_ROWS, {"date_key": 13, "calendar_date": "unknown"}]
    records = [{"date_key": key} for key in range(1, 15)]
    star = build_history_star(stage(raw_calendar=calendar, finance_records=records))
    assert column(dashboard.monthly_revenue_expense(star, 2), "period") == [
        None,
        "1-2024",
    ]
    latest_df = dashboard.monthly_revenue_expense(star, 2, latest=True)
    assert column(latest_df, "period") == ["11-2024", "12-2024"]


def test_ties_sort_nulls_first_then_by_code_point(stage):
    titles = ["z", "z", "a", "B", None]
    employees = [
        {"employee_id": employee_id, "job_title": title}
        for employee_id, title in enumerate(titles)
    ]
    top_titles_df = dashboard.top_job_titles(
        build_history_star(stage(raw_employees=employees)), top=3
    )
    assert column(top_titles_df, "job_title") == ["z", None, "B"]


def test_departments_sort_by_salary_descending(stage):
    salaries_df = dashboard.department_salaries(build_history_star(stage()))
    assert salaries_df.collect() == [("Physics", 100_000, 1), ("Finance", 50_000, 1)]


def test_top_instructors_groups_by_name_and_counts_distinct_students(stage):
    employees = [
        {
            "employee_id": employee_id,
            "first_name": name,
            "last_name": "lee",
            "department_id": 1,
        }
        | {"job_title": "Lecturer" if name == "cy" else "PROFESSOR"}
        for employee_id, name in enumerate(["ann", "ANN ", "bo", "cy"])
    ]
    grade_rows = [(0, 1, 60), (1, 1, 80), (1, 2, None), (2, 1, 90), (3, 1, 100)]
    records = [
        dict(zip(("employee_id", "student_id", "grade"), row)) for row in grade_rows
    ]
    star = build_history_star(stage(raw_employees=employees, academic_records=records))
    assert dashboard.top_instructors(star).collect() == [
        ("Bo Lee", "PROFESSOR", "Physics", 90, 1),
        ("Ann Lee", "PROFESSOR", "Physics", 70, 2),
    ]
    lecturers_df = dashboard.top_instructors(star, titles=["lecturer"])
    assert column(lecturers_df, "instructor_name") == ["Cy Lee"]

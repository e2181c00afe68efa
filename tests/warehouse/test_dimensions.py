from datetime import date
from decimal import Decimal

from starmart.schemas import DIMENSIONS, MASTER_DATA
from starmart.settings import Settings
from starmart.sources.staging import Staging
from starmart.warehouse import dimensions, queries
from starmart.warehouse.star import cleansed_star, repaired_star
from tests.helpers import collect_as_dict, get_physical_plan, rows
from tests.inputs import generate_edge_case_inputs


def test_deduplication_keeps_first_row_with_valid_birth_date(stage):
    raw_rows = [
        {"student_id": 1, "birth_date": "2003-02-30", "city": "first"},
        {"student_id": 1, "birth_date": "2003-02-03", "city": " second town "},
        {"student_id": 1, "birth_date": "2003-02-03", "city": "third"},
        {"student_id": 2, "birth_date": "2015-01-01"},
        {"birth_date": "2003-02-03"},
    ]
    students = repaired_star(stage(raw_students=raw_rows))["dim_student"]
    assert rows(students, "student_id", "city", "age") == [(1, "Second Town", 22)]


def test_admission_years_are_validated_and_imputed_using_as_of_date(stage):
    years = [2000, 2021] + [None, 1999, 2022] * 30
    raw_rows = [
        {"student_id": i, "birth_date": "2000-01-01", "admission_year": year}
        for i, year in enumerate(years)
    ]
    star = repaired_star(stage(raw_students=raw_rows), Settings(as_of=date(2021, 6, 1)))
    assert set(rows(star["dim_student"], "year_repaired", "admission_year", "age")) == {
        *((False, year, 21) for year in (2000, 2021)),
        *((True, year, 21) for year in (2019, 2020, 2021)),
    }


def test_salaries_are_validated_before_rounding_and_imputed_within_band(stage):
    expected_statuses = {
        "40000": "kept",
        "59999.995": "kept",
        "60000.000": "kept",
        "60000." + "0" * 40 + "1": "above",
        "39999.999": "below",
        "-50000": "below",
        "52,300.00": "unreadable",
        None: "missing",
    }
    raw_rows = [
        {"employee_id": i, "job_title": "Lecturer", "salary": salary}
        for i, salary in enumerate(expected_statuses)
    ]
    cleansed_df = cleansed_star(stage(raw_employees=raw_rows))["dim_employee"]
    imputed_df = dimensions.impute_salaries(cleansed_df, seed=1)
    _, statuses, salaries = zip(*rows(imputed_df, "employee_id", "status", "salary"))
    assert list(statuses) == list(expected_statuses.values())
    assert salaries[:3] == (40_000, Decimal("60000.00"), 60_000)
    assert all(40_000 <= salary <= 60_000 for salary in salaries[3:-1])
    assert salaries[-1] is None


def test_orphaned_employees_are_reassigned_across_valid_departments(stage):
    raw_rows = [
        {"employee_id": i, "department_id": (1, 77, None)[i % 3]} for i in range(60)
    ]
    columns = ("department_repaired", "department_id")
    employees = repaired_star(stage(raw_employees=raw_rows))["dim_employee"]
    assert set(rows(employees, *columns)) == {(False, 1), (True, 1), (True, 2)}
    unassigned_df = repaired_star(stage(raw_employees=raw_rows, department_docs=[]))[
        "dim_employee"
    ]
    assert rows(unassigned_df, *columns) == [(True, None)] * 60


def test_course_level_is_derived_from_first_number_in_course_code(stage):
    expected_levels = {
        "CS199": "Introductory",
        "M0200-900": "Intermediate",
        "400": "Advanced",
        "X" + "9" * 400: "Advanced",
        "SEMINAR": "Unknown",
        None: "Unknown",
    }
    raw_rows = [
        {"course_id": i, "course_code": code} for i, code in enumerate(expected_levels)
    ]
    courses = repaired_star(stage(raw_courses=raw_rows))["dim_course"]
    assert collect_as_dict(courses, "course_code", "course_level") == expected_levels


def test_repairs_depend_on_seed_but_not_row_order(spark, stage, awkward_dir):
    reversed_inputs = {
        name: [row | {"src_seq": src_seq} for src_seq, row in enumerate(table, 1)][::-1]
        for name, table in generate_edge_case_inputs().items()
        if name in MASTER_DATA
    }
    original = repaired_star(Staging(spark, awkward_dir))
    reordered = repaired_star(stage(**reversed_inputs))
    reseeded = repaired_star(Staging(spark, awkward_dir), Settings(seed=1))
    for name in DIMENSIONS:
        assert rows(original[name]) == rows(reordered[name])
    assert rows(original["dim_employee"]) != rows(reseeded["dim_employee"])


def test_date_spine_uses_iso_weeks_and_flags_missing_dates(spark, stage):
    data_dir = stage(raw_calendar=[{"date_key": 20241230}] * 2).folder
    spine = queries.date_spine(spark, data_dir).filter(
        "date_key IN (20241229, 20241230)"
    )
    assert rows(spine, "date_key", "year", "week", "staged") == [
        (20241229, 2024, 52, False),
        (20241230, 2024, 1, True),
    ]


def test_unused_columns_and_lookups_are_pruned_from_plan(stage):
    star = cleansed_star(stage())
    assert "first_name" not in get_physical_plan(star["dim_student"].select("program"))
    assert "raw_employees" not in get_physical_plan(
        star["dim_department"].select("department_name")
    )

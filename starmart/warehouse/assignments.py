"""Random sampling and assignment over the dimension tables."""

from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.draws import fast_uniform
from starmart.operators.sampling import CandidatePool
from starmart.operators.tables import condition_or_all_rows
from starmart.warehouse import eligibility

BOOTSTRAP_DRAWS = 5_000
REVIEWS_PER_EMPLOYEE = 8
FALLBACK_REVIEWS_PER_EMPLOYEE = 4


def bootstrap_students(
    students: DataFrame, seed: int, draws: int = BOOTSTRAP_DRAWS
) -> DataFrame:
    """Sample students with replacement, returning each one sampled with its ``draws`` count."""
    return CandidatePool(students.select("student_id")).bootstrap(draws, seed)


def teaching_staff(employees: DataFrame) -> DataFrame:
    """Return the employees with a teaching title, or all employees if none has one."""
    return employees.filter(
        condition_or_all_rows(employees, eligibility.has_teaching_title())
    )


def assign_instructors(
    courses: DataFrame, employees: DataFrame, seed: int
) -> DataFrame:
    """Assign each course an instructor sampled uniformly from the teaching staff."""
    instructors = CandidatePool(teaching_staff(employees).select("employee_id"))
    random_value = fast_uniform(seed, "instructor", "course_id")
    return instructors.assign(courses.select("course_id"), random_value)


def schedule_reviews(
    employees: DataFrame, dates: DataFrame, as_of: date, seed: int
) -> DataFrame:
    """Sample eight distinct review dates per employee, or any four dates if none is eligible."""
    review_dates = dates.filter(eligibility.is_review_day(as_of)).select("date_key")
    pool = CandidatePool(review_dates, expect_few=True)
    num_reviews = REVIEWS_PER_EMPLOYEE
    if pool.size == 0:
        pool = CandidatePool(dates.select("date_key"))
        num_reviews = FALLBACK_REVIEWS_PER_EMPLOYEE
    return pool.sample_per_key(employees.select("employee_id"), num_reviews, seed)

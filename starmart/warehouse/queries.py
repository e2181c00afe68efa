"""Queries that build dimensions and samples from a directory of staged inputs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import with_presence
from starmart.settings import DEFAULTS
from starmart.sources.staging import Staging
from starmart.warehouse import assignments, dimensions
from starmart.warehouse.star import cleansed_star, repaired_star

SPINE_LENGTH = timedelta(days=3 * 365)


def dim_student_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students aged 16 to 60, with normalized names and a valid admission year."""
    return repaired_star(Staging(spark, data_dir))["dim_student"]


def dim_employee_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their tenure, a valid department and a salary within its band."""
    return repaired_star(Staging(spark, data_dir))["dim_employee"]


def dim_course_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with a normalized code, a course level and valid credit hours."""
    return repaired_star(Staging(spark, data_dir))["dim_course"]


def dim_department_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments, with a manager ID that references an employee or is null."""
    return repaired_star(Staging(spark, data_dir))["dim_department"]


def dim_account_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts with valid account types."""
    return repaired_star(Staging(spark, data_dir))["dim_account"]


def dim_vendor_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors with normalized names and addresses."""
    return repaired_star(Staging(spark, data_dir))["dim_vendor"]


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged calendar with derived date parts and semesters."""
    return repaired_star(Staging(spark, data_dir))["dim_date"]


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine for the last three years, flagging dates found in the staged calendar."""
    spine = dimensions.date_spine(spark, DEFAULTS.as_of - SPINE_LENGTH, DEFAULTS.as_of)
    staged_keys = Staging(spark, data_dir)["raw_calendar"].select("date_key").distinct()
    return with_presence(spine, "date_key", staged_keys, "staged")


def salary_band_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary band, staged salary validation status and final salary."""
    employees = cleansed_star(Staging(spark, data_dir))["dim_employee"]
    imputed_df = dimensions.impute_salaries(employees, DEFAULTS.seed)
    return imputed_df.select("employee_id", "band_min", "band_max", "status", "salary")


def bootstrap_student_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students sampled in 5,000 draws with replacement."""
    students = cleansed_star(Staging(spark, data_dir))["dim_student"]
    return assignments.bootstrap_students(students, DEFAULTS.seed)


def teaching_staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees eligible to be instructors in the academic fact table."""
    employees = cleansed_star(Staging(spark, data_dir))["dim_employee"]
    return assignments.teaching_staff(employees).select(
        "employee_id", "job_title", "department_id"
    )


def random_instructor_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random instructor to each course."""
    star = cleansed_star(Staging(spark, data_dir))
    return assignments.assign_instructors(
        star["dim_course"], star["dim_employee"], DEFAULTS.seed
    )


def review_date_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to eight random review dates for each employee."""
    star = cleansed_star(Staging(spark, data_dir))
    return assignments.schedule_reviews(
        star["dim_employee"], star["dim_date"], DEFAULTS.as_of, DEFAULTS.seed
    )

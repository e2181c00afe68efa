"""Build dimensions from staged master data, keeping the earliest row per business key.

``cleanse_*`` functions derive their output from the staged values alone. ``impute_*`` and
``repair_*`` then replace unrecoverable values with random ones. Historical reports use only the
cleansing step, so imputed values never affect their metrics. ``formats`` lists the accepted date
formats, as passed to ``parse_date``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.dates import (
    age_years,
    calendar_parts,
    date_key,
    tenure_years,
    utc_date,
)
from starmart.functions.draws import random_int_between, random_choice, uniform
from starmart.functions.parsing import is_plain_number, parse_boolean, parse_date
from starmart.functions.text import (
    normalize_code,
    normalize_email,
    strip_text,
    title_case,
)
from starmart.functions.values import allowed_or_default, case_when, look_up
from starmart.operators.dedupe import first_per_key
from starmart.operators.sampling import CandidatePool
from starmart.schemas import DIMENSIONS

NO_MANAGER = 0


def has_valid_student_age(
    birth_date: Column, as_of: date, formats: Sequence[str] = ()
) -> Column:
    """Check that a staged birth date parses and gives an age in the valid range. Never null."""
    return age_years(parse_date(birth_date, *formats), as_of).between(
        rules.MIN_AGE, rules.MAX_AGE
    )


def is_valid_admission_year(admission_year: Column, as_of: date) -> Column:
    """Check that an admission year is between the earliest allowed year and the as-of year."""
    return admission_year.between(rules.EARLIEST_ADMISSION_YEAR, as_of.year)


def accepted_students(
    raw_students: DataFrame, as_of: date, formats: Sequence[str] = ()
) -> DataFrame:
    """Return the staged rows with a non-null id and a valid age, without deduplicating."""
    birth_date = F.col("birth_date")
    parsed_date = (
        parse_date(birth_date, *formats) if formats else birth_date.try_cast("date")
    )
    return raw_students.filter(
        F.col("student_id").isNotNull()
        & has_valid_student_age(birth_date, as_of, formats)
    ).withColumn("birth_date", parsed_date)


def normalize_students(students: DataFrame, as_of: date) -> DataFrame:
    """Normalize accepted student rows. Invalid admission years are set to null and flagged."""
    year = F.col("admission_year")
    program = F.col("program")
    valid_year = F.when(is_valid_admission_year(year, as_of), year)
    return students.withColumns(
        {
            **_title_cased("first_name", "last_name", "city", "country"),
            "admission_year": valid_year,
            "year_repaired": valid_year.isNull(),
            "program": look_up(program, rules.PROGRAM_NAMES, program),
            "created_at": utc_date("created_at"),
            "age": age_years("birth_date", as_of),
        }
    )


def cleanse_students(
    raw_students: DataFrame, as_of: date, formats: Sequence[str] = ()
) -> DataFrame:
    """Validate, deduplicate and normalize students.

    Ages are validated first, so a later row can replace one with an invalid birth date.
    """
    deduplicated_df = first_per_key(
        accepted_students(raw_students, as_of, formats), "student_id"
    )
    return DIMENSIONS["dim_student"].conform(normalize_students(deduplicated_df, as_of))


def impute_admission_years(students: DataFrame, as_of: date, seed: int) -> DataFrame:
    """Fill null admission years with a random recent year."""
    random_value = uniform(seed, "admission year", "student_id")
    year = random_int_between(
        random_value, rules.EARLIEST_IMPUTED_ADMISSION_YEAR, as_of.year
    ).cast("int")
    return students.withColumn("admission_year", F.coalesce("admission_year", year))


def salary_band(job_title: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum salary for an exact title match, or the default band."""

    def get_bound(index: int) -> Column:
        bounds = {title: band[index] for title, band in rules.SALARY_BANDS.items()}
        return look_up(job_title, bounds, rules.DEFAULT_SALARY_BAND[index])

    return get_bound(0), get_bound(1)


def check_salaries(employees: DataFrame) -> DataFrame:
    """Add ``band_min``, ``band_max`` and ``status``, and cast ``salary`` to a decimal.

    The status is ``missing``, ``unreadable``, ``below``, ``above`` or ``kept``; the salary is null
    unless it is ``kept``. The raw value is compared without rounding, regardless of its precision.
    """
    raw_salary = F.col("salary")
    status = F.col("status")
    band_min, band_max = salary_band(F.col("job_title"))
    integer_part = F.substring_index(raw_salary, ".", 1).try_cast("double")
    rounded_up = integer_part + raw_salary.rlike(r"\.0*+[1-9]").cast("int")
    status_expr = case_when(
        [
            (raw_salary.isNull(), "missing"),
            (~is_plain_number(raw_salary), "unreadable"),
            (integer_part < F.col("band_min"), "below"),
            (rounded_up > F.col("band_max"), "above"),
        ],
        "kept",
    )
    return (
        employees.withColumns({"band_min": band_min, "band_max": band_max})
        .withColumn("status", status_expr)
        .withColumn(
            "salary", F.when(status == "kept", raw_salary.try_cast("decimal(10,2)"))
        )
    )


def impute_salaries(checked_df: DataFrame, seed: int) -> DataFrame:
    """Replace rejected salaries with a random amount within the band, in whole cents."""
    random_value = uniform(seed, "salary", "employee_id")
    cents = random_int_between(
        random_value, F.col("band_min") * 100, F.col("band_max") * 100
    )
    imputed_salary = (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)")
    return checked_df.withColumn(
        "salary",
        F.when(F.col("status") != "missing", F.coalesce("salary", imputed_salary)),
    )


def cleanse_employees(
    raw_employees: DataFrame, as_of: date, formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and normalize employees, validating salaries with ``check_salaries``.

    Department and manager references are not validated.
    """
    hire_date = parse_date(F.col("hire_date"), *formats)
    return check_salaries(first_per_key(raw_employees, "employee_id")).withColumns(
        {
            **_title_cased("first_name", "last_name"),
            "email": normalize_email("email"),
            "hire_date": hire_date,
            "tenure_years": tenure_years(hire_date, as_of),
            "manager_id": F.coalesce("manager_id", F.lit(NO_MANAGER)),
            "benefits_eligible": parse_boolean(F.col("benefits_eligible")),
        }
    )


def repair_employees(
    employees: DataFrame, departments: DataFrame, seed: int
) -> DataFrame:
    """Impute rejected salaries and replace unknown department ids with random valid ones."""
    candidates = CandidatePool(
        departments.select("department_id").toDF("_drawn"), expect_few=True
    )
    flagged_df = candidates.flag_members(employees, "department_id", "_known")
    assigned_df = candidates.assign(
        flagged_df, uniform(seed, "department", "employee_id")
    )
    is_known = F.col("_known")
    repaired_df = impute_salaries(assigned_df, seed).withColumns(
        {
            "department_id": F.when(is_known, F.col("department_id")).otherwise(
                F.col("_drawn")
            ),
            "department_repaired": ~is_known,
        }
    )
    return DIMENSIONS["dim_employee"].conform(repaired_df)


def course_level(code: Column | str) -> Column:
    """Derive the course level from the first digit sequence, of any length, in the code."""
    number = F.nullif(F.regexp_extract(code, r"[0-9]+", 0), F.lit("")).cast("double")
    return case_when(
        [
            (number < rules.INTERMEDIATE_FROM, "Introductory"),
            (number < rules.ADVANCED_FROM, "Intermediate"),
            (number.isNotNull(), "Advanced"),
        ],
        "Unknown",
    )


def cleanse_courses(raw_courses: DataFrame) -> DataFrame:
    """Deduplicate and normalize courses. Invalid credit hours are set to null and flagged."""
    valid_hours = allowed_or_default(F.col("credit_hours"), rules.CREDIT_HOURS)
    courses = first_per_key(raw_courses, "course_id").withColumns(
        {
            "course_code": normalize_code("course_code"),
            "course_level": course_level("course_code"),
            "credit_hours": valid_hours,
            "credits_repaired": valid_hours.isNull(),
        }
    )
    return DIMENSIONS["dim_course"].conform(courses)


def impute_credit_hours(courses: DataFrame, seed: int) -> DataFrame:
    """Fill null credit hours with a random valid value."""
    hours = random_choice(
        uniform(seed, "credit hours", "course_id"), rules.CREDIT_HOURS
    )
    return courses.withColumn("credit_hours", F.coalesce("credit_hours", hours))


def cleanse_departments(
    department_docs: DataFrame, raw_employees: DataFrame
) -> DataFrame:
    """Deduplicate departments and set manager ids that match no employee to ``NO_MANAGER``."""
    employee_ids = raw_employees.select("employee_id").distinct()
    joined_df = first_per_key(department_docs, "department_id").join(
        employee_ids, F.col("manager_id") == F.col("employee_id"), "left"
    )
    departments = joined_df.withColumns(
        {
            "department_name": strip_text("department_name"),
            "manager_id": F.coalesce("employee_id", F.lit(NO_MANAGER)),
        }
    )
    return DIMENSIONS["dim_department"].conform(departments)


def cleanse_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts. Types that do not exactly match a valid type default to expense."""
    account_type = allowed_or_default(
        F.col("account_type"), rules.ACCOUNT_TYPES, rules.EXPENSE
    )
    accounts = first_per_key(raw_accounts, "account_id").withColumn(
        "account_type", account_type
    )
    return DIMENSIONS["dim_account"].conform(accounts)


def cleanse_vendors(raw_vendors: DataFrame) -> DataFrame:
    """Deduplicate vendors, title-case their names and lowercase their email addresses."""
    vendors = first_per_key(raw_vendors, "vendor_id").withColumns(
        {
            **_title_cased("vendor_name", "contact_person"),
            "email": normalize_email("email"),
        }
    )
    return DIMENSIONS["dim_vendor"].conform(vendors)


def cleanse_calendar(raw_calendar: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Build the date dimension, keeping the source's date key and week number.

    All other attributes are derived from the date, if it can be parsed.
    """
    parsed_df = raw_calendar.withColumns(
        {"date": parse_date(F.col("calendar_date"), *formats), "week": F.col("week_no")}
    )
    dates = first_per_key(parsed_df, "date_key").withColumns(calendar_parts("date"))
    return DIMENSIONS["dim_date"].conform(dates)


def date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate a date dimension from ``first`` to ``last`` inclusive, with ISO week numbers."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    dates = offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )
    spine = dates.withColumns(
        {
            "date_key": date_key("date"),
            "week": F.weekofyear("date"),
            **calendar_parts("date"),
        }
    )
    return DIMENSIONS["dim_date"].conform(spine)


def _title_cased(*names: str) -> dict[str, Column]:
    return {name: title_case(F.col(name)) for name in names}

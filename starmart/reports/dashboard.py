"""The ten dashboard reports. Rankings break ties by their grouping columns, nulls first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import TOTAL_TYPE, exact_mean, safe_divide
from starmart.functions.dates import month_label
from starmart.functions.text import contains_any, full_name
from starmart.functions.values import all_not_null
from starmart.operators.joins import join_lookup
from starmart.operators.tables import union_with_labels
from starmart.reports import measures
from starmart.scratch import keeps_only_result, materialize
from starmart.warehouse.star import Star

# Job title keywords (case-insensitive) that qualify an employee for the instructor ranking.
RANKED_TITLES = ("Professor", "Instructor")


def grade_distribution(star: Star) -> DataFrame:
    """Count results per distinct grade, in ascending grade order."""
    return (
        star["fact_academics"]
        .filter(all_not_null("grade"))
        .groupBy("grade")
        .count()
        .orderBy("grade")
    )


def semester_grades(star: Star, chronological: bool = False) -> DataFrame:
    """Return mean grade and graded result count per semester, sorted by name or date."""
    graded_records = star["fact_academics"].filter(all_not_null("grade"))
    return (
        graded_records.groupBy("date_key")
        .agg(*measures.grade_sums())
        .join(star["dim_date"], "date_key")
        .groupBy("semester")
        .agg(
            measures.mean_of_grade_sums(),
            F.sum("graded_count").alias("enrollment"),
            F.min("date").alias("first_day"),
        )
        .orderBy("first_day" if chronological else "semester")
        .drop("first_day")
    )


def gender_distribution(star: Star, ignore_case: bool = False) -> DataFrame:
    """Count students per gender, using the values as they appear in the source data."""
    return _group_sizes(star["dim_student"], "gender", "count", ignore_case)


def top_programs(star: Star, top: int = 10, ignore_case: bool = False) -> DataFrame:
    """Return the programs with the most students."""
    return _largest_groups(
        star["dim_student"], "program", "student_count", top, ignore_case
    )


def top_job_titles(star: Star, top: int = 8, ignore_case: bool = False) -> DataFrame:
    """Return the most common job titles."""
    return _largest_groups(star["dim_employee"], "job_title", "count", top, ignore_case)


# Reports that support case-insensitive grouping, matching the behavior of most SQL databases.
HEADCOUNTS = (gender_distribution, top_programs, top_job_titles)


def case_insensitive_headcounts(star: Star) -> DataFrame:
    """Union the three case-insensitive headcount reports and add a lowercase ``group_key``."""
    reports = {
        report.__name__: report(star, ignore_case=True).toDF("label", "headcount")
        for report in HEADCOUNTS
    }
    group_key = F.lower("label").alias("group_key")
    return union_with_labels(reports, "report").select(
        "report", group_key, "label", "headcount"
    )


def _group_sizes(
    df: DataFrame, group_col: str, count_col: str, ignore_case: bool
) -> DataFrame:
    """Count rows per group. With ``ignore_case``, label each with its most frequent casing."""
    counts = df.groupBy(group_col).agg(F.count("*").alias(count_col))
    if not ignore_case:
        return counts
    label = F.min(F.struct(-F.col(count_col), group_col))[group_col].alias(group_col)
    merged_counts = counts.groupBy(F.lower(group_col)).agg(
        label, F.sum(count_col).alias(count_col)
    )
    return merged_counts.select(group_col, count_col)


def _largest_groups(
    df: DataFrame, group_col: str, count_col: str, top: int, ignore_case: bool
) -> DataFrame:
    counts = _group_sizes(df, group_col, count_col, ignore_case)
    return counts.orderBy(
        F.desc(count_col), F.lower(group_col) if ignore_case else group_col
    ).limit(top)


def department_salaries(star: Star) -> DataFrame:
    """Return mean salary and headcount per department name, highest mean salary first."""
    return (
        star["dim_employee"]
        .transform(measures.with_departments, star)
        .groupBy("department_name")
        .agg(
            exact_mean("salary").alias("avg_salary"),
            F.count("*").alias("employee_count"),
        )
        .orderBy(F.desc("avg_salary"), "department_name")
    )


def monthly_revenue_expense(
    star: Star, months: int = 12, latest: bool = False
) -> DataFrame:
    """Return revenue and expense for the earliest or latest months, in chronological order.

    Records whose ``dim_date`` row has no parseable date form a null month that sorts first.
    """
    year, month = F.col("year"), F.col("month")
    totals = (
        star["fact_finance"]
        .groupBy("date_key")
        .agg(*measures.revenue_and_expense())
        .join(star["dim_date"], "date_key")
        .groupBy(year, month)
        .agg(*measures.sum_columns("revenue", "expense"))
        .select(
            year, month, month_label(year, month).alias("period"), "revenue", "expense"
        )
    )
    if latest:
        totals = totals.orderBy(year.desc(), month.desc()).limit(months)
    return totals.orderBy(year, month).limit(months)


def transaction_totals(star: Star) -> DataFrame:
    """Sum amounts per transaction type, without normalizing the type values."""
    total = F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
    return star["fact_finance"].groupBy("transaction_type").agg(total)


def department_performance(star: Star) -> DataFrame:
    """Return budget, mean rating and headcount for departments with at least one rating.

    Reviews are attributed to the employee's current department. Headcount includes employees
    with no reviews.
    """
    ratings = (
        star["fact_hr_metrics"]
        .groupBy("employee_id")
        .agg(
            F.sum("performance_rating").alias("rating_total"),
            F.count("performance_rating").alias("rating_count"),
        )
    )
    return department_performance_from_ratings(
        star["dim_employee"].join(ratings, "employee_id", "left"), star
    )


def department_performance_from_ratings(
    employee_ratings: DataFrame, star: Star
) -> DataFrame:
    """Compute ``department_performance`` from employees' ``rating_total`` and ``rating_count``."""
    return (
        measures.with_departments(employee_ratings, star)
        .groupBy("department_name", "budget")
        .agg(
            safe_divide(F.sum("rating_total"), F.sum("rating_count")).alias(
                "avg_performance"
            ),
            F.count("*").alias("employee_count"),
        )
        .filter(all_not_null("avg_performance"))
    )


@keeps_only_result
def top_instructors(
    star: Star, top: int = 15, titles: Sequence[str] = RANKED_TITLES
) -> DataFrame:
    """Return the instructors with the highest mean grade.

    Instructors with the same name, job title and department are grouped together.

    Counting distinct students is expensive, so it is done only for the top instructors. Their IDs
    are materialized first so Spark knows their size before deciding whether to shuffle the facts.
    """
    records = star["fact_academics"]
    name = full_name("first_name", "last_name").alias("instructor_name")
    instructor_key = F.struct(name, "job_title", "department_name")
    instructors = (
        star["dim_employee"]
        .filter(contains_any("job_title", titles, ignore_case=True))
        .transform(measures.with_departments, star)
        .select("employee_id", instructor_key.alias("instructor"))
    )
    sort_cols = [F.desc("avg_grade"), "instructor"]
    top_ranked = (
        records.groupBy("employee_id")
        .agg(*measures.grade_sums())
        .join(instructors, "employee_id")
        .groupBy("instructor")
        .agg(measures.mean_of_grade_sums())
        .filter(all_not_null("avg_grade"))
        .orderBy(*sort_cols)
        .limit(top)
    )
    return (
        join_lookup(
            records,
            materialize(instructors.join(top_ranked, "instructor")),
            "employee_id",
        )
        .groupBy("instructor", "avg_grade")
        .agg(F.count_distinct("student_id").alias("students_taught"))
        .orderBy(*sort_cols)
        .limit(top)
        .select("instructor.*", "avg_grade", "students_taught")
    )

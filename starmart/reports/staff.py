"""Reports on departments, their staff and reporting lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import (
    count_distinct_in_bucket,
    exact_mean,
    exact_sum,
    id_bitmap_bucket,
    sum_or_zero,
)
from starmart.operators import hierarchy
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.warehouse.dimensions import NO_MANAGER
from starmart.warehouse.star import Star


def quarterly_overtime_leave(star: Star, reviews: DataFrame) -> DataFrame:
    """Aggregate overtime and leave by department and quarter over all months of the review feed."""
    employee_totals = (
        reviews.dropDuplicates(["review_id"])
        .transform(measures.with_dates, star)
        .groupBy("employee_id", "year", "quarter")
        .agg(
            F.count("*").alias("review_count"),
            exact_sum("overtime_hours").alias("overtime_hours"),
            *measures.sum_columns("leave_days_taken"),
        )
    )
    return (
        employee_totals.join(star["dim_employee"], "employee_id")
        .groupBy("department_id", "year", "quarter")
        .agg(
            *measures.sum_columns("review_count"),
            F.count("*").alias("employee_count"),
            sum_or_zero("overtime_hours").alias("overtime_hours"),
            F.zeroifnull(F.sum("leave_days_taken")).alias("leave_days"),
        )
    )


def quarterly_bonuses(star: Star) -> DataFrame:
    """Return total appraisal bonuses and the mean rating per department and quarter."""
    return (
        measures.with_dates(star["fact_hr_metrics"], star)
        .groupBy("department_id", "year", "quarter")
        .agg(
            F.count("*").alias("review_count"),
            sum_or_zero("bonus_amount").alias("bonus_total"),
            exact_mean("performance_rating").alias("avg_rating"),
        )
    )


def department_scorecard(star: Star, reviews: DataFrame) -> DataFrame:
    """Return staffing, teaching and finance metrics for each department, even with no activity."""
    employees = star["dim_employee"].select("employee_id", "department_id")
    employee_overtime = (
        reviews.dropDuplicates(["review_id"])
        .groupBy("employee_id")
        .agg(exact_sum("overtime_hours").alias("overtime_hours"))
    )
    staffing_metrics = (
        employees.join(employee_overtime, "employee_id", "left")
        .groupBy("department_id")
        .agg(
            F.count("*").alias("employee_count"),
            sum_or_zero("overtime_hours").alias("overtime_hours"),
        )
    )
    teaching_metrics = (
        star["fact_academics"]
        .transform(join_lookup, employees, "employee_id")
        .groupBy("department_id", id_bitmap_bucket("student_id"))
        .agg(
            count_distinct_in_bucket("student_id").alias("students_taught"),
            *measures.grade_sums(),
        )
        .groupBy("department_id")
        .agg(*measures.sum_columns("students_taught"), measures.mean_of_grade_sums())
    )
    finance_metrics = (
        star["fact_finance"]
        .groupBy("department_id")
        .agg(*measures.revenue_and_expense())
    )

    def fill_nulls_with_zero(*names: str):
        return [F.zeroifnull(name).alias(name) for name in names]

    return (
        star["dim_department"]
        .join(staffing_metrics, "department_id", "left")
        .join(teaching_metrics, "department_id", "left")
        .join(finance_metrics, "department_id", "left")
        .select(
            "department_id",
            "department_name",
            *fill_nulls_with_zero("employee_count", "students_taught"),
            "avg_grade",
            *fill_nulls_with_zero("overtime_hours", "revenue", "expense"),
        )
    )


def management_chains(star: Star) -> DataFrame:
    """Trace each employee's reporting line and label it ``rooted``, ``broken`` or ``loop``."""
    return hierarchy.trace_to_top(_reporting_lines(star)).select(
        F.col("node").alias("employee_id"),
        "status",
        F.col("top").alias("top_id"),
        F.col("depth").cast("int"),
    )


def team_sizes(star: Star) -> DataFrame:
    """Count each manager's direct reports, reports at any depth, and reporting levels."""
    return hierarchy.measure_descendants(_reporting_lines(star)).select(
        F.col("node").alias("manager_id"),
        F.col("children").alias("direct_reports"),
        F.col("descendants").alias("team_size"),
        F.col("height").cast("int").alias("levels"),
    )


def _reporting_lines(star: Star) -> DataFrame:
    manager = F.nullif("manager_id", F.lit(NO_MANAGER))
    return star["dim_employee"].select(
        F.col("employee_id").alias("node"), manager.alias("parent")
    )

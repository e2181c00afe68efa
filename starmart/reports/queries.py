"""Report queries over the historical data in a directory of staged inputs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import (
    academics,
    dashboard,
    estimates,
    finance,
    pay,
    staff,
    support,
)
from starmart.settings import DEFAULTS
from starmart.sources.staging import Staging
from starmart.warehouse import facts
from starmart.warehouse.star import cleansed_star, build_history_star


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count academic results per distinct grade."""
    return dashboard.grade_distribution(build_history_star(Staging(spark, data_dir)))


def semester_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade and result count per semester."""
    return dashboard.semester_grades(build_history_star(Staging(spark, data_dir)))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per gender."""
    return dashboard.gender_distribution(build_history_star(Staging(spark, data_dir)))


def top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten programs by student count."""
    return dashboard.top_programs(build_history_star(Staging(spark, data_dir)))


def department_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of in-range salaries and the headcount per department name."""
    return dashboard.department_salaries(build_history_star(Staging(spark, data_dir)))


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most common job titles."""
    return dashboard.top_job_titles(build_history_star(Staging(spark, data_dir)))


def monthly_revenue_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and expense for the first twelve months with data."""
    return dashboard.monthly_revenue_expense(
        build_history_star(Staging(spark, data_dir))
    )


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per transaction type."""
    return dashboard.transaction_totals(build_history_star(Staging(spark, data_dir)))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's budget, mean staff rating and headcount."""
    staging = Staging(spark, data_dir)
    star = cleansed_star(staging)
    employee_ratings = facts.with_rating_totals(
        star["dim_employee"], staging["staff_reviews"], star["dim_date"], DEFAULTS.as_of
    )
    return dashboard.department_performance_from_ratings(employee_ratings, star)


def top_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen instructors by mean grade."""
    return dashboard.top_instructors(build_history_star(Staging(spark, data_dir)))


def case_blind_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per gender and per program, and employees per job title, ignoring case."""
    return dashboard.case_insensitive_headcounts(
        build_history_star(Staging(spark, data_dir))
    )


def student_support_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each semester's failing students by priority, with their recommended support."""
    return support.support_list(build_history_star(Staging(spark, data_dir)))


def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count academic results in twenty grade bins of five points each."""
    return academics.grade_histogram(build_history_star(Staging(spark, data_dir)))


def student_transcript_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's courses, credits, weighted grade and fees."""
    return academics.transcripts(build_history_star(Staging(spark, data_dir)))


def program_semester_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grades, attendance and pass rate per program and semester."""
    return academics.program_semester_performance(
        build_history_star(Staging(spark, data_dir))
    )


def course_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grades, pass rate and fees per teaching department and course level."""
    return academics.course_level_outcomes(build_history_star(Staging(spark, data_dir)))


def instructor_grading_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instructor's mean grade with the expected grade for their courses."""
    return academics.grading_gaps(build_history_star(Staging(spark, data_dir)))


def course_class_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within each of their courses."""
    return academics.class_ranks(build_history_star(Staging(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each admission cohort by years since admission."""
    return academics.cohort_retention(build_history_star(Staging(spark, data_dir)))


def course_retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many students retake each course and how their grades change."""
    return academics.retake_outcomes(build_history_star(Staging(spark, data_dir)))


def attendance_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between attendance and grade per program."""
    return academics.attendance_effect(build_history_star(Staging(spark, data_dir)))


def department_budget_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's annual expenses with its budget."""
    return finance.budget_utilization(build_history_star(Staging(spark, data_dir)))


def top_vendors_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top five vendors and their share of its vendor spend."""
    return finance.top_vendors(build_history_star(Staging(spark, data_dir)))


def finance_category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and expense by year, quarter and category, with subtotals."""
    return finance.category_subtotals(build_history_star(Staging(spark, data_dir)))


def department_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly net income and running balance."""
    return finance.running_balances(build_history_star(Staging(spark, data_dir)))


def repeat_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate payments made within two weeks of each other."""
    return finance.repeat_payments(build_history_star(Staging(spark, data_dir)))


def quarterly_overtime_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overtime and leave per department and quarter."""
    staging = Staging(spark, data_dir)
    return staff.quarterly_overtime_leave(
        build_history_star(staging), staging["staff_reviews"]
    )


def quarterly_bonus_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appraisal bonus costs per department and quarter, as recorded in the warehouse."""
    return staff.quarterly_bonuses(
        build_history_star(Staging(spark, data_dir), repaired=True)
    )


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teaching, staff and finance metrics per department."""
    staging = Staging(spark, data_dir)
    return staff.department_scorecard(
        build_history_star(staging), staging["staff_reviews"]
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each reporting chain, flagging broken manager references and cycles."""
    return staff.management_chains(build_history_star(Staging(spark, data_dir)))


def manager_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct and indirect reports."""
    return staff.team_sizes(build_history_star(Staging(spark, data_dir)))


def bonus_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored appraisals whose bonus is inconsistent with their salary and rating."""
    return pay.bonus_discrepancies(Staging(spark, data_dir)["staff_records"])


def salary_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest salary per year and its change from the prior recorded year."""
    staging = Staging(spark, data_dir)
    return pay.salary_progression(cleansed_star(staging), staging["staff_records"])


def approx_students_per_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count per instructor."""
    return estimates.students_per_instructor(
        build_history_star(Staging(spark, data_dir))
    )


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active student count per semester, per year and overall."""
    return estimates.active_students(build_history_star(Staging(spark, data_dir)))


def approx_course_grade_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grade quartiles per course."""
    return estimates.grade_quartiles(build_history_star(Staging(spark, data_dir)))


def approx_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 amounts per department and type, for use as review thresholds."""
    return estimates.amount_thresholds(build_history_star(Staging(spark, data_dir)))

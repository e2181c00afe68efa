"""Storing chosen groups of dashboard reports as tables."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import dashboard
from starmart.scratch import discarding_intermediates
from starmart.session import run_concurrently, create_local_df
from starmart.sources.files import join_path
from starmart.sources.stored import Versions
from starmart.warehouse.star import Star

Report = Callable[[Star], DataFrame]

_SUMMARY_SCHEMA = "report string, report_group string, position int, row_count bigint"

# The groups that the dashboard offers, in the order in which they run.
REPORT_GROUPS = {
    "academic_overview": (dashboard.grade_distribution, dashboard.semester_grades),
    "student_demo": (dashboard.gender_distribution, dashboard.top_programs),
    "hr_analytics": (dashboard.department_salaries, dashboard.top_job_titles),
    "finance_overview": (
        dashboard.monthly_revenue_expense,
        dashboard.transaction_totals,
    ),
    "dept_performance": (dashboard.department_performance,),
    "instructor_analysis": (dashboard.top_instructors,),
}


def store_reports(
    spark: SparkSession,
    star: Star,
    groups: Iterable[str],
    folder: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Publish each report of the chosen groups at ``<folder>/<report>``, replacing the last one.

    The reports are computed side by side and published in the dashboard's order. Returns one
    row per stored report, with its fixed position among all ten. ``ignore_case`` applies to the
    three headcount reports.
    """
    chosen = set(groups)
    if unknown := chosen - REPORT_GROUPS.keys():
        raise ValueError(
            f"unknown report groups {sorted(unknown)}; choose from {[*REPORT_GROUPS]}"
        )

    @discarding_intermediates()
    def write(position: int, group: str, report: Report) -> tuple[Versions, str, tuple]:
        versions = Versions(spark, join_path(folder, report.__name__))
        options = {"ignore_case": ignore_case} if report in dashboard.HEADCOUNTS else {}
        rows = report(star, **options)
        draft = versions.next_folder()
        rows.write.parquet(draft)
        row_count = spark.read.schema(rows.schema).parquet(draft).count()
        return versions, draft, (report.__name__, group, position, row_count)

    everything = [
        (group, report)
        for group, reports in REPORT_GROUPS.items()
        for report in reports
    ]
    writes = [
        partial(write, position, group, report)
        for position, (group, report) in enumerate(everything, 1)
        if group in chosen
    ]
    summaries = []
    for versions, draft, summary in run_concurrently(spark, writes):
        versions.publish(draft)
        summaries.append(summary)
    return create_local_df(spark, summaries, _SUMMARY_SCHEMA)

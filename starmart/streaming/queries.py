"""Run the streaming jobs over all available data in a staging folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.scratch import work_folder
from starmart.settings import DEFAULTS
from starmart.sources.staging import Staging
from starmart.streaming import jobs
from starmart.warehouse.star import cleansed_star


def stream_finance_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finance facts from the postings stream."""
    staging = Staging(spark, data_dir)
    job = jobs.FinanceIngest(
        spark, work_folder(spark, "ingest"), cleansed_star(staging)
    )
    facts = job.catch_up(staging.stream("postings"))
    return facts.drop("record_id", "description", "reference_number")


def stream_monthly_revenue_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue and expense from the finance records stream."""
    staging = Staging(spark, data_dir)
    job = jobs.MonthlyTotals(
        spark, work_folder(spark, "months"), cleansed_star(staging)
    )
    return job.catch_up(staging.stream("finance_records"))


def stream_daily_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated enrolments per day, including late arrivals."""
    job = jobs.DailyEnrolments(spark, work_folder(spark, "enrolments"))
    return job.catch_up(Staging(spark, data_dir).stream("enrolments"))


def stream_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each employee from an out-of-order stream."""
    job = jobs.LatestReviews(spark, work_folder(spark, "reviews"))
    latest_reviews = job.catch_up(Staging(spark, data_dir).stream("staff_reviews"))
    return latest_reviews.select("employee_id", "review_id", "date_key", "base_rating")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score finance records from the as-of year on with a model trained on earlier years."""
    staging = Staging(spark, data_dir)
    folder = work_folder(spark, "alerts")
    job = jobs.AnomalyAlerts(spark, folder, cleansed_star(staging), DEFAULTS.as_of.year)
    job.train(staging["finance_records"], DEFAULTS.seed)
    return job.catch_up(staging.stream("finance_records"))

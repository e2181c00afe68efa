"""Estimated distinct counts and quantiles.

Sketches have a bounded size and merge, so only they are shuffled, not the values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import distinct_sketch
from starmart.functions.values import all_not_null
from starmart.reports import measures
from starmart.warehouse.star import Star


def students_per_instructor(star: Star) -> DataFrame:
    """Each instructor's results, and an estimate of their distinct students."""
    students = F.hll_sketch_estimate(distinct_sketch("student_id"))
    return (
        star["fact_academics"]
        .filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("record_count"), students.alias("approx_students"))
    )


def active_students(star: Star) -> DataFrame:
    """Estimated distinct students per semester, per year, and over ``all`` time.

    The facts are sketched once, per semester. The longer periods merge those sketches.
    """
    semesters = (
        star["fact_academics"]
        .filter(all_not_null("student_id"))
        .transform(measures.with_dates, star)
        .groupBy("year", "semester")
        .agg(
            F.count("*").alias("record_count"),
            distinct_sketch("student_id").alias("sketch"),
        )
    )
    periods = F.array("semester", F.col("year").cast("string"), F.lit("all"))
    return (
        semesters.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *measures.sum_columns("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_students"),
        )
    )


def grade_quartiles(star: Star, rank_error: float = 0.005) -> DataFrame:
    """The quartiles of every course's grades."""
    graded = star["fact_academics"].filter(all_not_null("course_id", "grade"))
    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return _quantiles(
        graded, ["course_id"], "grade", "graded_count", shares, rank_error
    )


def amount_thresholds(star: Star, rank_error: float = 0.001) -> DataFrame:
    """The usual and the unusually high amounts per department and transaction type."""
    valued = star["fact_finance"].filter(
        measures.is_transaction_with_amount() & all_not_null("department_id")
    )
    group = ["department_id", "transaction_type"]
    shares = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return _quantiles(valued, group, "amount", "record_count", shares, rank_error)


def _quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    count_name: str,
    shares: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Values of the group whose rank is off by at most ``rank_error`` of its size."""
    estimates = F.percentile_approx(value, list(shares.values()), round(1 / rank_error))
    return (
        rows.groupBy(*group)
        .agg(F.count("*").alias(count_name), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(shares)}
        )
        .drop("estimates")
    )

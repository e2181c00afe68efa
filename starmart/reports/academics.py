"""Reports on students, courses and teaching."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.aggregates import (
    exact_mean,
    exact_sum,
    percentage,
    safe_divide,
    sum_or_zero,
)
from starmart.functions.values import is_not_true, to_hundredths, all_not_null
from starmart.operators import skew
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.scratch import keeps_only_result, materialize
from starmart.warehouse.star import Star


def grade_histogram(star: Star, width: int = 5) -> DataFrame:
    """Count results per grade bin, including empty bins. The last bin includes the max grade."""
    records = star["fact_academics"]
    low, high = rules.GRADE_RANGE
    num_bins = len(range(low, high, width))
    grade = F.col("grade")
    binned_counts = (
        records.filter(grade.between(low, high))
        .groupBy(grade)
        .count()
        .select(
            F.least(F.floor((grade - low) / width) + 1, F.lit(num_bins)).alias("id"),
            "count",
        )
    )
    empty_bins = records.sparkSession.range(
        1, num_bins + 1, numPartitions=1
    ).withColumn("count", F.lit(0))
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy(F.col("id").cast("int").alias("bin"))
        .agg(F.sum("count").alias("record_count"))
        .select(
            "bin",
            ((F.col("bin") - 1) * width + low).alias("lower_bound"),
            "record_count",
        )
    )


def transcripts(star: Star) -> DataFrame:
    """Return courses taken, credits earned, credit-weighted grade and fees per student.

    Retakes count towards the grade, but each course's credits are earned only once.
    """
    course_credits = star["dim_course"].select(
        "course_id", F.col("credit_hours").alias("credits")
    )
    records = star["fact_academics"].filter(all_not_null("student_id"))
    return skew.transform_in_sized_partitions(
        join_lookup(records, course_credits, "course_id", "left"),
        ["student_id"],
        # Both aggregation levels reuse a single shuffle on student_id.
        ordinary=_aggregate_transcripts,
        hot=_aggregate_transcripts,
        origin=records,
    )


def _aggregate_transcripts(records: DataFrame) -> DataFrame:
    credits = F.col("credits")
    return (
        records.groupBy("student_id", "course_id")
        .agg(
            *_records_and_fees(),
            F.max(F.when(measures.passed(), credits)).alias("earned"),
            F.sum(to_hundredths("grade") * credits).alias("points"),
            F.sum(F.when(all_not_null("grade"), credits * 100)).alias("weight"),
        )
        .groupBy("student_id")
        .agg(
            *measures.sum_columns("record_count"),
            F.count("course_id").alias("courses_taken"),
            F.zeroifnull(F.sum("earned")).alias("credits_earned"),
            (F.sum("points") / F.sum("weight")).alias("weighted_grade"),
            sum_or_zero("fees").alias("total_fees"),
        )
    )


def program_semester_performance(star: Star) -> DataFrame:
    """Return student count, mean grade, mean attendance and pass rate per program and semester."""
    student_totals = (
        star["fact_academics"]
        .filter(all_not_null("grade"))
        .transform(measures.with_dates, star)
        .groupBy("student_id", "semester")
        .agg(
            *measures.grade_sums(),
            exact_sum("attendance_percent").alias("attendance_total"),
            F.count("attendance_percent").alias("attendance_count"),
        )
    )
    return (
        student_totals.join(star["dim_student"], "student_id")
        .groupBy("program", "semester")
        .agg(
            F.count("*").alias("student_count"),
            measures.mean_of_grade_sums(),
            safe_divide(F.sum("attendance_total"), F.sum("attendance_count")).alias(
                "avg_attendance"
            ),
            _pass_rate(),
        )
    )


def course_level_outcomes(star: Star) -> DataFrame:
    """Return mean grade, pass rate and fee income per teaching department and course level."""
    return (
        star["fact_academics"]
        .groupBy("course_id")
        .agg(*measures.grade_sums(), *_records_and_fees())
        .join(star["dim_course"], "course_id")
        .groupBy("department", "course_level")
        .agg(
            *measures.sum_columns("record_count"),
            measures.mean_of_grade_sums(),
            _pass_rate(),
            sum_or_zero("fees").alias("total_fees"),
        )
    )


@keeps_only_result
def grading_gaps(star: Star) -> DataFrame:
    """Compare each instructor's mean grade with the expected grade for their course mix."""
    graded_records = star["fact_academics"].filter(all_not_null("course_id", "grade"))
    class_totals = materialize(
        graded_records.groupBy("course_id", "employee_id").agg(*measures.grade_sums())
    )
    course_means = class_totals.groupBy("course_id").agg(
        measures.mean_of_grade_sums().alias("course_mean")
    )
    expected_grade = F.sum(F.col("course_mean") * F.col("graded_count")) / F.sum(
        "graded_count"
    )
    return (
        join_lookup(class_totals, course_means, "course_id")
        .filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(
            *measures.sum_columns("graded_count"),
            F.count("*").alias("course_count"),
            measures.mean_of_grade_sums(),
            expected_grade.alias("expected_grade"),
        )
    )


def class_ranks(star: Star) -> DataFrame:
    """Rank students within each course by their best grade. Ties share a rank."""
    graded_records = star["fact_academics"].filter(
        all_not_null("course_id", "student_id", "grade")
    )
    return skew.transform_in_sized_partitions(
        graded_records, ["course_id"], _rank_small_classes, _rank_large_classes
    )


def _rank_small_classes(graded_records: DataFrame) -> DataFrame:
    """Rank students directly. The aggregation and window share one shuffle on ``course_id``."""
    rank_window, course_window = _course_windows()
    return _best_grades(graded_records).withColumns(
        {
            "class_rank": F.rank().over(rank_window).cast("bigint"),
            "class_size": F.count("*").over(course_window),
        }
    )


def _rank_large_classes(graded_records: DataFrame) -> DataFrame:
    """Rank each course's distinct grades, then join the ranks back to its students.

    The grade's data type bounds the number of distinct values, regardless of class size.
    """
    rank_window, course_window = _course_windows()
    best_grades = _best_grades(graded_records)
    grade_ranks = (
        best_grades.groupBy("course_id", "best_grade")
        .count()
        .select(
            "course_id",
            "best_grade",
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias("class_rank"),
            F.sum("count").over(course_window).alias("class_size"),
        )
    )
    origin = graded_records.withColumnRenamed("grade", "best_grade")
    return join_lookup(
        best_grades, grade_ranks, ["course_id", "best_grade"], origin=origin
    )


def _best_grades(graded_records: DataFrame) -> DataFrame:
    return graded_records.groupBy("course_id", "student_id").agg(
        F.max("grade").alias("best_grade")
    )


def _course_windows() -> tuple[WindowSpec, WindowSpec]:
    rank_window = Window.partitionBy("course_id").orderBy(F.desc("best_grade"))
    return rank_window, rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return the share of each admission cohort with results in each year since admission.

    Students with an imputed admission year are excluded.
    """
    students = star["dim_student"].filter(is_not_true(F.col("year_repaired")))
    cohorts = students.groupBy("admission_year").agg(F.count("*").alias("cohort_size"))
    active_years = (
        star["fact_academics"]
        .transform(measures.with_dates, star)
        .select("student_id", "year")
        .distinct()
    )
    years_since = F.col("year") - F.col("admission_year")
    return (
        active_years.join(students, "student_id")
        .filter(years_since >= 0)
        .groupBy("admission_year", years_since.alias("years_since"))
        .agg(F.count("*").alias("active_students"))
        .join(cohorts, "admission_year")
        .withColumn("retention", F.col("active_students") / F.col("cohort_size"))
    )


def retake_outcomes(star: Star) -> DataFrame:
    """Count students who retook each course on a later date and average their grade change.

    Compares a student's best grades on their first and last attempt dates. ``recovered`` counts
    students who failed on the first date and passed on the last.
    """
    graded_records = star["fact_academics"].filter(
        all_not_null("course_id", "student_id", "grade")
    )
    attempts = measures.with_dates(graded_records, star).groupBy(
        "course_id", "student_id"
    )
    first_grade = F.col("first_grade")
    last_grade = F.col("last_grade")
    return (
        attempts.agg(
            F.min_by("grade", F.struct("date", -F.col("grade"))).alias("first_grade"),
            F.max_by("grade", F.struct("date", "grade")).alias("last_grade"),
            (F.max("date") > F.min("date")).alias("retook"),
        )
        .groupBy("course_id")
        .agg(
            F.count("*").alias("students"),
            F.count_if("retook").alias("retakers"),
            F.count_if(
                (first_grade < rules.PASS_MARK) & (last_grade >= rules.PASS_MARK)
            ).alias("recovered"),
            exact_mean(F.when(F.col("retook"), last_grade - first_grade)).alias(
                "avg_grade_change"
            ),
        )
    )


def attendance_effect(star: Star) -> DataFrame:
    """Return the correlation and regression slope of grade on attendance per program.

    Both are null if either grade or attendance has zero variance.
    """
    regression_cols = ("grade", "attendance_percent")
    both_vary = F.least(*(F.max(name) - F.min(name) for name in regression_cols)) > 0
    denominator = F.sqrt(F.regr_sxx(*regression_cols) * F.regr_syy(*regression_cols))
    return (
        star["fact_academics"]
        .filter(all_not_null(*regression_cols))
        .transform(
            join_lookup,
            star["dim_student"].select("student_id", "program"),
            "student_id",
        )
        .groupBy("program")
        .agg(
            F.count("*").alias("record_count"),
            F.when(both_vary, F.regr_sxy(*regression_cols) / denominator).alias(
                "correlation"
            ),
            F.when(
                both_vary, F.regr_sxy(*regression_cols) / F.regr_sxx(*regression_cols)
            ).alias("slope"),
        )
    )


def _records_and_fees() -> tuple[Column, Column]:
    return F.count("*").alias("record_count"), F.sum("fee_paid").alias("fees")


def _pass_rate() -> Column:
    return percentage(F.sum("pass_count"), F.sum("graded_count")).alias("pass_rate")

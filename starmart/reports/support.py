"""Report that ranks at-risk students and identifies the type of support they need."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.values import to_hundredths, all_not_null
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.scratch import keeps_only_result, materialize
from starmart.warehouse.star import Star

_EXACT_DECIMAL_TYPE = "decimal(19,0)"


@keeps_only_result
def support_list(star: Star) -> DataFrame:
    """Rank students with a failing mean grade within each program and semester.

    ``focus`` is ``attendance`` if the student's mean attendance is below the mean for failed
    results in that program and semester, and ``academic`` otherwise. Ties share a ``priority``.
    Ranks are computed over distinct mean grades, so no single task sorts a large program.
    """
    student_terms = materialize(_student_terms(star))
    totals_by_grade = student_terms.groupBy("peers", "avg_grade").agg(
        F.count("*").alias("students"),
        *measures.sum_columns("failed_attendance", "failures")
    )
    peer_window = Window.partitionBy("peers")
    peer_stats = totals_by_grade.select(
        "peers",
        "avg_grade",
        F.sum("failed_attendance").over(peer_window).alias("peer_total"),
        F.sum("failures").over(peer_window).alias("peer_count"),
        (
            F.sum("students").over(peer_window.orderBy("avg_grade")) - F.col("students")
        ).alias("needier"),
    )

    failing_terms = student_terms.filter(F.col("avg_grade") < rules.PASS_MARK)
    scaled_attendance = F.col("attendance").cast(_EXACT_DECIMAL_TYPE) * F.col(
        "peer_count"
    ).cast(_EXACT_DECIMAL_TYPE)
    scaled_peer_attendance = F.col("peer_total").cast(_EXACT_DECIMAL_TYPE) * F.col(
        "results"
    ).cast(_EXACT_DECIMAL_TYPE)
    return join_lookup(failing_terms, peer_stats, ["peers", "avg_grade"]).select(
        "student_id",
        "peers.semester",
        "peers.program",
        "avg_grade",
        (F.col("attendance") / (100 * F.col("results"))).alias("avg_attendance"),
        (F.col("peer_total") / (100 * F.col("peer_count"))).alias("peer_attendance"),
        F.when(scaled_attendance < scaled_peer_attendance, "attendance")
        .otherwise("academic")
        .alias("focus"),
        (F.col("needier") + 1).alias("priority"),
    )


def _student_terms(star: Star) -> DataFrame:
    """Aggregate each student's semesters with a failure. Attendance totals are in hundredths."""
    attendance = to_hundredths("attendance_percent")
    is_failed = ~measures.passed()
    student_terms = (
        star["fact_academics"]
        .filter(all_not_null("grade", "attendance_percent"))
        .transform(measures.with_dates, star)
        .groupBy("student_id", "semester")
        .agg(
            F.count("*").alias("results"),
            (F.sum(to_hundredths("grade")) / (100 * F.count("*"))).alias("avg_grade"),
            F.sum(attendance).alias("attendance"),
            F.count_if(is_failed).alias("failures"),
            F.sum(F.when(is_failed, attendance)).alias("failed_attendance"),
        )
        .filter(F.col("failures") > 0)
    )
    with_program = student_terms.join(
        star["dim_student"].select("student_id", "program"), "student_id"
    )
    return with_program.withColumn("peers", F.struct("program", "semester")).drop(
        "program", "semester"
    )

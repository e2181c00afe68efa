"""Test that task count scales with input size, even with few shuffle partitions configured."""

import pytest
from pyspark.sql import functions as F

from starmart.catalog import QUERIES
from starmart.crosscheck import build_crosscheck_sql
from starmart.reports import academics
from starmart.session import configured
from starmart.warehouse.star import Star
from tests.compare import assert_matches_sql
from tests.helpers import rows

ROWS_PER_TASK = 2_000


def make_scaled_down_conf(rows_per_task: int) -> dict[str, int]:
    return {
        "spark.sql.shuffle.partitions": 2,
        "spark.starmart.rowsPerTask": rows_per_task,
    }


def make_history_star(spark, num_records: int) -> Star:
    """Build a star with five courses per student and four students per course, graded 40/50/60/70."""
    academics_df = spark.range(num_records).selectExpr(
        "id div 5 AS student_id",
        "id div 20 * 5 + id % 5 AS course_id",
        "cast(40 + id div 5 % 4 * 10 AS decimal(5,2)) AS grade",
        "cast(100 AS decimal(10,2)) AS fee_paid",
    )
    courses_df = (
        spark.range(num_records // 4)
        .toDF("course_id")
        .withColumn("credit_hours", F.lit(3))
    )
    return Star(
        {"fact_academics": lambda _: academics_df, "dim_course": lambda _: courses_df}
    )


@pytest.mark.parametrize("records", [10_000, 60_000])
def test_transcript_task_size_stays_bounded_as_input_grows(
    spark, shuffled_rows_per_task, records
):
    with configured(spark, make_scaled_down_conf(ROWS_PER_TASK)):
        actual = rows(academics.transcripts(make_history_star(spark, records)))
    assert actual == [
        (student_id, 5, 5, 15 if student_id % 4 else 0, 40 + student_id % 4 * 10, 500)
        for student_id in range(records // 5)
    ]
    assert max(shuffled_rows_per_task()) < 1.25 * ROWS_PER_TASK


@pytest.mark.parametrize("records", [10_000, 60_000])
def test_class_rank_task_size_stays_bounded_as_input_grows(
    spark, shuffled_rows_per_task, records
):
    with configured(spark, make_scaled_down_conf(ROWS_PER_TASK)):
        actual = rows(academics.class_ranks(make_history_star(spark, records)))
    assert actual == [
        (
            course_id,
            course_id // 5 * 4 + student_idx,
            40 + student_idx * 10,
            4 - student_idx,
            4,
        )
        for course_id in range(records // 4)
        for student_idx in range(4)
    ]
    assert max(shuffled_rows_per_task()) < 1.25 * ROWS_PER_TASK


@pytest.mark.parametrize("name", ["student_transcript_summary", "course_class_ranks"])
def test_small_tasks_and_skew_handling_preserve_results(
    spark, awkward_dir, small_groups_are_hot, name
):
    with configured(spark, make_scaled_down_conf(2)):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), build_crosscheck_sql(name), awkward_dir
        )

"""Check that hot keys are spread across tasks when a third of each large input is one repeated row.

The session is scaled down to match the test data: broadcast joins, AQE partition coalescing and
AQE skew joins are disabled. Per-task shuffle read counts come from Spark's event log.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.catalog import QUERIES
from starmart.crosscheck import build_crosscheck_sql, find_crosscheck_files
from starmart.operators.skew import MIN_HOT_ROWS
from starmart.schemas import INPUTS
from starmart.session import configured
from tests.compare import assert_matches_sql

NUM_COPIES = 15_000
NUM_FILES = 16
FIXED_SIZE_INPUTS = ("raw_accounts", "raw_calendar", "department_docs")

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": NUM_FILES,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.enabled": False,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.minPartitionNum": NUM_FILES,
    MIN_HOT_ROWS: 5_000,
}

SKEW_PRONE_QUERIES = [
    "course_class_ranks",
    "department_performance",
    "department_scorecard",
    "dim_student_build",
    "duplicate_student_conflicts",
    "early_warning_model",
    "employee_change_history",
    "fact_academics_build",
    "fact_finance_build",
    "finance_year_reload",
    "foreign_key_audit",
    "repeat_payment_candidates",
    "standardized_features",
    "student_support_list",
    "student_transcript_summary",
    "top_instructors",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, larger_sample_dir) -> str:
    output_dir = tmp_path_factory.mktemp("skewed")
    rng = np.random.default_rng(1)
    for name in INPUTS:
        table = pq.read_table(Path(larger_sample_dir, f"{name}.parquet"))
        if name not in FIXED_SIZE_INPUTS:
            table = pa.concat_tables([table, table.drop_null().take([0] * NUM_COPIES)])
            table = table.take(rng.permutation(len(table)))
            if (first_column := table.column_names[0]) in ("src_seq", "record_id"):
                table = table.set_column(0, first_column, pa.array(range(len(table))))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(NUM_FILES):
            rows = table.take(np.arange(part, len(table), NUM_FILES))
            pq.write_table(rows, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", SKEW_PRONE_QUERIES)
def test_query_avoids_shuffle_skew(spark, skewed_dir, shuffled_rows_per_task, name):
    with configured(spark, SCALED_DOWN_CONF):
        result = QUERIES[name](spark, skewed_dir)
        if name in find_crosscheck_files():
            assert_matches_sql(result, build_crosscheck_sql(name), skewed_dir)
        else:
            assert result.collect()
    assert max(shuffled_rows_per_task()) < NUM_COPIES / 2


def test_skew_is_detected_in_naive_dimension_join(
    spark, skewed_dir, shuffled_rows_per_task
):
    with configured(spark, SCALED_DOWN_CONF):
        records = spark.read.parquet(f"{skewed_dir}/academic_records.parquet")
        records.join(
            QUERIES["dim_course_build"](spark, skewed_dir), "course_id"
        ).collect()
    assert max(shuffled_rows_per_task()) >= NUM_COPIES

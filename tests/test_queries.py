"""Test every catalog query on sample, edge-case and empty inputs."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starmart.catalog import QUERIES
from starmart.crosscheck import build_crosscheck_sql, find_crosscheck_files
from starmart.scratch import shared_folder
from tests.compare import assert_matches_sql
from tests.helpers import get_physical_plan

QUERIES_WITH_SQL = list(find_crosscheck_files())
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

QUERIES_MATERIALIZING_INTERMEDIATES = [
    "duplicate_student_conflicts",
    "early_warning_calibration",
    "instructor_grading_gap",
    "pass_prediction",
    "student_segmentation",
    "top_instructors",
]

QUERIES_SPLITTING_HOT_GROUPS = [
    "course_class_ranks",
    "employee_change_history",
    "repeat_payment_candidates",
    "student_transcript_summary",
]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes, including intermediates."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_crosscheck_sql(spark, request, name, inputs):
    data_dir = request.getfixturevalue(inputs)
    captured_plans = (
        request.getfixturevalue("written_plans") if inputs == "sample_dir" else []
    )
    result = QUERIES[name](spark, data_dir)
    plan_text = "".join([*captured_plans, get_physical_plan(result)])
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan_text
    assert_matches_sql(result, build_crosscheck_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_SPLITTING_HOT_GROUPS)
def test_splitting_hot_groups_preserves_results(
    spark, awkward_dir, small_groups_are_hot, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), build_crosscheck_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_schema_is_stable_on_edge_case_and_empty_inputs(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result, empty_input_result = (
        QUERIES[name](spark, path) for path in (awkward_dir, empty_dir)
    )
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(edge_case_result.collect()) >= max(len(empty_input_result.collect()), 1)


@pytest.mark.parametrize("name", QUERIES_MATERIALIZING_INTERMEDIATES)
def test_query_cleans_up_intermediate_tables(spark, awkward_dir, name):
    scratch_dir = Path(shared_folder(spark))
    existing_tables = set(scratch_dir.glob("table-*"))
    result = QUERIES[name](spark, awkward_dir)
    new_tables = {
        table_dir.name
        for table_dir in set(scratch_dir.glob("table-*")) - existing_tables
    }
    assert new_tables == {Path(path).parent.name for path in result.inputFiles()}


def test_docs_list_every_query_with_its_docstring():
    listing = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in listing

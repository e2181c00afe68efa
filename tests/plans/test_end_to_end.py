from dataclasses import replace

import pytest

from starmart.crosscheck import build_crosscheck_sql
from starmart.plans.analyses import ANALYSES
from starmart.plans.end_to_end import EndToEndRun
from starmart.settings import Settings
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions
from tests.compare import assert_matches_sql
from tests.helpers import collect_as_dict, rows


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    job = EndToEndRun(Staging(spark, sample_dir), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(ANALYSES, "prediction", raise_interrupted)
        job.run()
    with pytest.raises(ValueError, match="was started with"):
        replace(job, settings=Settings(seed=1)).run()

    summary_df = job.run()
    assert set(rows(summary_df.filter("NOT reused"), "stage")) == {("prediction",)}
    assert len(Versions(spark, str(tmp_path / "warehouse")).published()) == 1

    table_counts_df = summary_df.filter("stage = 'refresh'").selectExpr(
        "output AS table_name", "row_count"
    )
    assert_matches_sql(
        table_counts_df, build_crosscheck_sql("warehouse_full_refresh"), sample_dir
    )
    output_counts = collect_as_dict(summary_df, "output", "row_count")
    assert len(output_counts) == 3 + 10 + 10 + 7
    assert all(output_counts.values())


def test_empty_source_loads_no_stale_rows_and_missing_source_is_reported(
    stage, database, tmp_path
):
    staging = stage()
    database.append("raw_students", staging["raw_students"].limit(0))
    summary_df = EndToEndRun(
        staging, str(tmp_path), database=database, target=database
    ).run()
    extracted_counts = collect_as_dict(
        summary_df.filter("stage = 'extract_tables'"), "output", "row_count"
    )
    fallback_label = "raw_employees (staged, as the source lacks raw_employees)"
    assert extracted_counts == {"raw_students": 0, fallback_label: 2}
    assert [database.count(name) for name in ("dim_student", "dim_employee")] == [0, 2]

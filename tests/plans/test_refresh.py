from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from starmart.crosscheck import build_crosscheck_sql
from starmart.operators.constraints import ConstraintError
from starmart.plans import refresh
from starmart.schemas import DIMENSIONS, SOURCE_OF, WAREHOUSE, MissingColumnError
from starmart.scratch import shared_folder
from starmart.settings import Settings
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions
from starmart.warehouse import dimensions
from starmart.warehouse.star import read_published_star
from tests.compare import assert_matches_sql
from tests.helpers import collect_as_dict, rows
from tests.inputs import make_posting


def test_published_tables_match_individual_builds(spark, awkward_dir, tmp_path):
    refresh.refresh_warehouse(Staging(spark, awkward_dir), str(tmp_path))
    star = read_published_star(spark, str(tmp_path))
    version_dir = Versions(spark, str(tmp_path)).current()
    for name in WAREHOUSE:
        assert not star[name].isEmpty()
        assert_matches_sql(
            star[name].drop("created_ts"),
            build_crosscheck_sql(f"{name}_build"),
            awkward_dir,
        )
    rejected_df = refresh.read_quarantine(spark, version_dir).drop("event")
    assert_matches_sql(
        rejected_df, build_crosscheck_sql("fact_feed_rejects"), awkward_dir
    )

    [(load_time,)] = set(rows(star["fact_academics"], "created_ts"))
    assert load_time is not None


def test_csv_exports_produce_same_facts_as_parquet(spark, sample_dir, tmp_path):
    for name, source in SOURCE_OF.items():
        table = pq.read_table(Path(sample_dir, f"{source}.parquet"))
        if name in DIMENSIONS:
            csv.write_csv(table.drop_columns("src_seq"), tmp_path / f"{name}.csv")
        else:
            csv.write_csv(table, tmp_path / f"{source}.csv")

    warehouse_dir = str(tmp_path / "warehouse")
    counts_df = refresh.refresh_warehouse(Staging(spark, str(tmp_path)), warehouse_dir)
    assert_matches_sql(
        counts_df, build_crosscheck_sql("warehouse_full_refresh"), sample_dir
    )
    for name in ("fact_academics", "fact_hr_metrics"):
        fact_df = read_published_star(spark, warehouse_dir)[name].drop("created_ts")
        assert_matches_sql(fact_df, build_crosscheck_sql(f"{name}_build"), sample_dir)


def test_refresh_accepts_uppercase_headers_and_configured_date_formats_but_requires_key(
    spark, stage, tmp_path
):
    def refresh_with(students_path: Path) -> None:
        staging = stage().with_locations({"raw_students": str(students_path)})
        date_formats = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
        refresh.refresh_warehouse(
            staging, warehouse_dir, Settings(date_forms=date_formats)
        )

    warehouse_dir = str(tmp_path / "warehouse")
    csv_path = tmp_path / "students.csv"
    csv_path.write_text("STUDENT_ID,BIRTH_DATE\n1,2005-05-05 00:00:00\n")
    refresh_with(csv_path)
    csv_path.write_text("ID,BIRTH_DATE\n1,2005-05-05 00:00:00\n")
    pq.write_table(pa.table({"id": [1]}), tmp_path / "students.parquet")
    for missing_key_path in (csv_path, tmp_path / "students.parquet"):
        with pytest.raises(MissingColumnError, match="student_id"):
            refresh_with(missing_key_path)
    assert rows(
        read_published_star(spark, warehouse_dir)["fact_academics"], "student_id"
    ) == [(1,)]


def test_oversized_value_is_reported_and_not_truncated(spark, stage, tmp_path):
    staging = stage(raw_vendors=[{"vendor_id": 1, "phone": "0" * 21}])
    refresh.refresh_warehouse(staging, str(tmp_path))
    assert rows(read_published_star(spark, str(tmp_path))["dim_vendor"], "phone") == [
        ("0" * 21,)
    ]
    report_path = (
        f"{Versions(spark, str(tmp_path)).current()}/{refresh.OVERSIZED_VALUES}"
    )
    assert rows(spark.read.parquet(report_path)) == [
        ("dim_vendor", 1, "phone", "length")
    ]


def test_refresh_cleans_up_shared_scratch_directory(spark, stage, tmp_path):
    scratch_dir = Path(shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    refresh.refresh_warehouse(stage(), str(tmp_path))
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    ("step", "damage", "message"),
    [
        ("cleanse_vendors", lambda df: df.unionByName(df), "primary keys"),
        (
            "repair_employees",
            lambda df: df.replace(1, 77, "department_id"),
            "foreign keys",
        ),
    ],
)
def test_key_violation_keeps_previous_version_until_successful_rerun(
    spark, stage, tmp_path, monkeypatch, step, damage, message
):
    warehouse_dir = str(tmp_path)
    new_staging = stage(postings=[make_posting(8), make_posting(9)])

    def get_record_ids_by_posting() -> dict:
        return collect_as_dict(
            read_published_star(spark, warehouse_dir)["fact_finance"],
            "posting_id",
            "record_id",
        )

    refresh.refresh_warehouse(stage(), warehouse_dir)
    original_step = getattr(dimensions, step)
    with monkeypatch.context() as patch, pytest.raises(ConstraintError, match=message):
        patch.setattr(dimensions, step, lambda *inputs: damage(original_step(*inputs)))
        refresh.refresh_warehouse(new_staging, warehouse_dir)
    assert get_record_ids_by_posting() == {1: 1}

    refresh.refresh_warehouse(new_staging, warehouse_dir)
    assert get_record_ids_by_posting() == {8: 1, 9: 2}

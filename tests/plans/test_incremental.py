from pathlib import Path

import pytest

from starmart.crosscheck import build_crosscheck_sql
from starmart.operators.merge import split_into_batches
from starmart.plans import incremental
from starmart.sources.staging import Staging
from starmart.warehouse.star import cleansed_star
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import rows
from tests.inputs import make_posting


@pytest.mark.parametrize(
    ("kind", "source", "order", "query"),
    [
        (
            incremental.CurrentStudents,
            "raw_students",
            "src_seq",
            "student_dimension_upsert",
        ),
        (
            incremental.EmployeeHistory,
            "raw_employees",
            "src_seq",
            "employee_change_history",
        ),
        (
            incremental.CourseSummary,
            "academic_records",
            "record_id",
            "course_summary_merge",
        ),
    ],
)
def test_merge_result_is_independent_of_batching_replays_and_restarts(
    spark, awkward_dir, tmp_path, kind, source, order, query
):
    source_df = Staging(spark, awkward_dir)[source]
    first, second, third = split_into_batches(source_df, order, 3)
    for batch in (
        first,
        first,
        second,
        source_df.limit(0),
        second.unionByName(third),
        first,
    ):
        kind(spark, str(tmp_path)).merge(batch)

    columns = run_sql(build_crosscheck_sql(query), awkward_dir).column_names
    merged_df = kind(spark, str(tmp_path)).read().select(columns)
    assert_matches_sql(merged_df, build_crosscheck_sql(query), awkward_dir)


def test_merge_accepts_late_batch_but_rejects_new_records_in_merged_range(
    spark, stage, tmp_path
):
    def merge_and_count(*ids: int) -> int:
        records = [{"record_id": record_id, "course_id": 1} for record_id in ids]
        summary = incremental.CourseSummary(spark, str(tmp_path))
        summary.merge(stage(academic_records=records)["academic_records"])
        return summary.read().first().record_count

    assert [
        merge_and_count(20, 29),
        merge_and_count(1, 5),
        merge_and_count(5, 10, 20),
        merge_and_count(10),
    ] == [2, 4, 5, 5]
    with pytest.raises(ValueError, match="adds records"):
        merge_and_count(1, 5, 10, 20, 25, 29)


def test_ledger_continues_id_sequence_and_deduplicates_postings(spark, stage, tmp_path):
    def append_postings(
        *postings: dict, vendor_ids: tuple = (1,)
    ) -> incremental.FinanceLedger:
        staging = stage(
            postings=postings,
            raw_vendors=[{"vendor_id": vendor_id} for vendor_id in vendor_ids],
            finance_records=[{"record_id": 40}, {"record_id": 7}],
        )
        ledger = incremental.FinanceLedger(spark, str(tmp_path))
        ledger.start_from(staging["finance_records"])
        ledger.append(staging["postings"], cleansed_star(staging))
        return ledger

    initial_postings = [
        make_posting(9),
        make_posting(5),
        make_posting(5),
        make_posting(6, vendor_id=2),
    ]
    append_postings(*initial_postings)
    append_postings(*initial_postings)
    ledger = append_postings(*initial_postings, make_posting(1), vendor_ids=(1, 2))
    expected_ids = [(7, None), (40, None), (41, 5), (42, 9), (43, 1), (44, 6)]
    assert rows(ledger.facts.read(), "record_id", "posting_id") == expected_ids
    assert rows(ledger.quarantine.read(), "event_id", "reason") == [(6, "vendor")]


def test_reload_year_leaves_other_partitions_unchanged(spark, stage, tmp_path):
    def make_finance_df(*entries: tuple):
        rows = [
            {"date_key": date_key, "amount": amount} for date_key, amount in entries
        ]
        return stage(finance_records=rows)["finance_records"]

    def get_other_partition_mtimes() -> dict[Path, int]:
        files = (
            path
            for path in tmp_path.glob("*/*.parquet")
            if path.parent.name != "year=2025"
        )
        return {path: path.stat().st_mtime_ns for path in files}

    table = incremental.FinanceByYear(
        spark, str(tmp_path), cleansed_star(stage())["dim_date"]
    )
    table.load(
        make_finance_df((20190701, 1), (20250314, 2), (20250314, 4), (None, None))
    )
    mtimes_before = get_other_partition_mtimes()
    other_totals = [(None, 1, None), (2019, 1, 1)]

    table.reload_year(make_finance_df((20190701, 8), (20250314, 16)), 2025)
    assert rows(table.yearly_totals()) == [*other_totals, (2025, 1, 16)]
    table.reload_year(make_finance_df(), 2025)
    assert rows(table.yearly_totals()) == other_totals
    assert get_other_partition_mtimes() == mtimes_before and len(mtimes_before) == 2

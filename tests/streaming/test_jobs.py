"""Test streaming jobs across micro-batches, including recovery from a crash just before a commit."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest

from starmart.crosscheck import build_crosscheck_sql
from starmart.sources.staging import Staging
from starmart.streaming import jobs
from starmart.warehouse.star import cleansed_star
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import rows
from tests.inputs import (
    add_input_file,
    generate_edge_case_inputs,
    make_posting,
    make_minimal_inputs,
)

JOBS = {
    "stream_finance_fact_ingest": ("postings", jobs.FinanceIngest, True),
    "stream_monthly_revenue_expense": ("finance_records", jobs.MonthlyTotals, True),
    "stream_daily_enrolments": ("enrolments", jobs.DailyEnrolments, False),
    "stream_latest_review": ("staff_reviews", jobs.LatestReviews, False),
}


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(
    job_factory: Callable, staging: Staging, feed: str, events: list[dict]
):
    for file_idx in (0, 1):
        add_input_file(staging.folder, feed, events[file_idx::3])
    job_factory().catch_up(staging.stream(feed, max_files_per_batch=1))
    delete_last_commit(Path(job_factory().folder))
    add_input_file(staging.folder, feed, events[2::3])
    return job_factory().catch_up(staging.stream(feed, max_files_per_batch=1))


@pytest.mark.parametrize("query", JOBS)
def test_output_is_exactly_once_across_restart(
    spark, stage, awkward_dir, tmp_path, query
):
    feed, job_cls, needs_master_data = JOBS[query]
    staging = stage(**generate_edge_case_inputs() | {feed: []})
    master_data = [cleansed_star(staging)] if needs_master_data else []
    output_df = run_with_restart(
        lambda: job_cls(spark, str(tmp_path), *master_data),
        staging,
        feed,
        generate_edge_case_inputs()[feed],
    )
    columns = run_sql(build_crosscheck_sql(query), awkward_dir).column_names
    assert_matches_sql(
        output_df.select(columns), build_crosscheck_sql(query), awkward_dir
    )


def test_running_ingest_assigns_ids_to_new_facts_and_quarantines_rejects_once(
    spark, stage, tmp_path
):
    staging = stage()
    job = jobs.FinanceIngest(spark, str(tmp_path), cleansed_star(staging))
    streaming_query = job.start(staging.stream("postings"), every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        add_input_file(
            staging.folder,
            "postings",
            [make_posting(0), *make_minimal_inputs()["postings"]],
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert rows(job.read(), "record_id", "posting_id") == [(1, 1), (2, 0)]
    assert rows(job.ledger.quarantine.read(), "event_id", "reason") == [(2, "period")]


def test_anomaly_alerts_use_saved_model_trained_on_prior_years(spark, stage, tmp_path):
    def make_expenses(date_key: int, amounts: list, first_id: int) -> list[dict]:
        return [
            {
                "record_id": n,
                "date_key": date_key,
                "transaction_type": "Expense",
                "amount": amount,
            }
            for n, amount in enumerate(amounts, first_id)
        ]

    def make_job() -> jobs.AnomalyAlerts:
        return jobs.AnomalyAlerts(
            spark, str(tmp_path), cleansed_star(staging), first_year=2025
        )

    rng = random.Random(1)
    training_records = make_expenses(
        20190701, [rng.gauss(100, 10) for _ in range(600)], first_id=-600
    )
    staging = stage(
        finance_records=training_records
        + make_expenses(20250314, [5_000] * 600, first_id=0)
    )
    with pytest.raises(FileNotFoundError):
        make_job().start(staging.stream("finance_records"))
    make_job().train(staging["finance_records"], seed=42)

    new_records = make_expenses(20250314, [100, 5_000] * 6, first_id=600)
    alerts = rows(run_with_restart(make_job, staging, "finance_records", new_records))
    expected_flags = [True] * 600 + [False, True] * 6
    assert [(record_id, flagged) for record_id, _, flagged in alerts] == list(
        enumerate(expected_flags)
    )
    assert len({score for _, score, _ in alerts}) == 2

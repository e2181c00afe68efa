from datetime import date
from decimal import Decimal

import pytest

from starmart.plans.refresh import build_facts, read_quarantine
from starmart.plans.restatements import (
    DATED_FACTS,
    as_of_restatements,
    compare_versions,
)
from starmart.session import configured
from starmart.settings import DEFAULTS, Settings
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions
from starmart.warehouse.star import read_stored_star
from tests.helpers import rows
from tests.inputs import make_enrolment, make_records, make_review

EARLIER_DATE = date(2024, 12, 31)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_as_of_date_affects_age_tenure_and_review_window(spark, stage, tmp_path):
    birth_dates = "2009-06-01", "1999-06-01", "1964-06-01", "2003-06-01"
    calendar_rows = (20250314, "2025-03-14"), (1, "2023-03-01")
    staging = stage(
        raw_calendar=make_records("date_key calendar_date", *calendar_rows),
        raw_students=make_records("student_id birth_date", *enumerate(birth_dates, 1)),
        raw_employees=make_records(
            "employee_id hire_date", (1, None), (2, "2020-06-01")
        ),
        enrolments=[make_enrolment(i, student_id=i) for i in (1, 2, 3, 4)],
        staff_reviews=[
            make_review(1, date_key=1),
            make_review(2),
            make_review(3, base_rating=None),
        ],
    )
    assert rows(as_of_restatements(staging, str(tmp_path), date(2024, 12, 31))) == [
        ("fact_academics", 1, "added", None, 70),
        ("fact_academics", 2, "restated", 70, 73),
        ("fact_academics", 3, "removed", 73, None),
        ("fact_hr_metrics", 1, "removed", 3, None),
        ("fact_hr_metrics", 2, "restated", 3, Decimal("3.3")),
    ]
    old_star, _ = (
        read_stored_star(spark, version_dir)
        for version_dir in Versions(spark, str(tmp_path)).published()
    )
    assert rows(compare_versions(old_star, old_star, DATED_FACTS)) == []


def test_feed_scans_are_reused_across_versions(spark, stage, tmp_path, rows_read):
    num_rows = 5_000
    staging = stage(enrolments=[make_enrolment(i) for i in range(num_rows)])
    with configured(spark, NO_BROADCAST_CONF):
        as_of_restatements(staging, str(tmp_path), EARLIER_DATE)
    # One scan each for hot keys, ranges and joins, plus one to write each of the two versions.
    assert rows_read() // num_rows == 5


def test_join_shuffles_are_reused_across_versions(spark, stage, tmp_path, task_metrics):
    num_rows = 5_000
    staging = stage(enrolments=[make_enrolment(i) for i in range(num_rows)])
    with configured(spark, NO_BROADCAST_CONF):
        as_of_restatements(staging, str(tmp_path), EARLIER_DATE)
    shuffle_write_counts = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics()
    ]
    # One shuffle for each of the four dimension joins, plus one per version to assign record IDs.
    assert sum(shuffle_write_counts) // num_rows == 6


@pytest.mark.usefixtures("small_groups_are_hot")
def test_multi_version_build_matches_separate_builds(spark, awkward_dir, tmp_path):
    def collect_version(version_dir: str) -> list[list[tuple]]:
        fact_dfs = [
            read_stored_star(spark, version_dir)[name].drop("created_ts")
            for name in DATED_FACTS
        ]
        rejected_df = read_quarantine(
            spark, version_dir, ["enrolments", "staff_reviews"]
        )
        return [rows(df) for df in (*fact_dfs, rejected_df)]

    staging = Staging(spark, awkward_dir)
    path = str(tmp_path)
    for as_of in (EARLIER_DATE, DEFAULTS.as_of):
        build_facts(staging, DATED_FACTS, path, Settings(as_of=as_of))
    with configured(spark, NO_BROADCAST_CONF):
        build_facts(staging, DATED_FACTS, path, earlier=[EARLIER_DATE])
    old_version, new_version, *combined_build = map(
        collect_version, Versions(spark, path).published()
    )
    assert old_version != new_version
    assert combined_build == [old_version, new_version]

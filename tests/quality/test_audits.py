from datetime import timedelta

from starmart.quality import queries
from tests.helpers import rows
from tests.inputs import DEFAULT_TIMESTAMP, add_input_file, make_posting


def test_valid_inputs_produce_no_violations(spark, stage):
    input_dir = stage().folder
    for audit in (
        queries.primary_key_audit,
        queries.foreign_key_audit,
        queries.domain_audit,
    ):
        assert rows(audit(spark, input_dir)) == []


def test_inventory_distinguishes_missing_from_empty_inputs(spark, tmp_path):
    add_input_file(tmp_path, "postings", [make_posting(1)])
    add_input_file(tmp_path, "raw_vendors", [])
    inventory = {
        name: stats
        for name, *stats in rows(queries.input_inventory(spark, str(tmp_path)))
    }
    assert len(inventory) == 13
    assert inventory["postings"] == [True, 1]
    assert inventory["raw_vendors"] == [True, 0]
    assert inventory["raw_students"] == [False, None]


def test_primary_key_audit_flags_single_null_key_and_exact_duplicates(spark, stage):
    input_dir = stage(
        raw_vendors=[{"vendor_id": 1}, {}], postings=[make_posting(4)] * 3
    ).folder
    violations = rows(queries.primary_key_audit(spark, input_dir))
    assert violations == [("postings", 4, 3), ("raw_vendors", None, 1)]


def test_foreign_key_must_exist_in_referenced_table(spark, stage):
    records = [{"vendor_id": 2, "account_id": 2}] * 2 + [{"department_id": 3}]
    assert rows(
        queries.foreign_key_audit(spark, stage(finance_records=records).folder)
    ) == [
        ("finance_records", "department_id", 3, 1),
        ("finance_records", "vendor_id", 2, 2),
    ]


def test_domain_audit_checks_length_in_code_points_and_precision_after_rounding(
    spark, stage
):
    staging = stage(
        raw_students=[{"gender": "😀" * 10}, {"gender": "x" * 10 + " "}],
        raw_employees=[{"salary": "99999999.994"}, {"salary": "99999999.995"}],
        finance_records=[{"transaction_type": "revenue"}, {}],
    )
    assert rows(queries.domain_audit(spark, staging.folder)) == [
        ("finance_records", 1, "transaction_type", "enum"),
        ("raw_employees", 2, "salary", "number"),
        ("raw_students", 2, "gender", "length"),
    ]


def test_duplicate_conflicts_count_null_as_distinct_value(spark, stage):
    students = [{"student_id": 1, "city": city} for city in ("Ash", None, "Ash", "")]
    input_dir = stage(raw_students=students + [{"student_id": 2}] * 2).folder
    assert rows(queries.duplicate_student_conflicts(spark, input_dir)) == [
        (1, "city", 3, 4)
    ]


def test_vendor_matching_ignores_case_and_punctuation_and_skips_empty_names(
    spark, stage
):
    names = ["Acme, LLC", " acme llc", "Acme 2", "...", "", None, None]
    vendors = [
        {"vendor_id": vendor_id, "vendor_name": name}
        for vendor_id, name in enumerate(names, 1)
    ]
    candidates_df = queries.duplicate_vendor_candidates(
        spark, stage(raw_vendors=vendors).folder
    )
    assert rows(candidates_df) == [(1, "Acme, Llc", 1, 2), (2, "Acme Llc", 1, 2)]


def test_event_is_late_after_seven_days_and_counted_once(spark, stage):
    delayed_postings = [
        make_posting(days, recorded_at=DEFAULT_TIMESTAMP + timedelta(days))
        for days in (7, 8, 8)
    ]
    health_df = queries.feed_delivery_health(
        spark, stage(postings=delayed_postings).folder
    )
    assert ("postings", 2025, 3, 3, 2, 1, 8) in rows(health_df)

import pytest
from starmart.plans.report_bundle import store_reports
from starmart.warehouse.star import Star, build_history_star
from tests.helpers import rows


def test_runs_only_selected_report_groups_once_each(spark, stage, tmp_path):
    students_df = build_history_star(stage())["dim_student"]
    student_only_star = Star({"dim_student": lambda _: students_df})
    assert rows(store_reports(spark, student_only_star, [], str(tmp_path))) == []
    assert rows(
        store_reports(spark, student_only_star, ["student_demo"] * 2, str(tmp_path))
    ) == [
        ("gender_distribution", "student_demo", 3, 1),
        ("top_programs", "student_demo", 4, 2),
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "gender_distribution",
        "top_programs",
    }
    with pytest.raises(ValueError, match="unknown report groups"):
        store_reports(spark, student_only_star, ["students"], str(tmp_path))

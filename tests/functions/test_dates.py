from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.session import create_local_df
from tests.helpers import evaluate_expression, rows

TODAY = date(2025, 12, 31)


def test_age_counts_completed_years(spark):
    birth_dates = [
        date(2009, 12, 31),
        date(2010, 1, 1),
        date(1964, 12, 31),
        date(1964, 12, 30),
        None,
    ]
    assert evaluate_expression(
        spark, dates.age_years("value", TODAY), birth_dates, "date"
    ) == [16, 15, 60, 61, 0]


def test_tenure_has_one_decimal_and_may_be_negative(spark):
    hire_dates = [date(2020, 12, 12), date(2020, 12, 13), date(2027, 1, 1), None]
    tenures = evaluate_expression(
        spark, dates.tenure_years("value", TODAY), hire_dates, "date"
    )
    assert tenures == [Decimal("5.1"), 5, -1, 0]


def test_semesters_span_four_months(spark):
    inputs = [date(2024, month, 1) for month in (4, 5, 8, 9)] + [None]
    expected = ["Spring 2024", "Summer 2024", "Summer 2024", "Fall 2024", None]
    assert (
        evaluate_expression(spark, dates.semester("value"), inputs, "date") == expected
    )


def test_is_weekend_is_false_for_null_date(spark):
    parts = dates.calendar_parts("value")
    inputs = [date(2025, 3, 14), date(2025, 3, 15), None]
    actual = evaluate_expression(
        spark, F.struct(parts["weekday"], parts["is_weekend"]), inputs, "date"
    )
    assert actual == [("Friday", False), ("Saturday", True), (None, False)]


def test_coerce_date_columns_matches_by_name_and_truncates_time(spark):
    end_of_day = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    ddl = "date string, hire_date string, created_at timestamp, update string"
    df = create_local_df(
        spark, [("2024-05-06 23:00:00", "soon", end_of_day, "2024-05-06")], ddl
    )
    assert rows(dates.coerce_date_columns(df)) == [
        (date(2024, 5, 6), None, date(1969, 12, 31), "2024-05-06")
    ]

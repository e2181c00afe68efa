from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import parsing
from tests.helpers import evaluate_expression

CASES = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29\n", ""]
        ),
    },
    "decimal(10,2)": {
        "2.675": Decimal("2.68"),
        "-0.125": Decimal("-0.13"),
        "007": Decimal(7),
        "1." + "0" * 60 + "9": Decimal(1),
        **dict.fromkeys(
            ["99999999.995", "1e3", "52,300.00", ".5", "5.", "+5", " 5", "٣"]
        ),
    },
    "bigint": {
        "36.0": 36,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(["36.5", "9" * 20, "x"]),
    },
    "boolean": {
        "1": True,
        "tRUE": True,
        "0": False,
        "False": False,
        "yes": None,
        "1 ": None,
    },
}


@pytest.mark.parametrize("kind", CASES)
def test_parse_as_is_strict_and_returns_null_for_invalid_input(spark, kind):
    cases = CASES[kind] | {None: None}
    parsed = evaluate_expression(
        spark, parsing.parse_as(F.col("value"), kind), list(cases)
    )
    assert dict(zip(cases, parsed)) == cases


def test_parse_date_accepts_custom_format(spark):
    parsed = parsing.parse_date(F.col("value"), "dd/MM/yyyy")
    assert evaluate_expression(spark, parsed, ["17/04/2001", "2001-04-17"]) == [
        date(2001, 4, 17),
        None,
    ]


def test_parse_date_uses_first_format_yielding_valid_datetime(spark):
    cases = {
        "04/05/2001": date(2001, 4, 5),
        "\u00a017/04/2001\n": date(2001, 4, 17),
        "2024-09-29 02:30:00": date(2024, 9, 29),
        **dict.fromkeys(
            ["4/5/2001", "30/02/2001", "01/01/0000", "2001-04-17 24:00:00", None]
        ),
    }
    parsed = parsing.parse_date(
        F.col("value"), "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "dd/MM/yyyy"
    )
    assert dict(zip(cases, evaluate_expression(spark, parsed, list(cases)))) == cases
    with pytest.raises(ValueError, match="needs yyyy"):
        parsing.parse_date(F.col("value"), "dd MMM yy")


def test_parse_timestamp_defaults_to_utc(spark):
    inputs = ["1970-01-02", "1970-01-01 00:01:00", "1970-01-01T02:00:00+02:00", "noon"]
    epoch_seconds = F.unix_seconds(parsing.parse_timestamp(F.col("value")))
    assert evaluate_expression(spark, epoch_seconds, inputs) == [86_400, 60, 0, None]

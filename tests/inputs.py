"""Builders for staged test inputs. All names and values are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schemas import INPUTS

DEFAULT_TIMESTAMP = datetime(2025, 3, 14, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from rows that may omit columns. Decimals may be ints or floats."""
    table = INPUTS[name]
    rows_with_defaults = [
        {
            "src_seq": seq,
            "record_id": seq,
            "doc_id": f"doc-{seq}",
            "recorded_at": DEFAULT_TIMESTAMP,
        }
        | row
        for seq, row in enumerate(rows, 1)
    ]

    def build_column(column_name: str, dtype: str) -> pa.Array:
        values = [row.get(column_name) for row in rows_with_defaults]
        if dtype in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[dtype])
        precision = int(dtype.removeprefix("decimal(").partition(",")[0])
        decimals = [
            None if value is None else Decimal(f"{value:.2f}") for value in values
        ]
        return pa.array(decimals, pa.decimal128(precision, 2))

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def add_input_file(data_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Add a Parquet part file to an input atomically, as streaming file sources require."""
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(make_arrow_table(name, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{part_number:03d}.parquet")


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all thirteen input tables, leaving any that are not provided empty."""
    for name in INPUTS:
        add_input_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown inputs: {list(tables)}"
    return str(data_dir)


def make_records(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names, value tuples and shared defaults."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def make_enrolment(event_id: int, **overrides) -> dict:
    """Build an enrolment whose defaults are valid against ``make_minimal_inputs``."""
    keys = {"date_key": 20250314, "student_id": 1, "course_id": 1, "employee_id": 1}
    return {
        "enrolment_id": event_id,
        **keys,
        "base_grade": 70,
        "attendance_delta": 5,
    } | overrides


def make_review(event_id: int, **overrides) -> dict:
    """Build a review whose defaults are valid against ``make_minimal_inputs``."""
    return {
        "review_id": event_id,
        "date_key": 20250314,
        "employee_id": 2,
        "base_rating": 3,
    } | overrides


def make_posting(event_id: int, **overrides) -> dict:
    """Build a posting whose defaults are valid against ``make_minimal_inputs``."""
    keys = {"date_key": 20250314, "account_id": 1, "department_id": 1, "vendor_id": 1}
    return {
        "posting_id": event_id,
        **keys,
        "base_amount": 100,
        "reference_no": 12345,
    } | overrides


def make_minimal_inputs() -> dict[str, list[dict]]:
    """Return valid master data plus one accepted and one rejected event per feed."""
    return {
        "raw_calendar": [
            {"date_key": 20250314, "calendar_date": "2025-03-14"},
            {"date_key": 20190701, "calendar_date": "2019-07-01"},
        ],
        "department_docs": [
            {
                "department_id": 1,
                "department_name": "Physics",
                "manager_id": 1,
                "budget": 1000,
            },
            {"department_id": 2, "department_name": " Finance\t", "budget": 500},
        ],
        "raw_students": [
            {
                "student_id": 1,
                "birth_date": "2005-05-05",
                "admission_year": 2023,
                "program": "BA",
            },
            {
                "student_id": 2,
                "birth_date": "1990-01-01",
                "admission_year": 2024,
                "program": "MA",
            },
        ],
        "raw_employees": [
            {
                "employee_id": 1,
                "job_title": "Professor",
                "salary": "100000",
                "hire_date": "2010-01-01",
                "department_id": 1,
            },
            {
                "employee_id": 2,
                "job_title": "IT Support",
                "salary": "50000",
                "hire_date": "2024-01-01",
                "department_id": 2,
            },
        ],
        "raw_courses": [
            {"course_id": 1, "course_code": "ph201", "credit_hours": 3},
            {"course_id": 2, "course_code": "PH101", "credit_hours": 2},
            {"course_id": 3, "course_code": "PH400", "credit_hours": 4},
        ],
        "raw_accounts": [
            {"account_id": 1, "account_type": "Expense", "category": "Rent"},
            {"account_id": 2, "account_type": "Asset", "category": "Grants"},
        ],
        "raw_vendors": [{"vendor_id": 1, "vendor_name": " ACME LLC"}],
        "enrolments": [make_enrolment(1), make_enrolment(2, student_id=99)],
        "staff_reviews": [make_review(1), make_review(2, employee_id=None)],
        "postings": [make_posting(1), make_posting(2, date_key=20190701)],
    }


def generate_edge_case_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate inputs by sampling malformed and boundary values, with random nulls throughout."""
    rng = random.Random(seed)
    ids = [*range(-1, 25), *[3] * 12, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
    low_cardinality_ids = [0, 1, 1, 1, 2, 3, 4, 5, 2**40]
    texts = [
        *(
            "ann",
            " o'NEIL\t",
            "MARY-lou  lee",
            "élodie",
            "иван",
            "王 wei",
            "24h LLC",
            "",
            " ",
        ),
        *(
            'say "hi", then\nleave',
            "two\r\nlines",
            "back\\slash",
            "\u00a0Ann\u2003",
            "x" * 300,
        ),
    ]
    valid_dates = [
        *(
            "2019-12-31",
            "2020-01-01",
            "2023-12-30",
            "2023-12-31",
            "2024-02-29",
            "2024-03-01",
        ),
        *(
            "2024-03-15",
            "2024-03-16",
            "2024-06-30",
            "2024-12-31",
            "2025-01-01",
            "2025-09-01",
        ),
    ]
    malformed_dates = [
        "2003-02-30",
        "17/04/2001",
        "2001-4-7",
        " 2001-04-07",
        "2001-04-07\n",
        "2001",
        "",
    ]
    date_keys = [int(day.replace("-", "")) for day in valid_dates]
    amounts = [
        0,
        0.01,
        -0.01,
        0.03,
        19.99,
        19.99,
        19.99,
        250,
        -250,
        9_999_999_999_999.99,
    ]
    grades = [-5, 0, 4.99, 49.95, 49.99, 50, 50, 72.25, 95, 100, 999.99]
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=5 * n) for n in range(-9, 9)
    ]
    values_by_column = {
        "date_key": [*date_keys, 1, 2],
        "department_id": low_cardinality_ids,
        "account_id": low_cardinality_ids,
        "vendor_id": low_cardinality_ids,
        "birth_date": [
            *["1964-12-31", "2009-12-31", "1999-12-31", "2000-01-01"] * 4,
            *("1964-12-30", "2010-01-01", *malformed_dates),
        ],
        "hire_date": [
            "2020-12-12",
            "2020-12-13",
            "2030-01-01",
            "0001-01-01",
            *malformed_dates,
        ],
        "admission_year": [1999, 2000, 2020, 2024, 2025, 2026, -(2**31)],
        "program": [
            "BS Software Eng",
            "BS Software Engineering",
            "bs electrical",
            "",
            "BA",
        ],
        "job_title": [
            "Professor",
            "Lecturer",
            "Assistant Professor",
            "instructor",
            "IT Support",
        ],
        "salary": [
            *(
                "70000",
                "120000.00",
                "120000.001",
                "59999.995",
                "069999.999",
                "-5",
                "1e5",
            ),
            *("52,300.00", "tbd", "", "99999999.995", "9" * 50, "45000."),
        ],
        "benefits_eligible": ["1", "0", "TRUE", "false", "yes", " 1"],
        "course_code": ["cs199", " CS200 ", "m0399x900", "400", "none", "X" + "9" * 30],
        "credit_hours": [0, 2, 3, 4, 5],
        "department_name": [
            "Finance",
            " Finance\u00a0",
            "finance",
            "Administration",
            "Art",
            "",
        ],
        "account_type": ["Asset", "Revenue", "Expense", "revenue", " Asset"],
        "transaction_type": ["Revenue", "Expense", "Expense", "Expense", "expense", ""],
        "extra_fields": [
            '{"a": 1, "b.c": {"d": []}}',
            '{"a": [], "A": null}',
            "[1]",
            "{",
            "{}",
        ],
        "reference_number": ["REF1", "REF1", "REF2"],
        "discounted": [True, False],
        "base_rating": [-1, 0.75, 3.25, 4.55, 99.99],
        "overtime_hours": [-0.05, 0.05, 7.25, 999.99],
        "salary_amount": [0, -100, 100, 100, 33.33, 99_999_999.99],
        "bonus_amount": [0, 15, -15, 15.26, 15.27, 1_500, 99_999_999.99],
        "performance_rating": [-1, 0, 3, 3, 9.99],
        "attendance_delta": [-50, -0.05, 0.05, 9999.99],
        **dict.fromkeys(["amount", "base_amount", "budget"], amounts),
        **dict.fromkeys(
            ["grade", "base_grade", "attendance_percent", "fee_paid"], grades
        ),
    }
    values_by_type = {
        "bigint": ids,
        "int": [-1, 0, 7, 2**31 - 1],
        "string": texts,
        "timestamp": timestamps,
    }

    def generate_rows(name: str, count: int) -> list[dict]:
        types = INPUTS[name].types
        sampled_columns = [
            column
            for column in types
            if column not in ("src_seq", "record_id", "doc_id")
        ]
        return [
            {
                column: rng.choice(
                    values_by_column.get(column) or values_by_type[types[column]]
                )
                for column in sampled_columns
                if rng.random() > 0.07
            }
            for _ in range(count)
        ]

    def generate_feed(name: str) -> list[dict]:
        event_ids = [*range(-20, 250), *range(2**60, 2**60 + 30)]
        key = INPUTS[name].key
        events = [
            row | {key: event_id}
            for event_id, row in zip(event_ids, generate_rows(name, len(event_ids)))
        ]
        events_with_duplicates = events + events[:30] + events[40:41] * 150
        return rng.sample(events_with_duplicates, len(events_with_duplicates))

    calendar = [
        {"date_key": key, "calendar_date": day}
        for key, day in zip(date_keys, valid_dates)
    ]
    calendar += [
        {"date_key": key, "calendar_date": "unknown"} for key in (1, None, date_keys[0])
    ]
    return {
        **{
            name: generate_rows(name, 70)
            for name in ("raw_students", "raw_employees", "raw_courses")
        },
        **{
            name: generate_rows(name, 16)
            for name in ("department_docs", "raw_accounts", "raw_vendors")
        },
        **{
            name: generate_feed(name)
            for name in ("enrolments", "staff_reviews", "postings")
        },
        **{
            name: generate_rows(name, 600)
            for name in ("academic_records", "finance_records")
        },
        "staff_records": generate_rows("staff_records", 600),
        "raw_calendar": calendar,
    }

"""Schemas for the staged inputs and the ten warehouse tables.

``varchar(n)`` columns are stored as unbounded strings. Length limits are audited and reported
rather than enforced, so an oversized value never causes a row to be dropped.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart import rules

_VARCHAR = re.compile(r"varchar\((\d+)\)")


class MissingColumnError(LookupError):
    """Raised when a table lacks a required column, which would cause its rows to be dropped."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` if a required name is not in the lowercased ``columns``."""
    names = list(columns)
    if missing := sorted(set(required) - {name.lower() for name in names}):
        raise MissingColumnError(f"{source} lacks {missing}; its columns are {names}")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns declared in ``ddl`` by name and cast them to their declared types."""
    column_types = [
        (column.name, column.dataType.simpleString())
        for column in StructType.fromDDL(ddl)
    ]
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in column_types)
    )


@dataclass(frozen=True)
class Table:
    """A table's DDL column definitions and the constraints checked by audits."""

    name: str
    key: str
    definition: str
    parents: Mapping[str, str] = field(default_factory=dict)
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column, in column order."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self._declarations()
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string accepted by Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def length_limits(self) -> dict[str, int]:
        """The declared maximum length of each ``varchar`` column."""
        matches = (
            (name, _VARCHAR.fullmatch(dtype)) for name, dtype in self._declarations()
        )
        return {name: int(match[1]) for name, match in matches if match}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema."""
        return conform(df, self.ddl)

    def _declarations(self) -> list[list[str]]:
        return [column.split() for column in re.split(r",\s", self.definition)]


def group_by_load_order(tables: Mapping[str, Table]) -> list[list[str]]:
    """Group table names in topological order. Tables within a group can be loaded in parallel."""
    sorter = TopologicalSorter(
        {name: table.parents.values() for name, table in tables.items()}
    )
    sorter.prepare()
    load_groups = []
    while ready := sorter.get_ready():
        load_groups.append([name for name in tables if name in ready])
        sorter.done(*ready)
    return load_groups


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# Master data exports. ``src_seq`` is a row's unique position in its export. The key is
# the business key, which may be null or duplicated.
MASTER_DATA = _index_by_name(
    Table(
        "raw_students",
        "student_id",
        """src_seq bigint, student_id bigint, first_name string, last_name string,
        gender string, birth_date string, admission_year int, program string, city string,
        country string, created_at timestamp""",
    ),
    Table(
        "raw_employees",
        "employee_id",
        """src_seq bigint, employee_id bigint, first_name string, last_name string,
        email string, phone string, hire_date string, job_title string, salary string,
        department_id bigint, manager_id bigint, employment_type string,
        benefits_eligible string""",
        parents={"department_id": "department_docs"},
    ),
    Table(
        "raw_courses",
        "course_id",
        """src_seq bigint, course_id bigint, course_code string, course_name string,
        department string, credit_hours int""",
    ),
    Table(
        "department_docs",
        "department_id",
        """src_seq bigint, doc_id string, department_id bigint, department_name string,
        manager_id bigint, budget decimal(15,2), location string, extra_fields string""",
    ),
    Table(
        "raw_accounts",
        "account_id",
        """src_seq bigint, account_id bigint, account_code string, account_name string,
        account_type string, category string""",
    ),
    Table(
        "raw_vendors",
        "vendor_id",
        """src_seq bigint, vendor_id bigint, vendor_name string, vendor_type string,
        contact_person string, phone string, email string""",
    ),
    Table(
        "raw_calendar",
        "date_key",
        "src_seq bigint, date_key bigint, calendar_date string, week_no int",
    ),
)

# Event feeds with at-least-once delivery: rows that share a key are duplicates.
FEEDS = _index_by_name(
    Table(
        "enrolments",
        "enrolment_id",
        """enrolment_id bigint, date_key bigint, student_id bigint, course_id bigint,
        employee_id bigint, base_grade decimal(6,2), attendance_delta decimal(6,2),
        discounted boolean, recorded_at timestamp""",
    ),
    Table(
        "staff_reviews",
        "review_id",
        """review_id bigint, date_key bigint, employee_id bigint, base_rating decimal(4,2),
        overtime_hours decimal(5,2), leave_days_taken int, recorded_at timestamp""",
        parents={"date_key": "raw_calendar", "employee_id": "raw_employees"},
    ),
    Table(
        "postings",
        "posting_id",
        """posting_id bigint, date_key bigint, account_id bigint, department_id bigint,
        vendor_id bigint, base_amount decimal(15,2), reference_no bigint,
        recorded_at timestamp""",
    ),
)

# Historical facts from earlier loads. ``record_id`` is unique and increases in load order.
HISTORY = _index_by_name(
    Table(
        "academic_records",
        "record_id",
        """record_id bigint, date_key bigint, student_id bigint, course_id bigint,
        employee_id bigint, grade decimal(5,2), attendance_percent decimal(5,2),
        fee_paid decimal(10,2), created_ts timestamp""",
        parents={
            "date_key": "raw_calendar",
            "student_id": "raw_students",
            "course_id": "raw_courses",
            "employee_id": "raw_employees",
        },
    ),
    Table(
        "finance_records",
        "record_id",
        """record_id bigint, date_key bigint, account_id bigint, department_id bigint,
        vendor_id bigint, transaction_type string, amount decimal(15,2), description string,
        reference_number string""",
        parents={
            "date_key": "raw_calendar",
            "account_id": "raw_accounts",
            "department_id": "department_docs",
            "vendor_id": "raw_vendors",
        },
    ),
    Table(
        "staff_records",
        "record_id",
        """record_id bigint, date_key bigint, employee_id bigint, department_id bigint,
        salary_amount decimal(10,2), bonus_amount decimal(10,2), overtime_hours decimal(5,2),
        leave_days_taken int, performance_rating decimal(3,2)""",
    ),
)

INPUTS = MASTER_DATA | FEEDS | HISTORY

# In load order: a table comes after its parents.
DIMENSIONS = _index_by_name(
    Table(
        "dim_date",
        "date_key",
        """date_key bigint, date date, year int, quarter int, month int, week int, day int,
        weekday varchar(10), is_weekend boolean, semester varchar(20)""",
    ),
    Table(
        "dim_department",
        "department_id",
        """department_id bigint, department_name varchar(100), manager_id bigint,
        budget decimal(15,2), location varchar(100)""",
    ),
    Table(
        "dim_account",
        "account_id",
        """account_id bigint, account_code varchar(20), account_name varchar(100),
        account_type varchar(50), category varchar(50)""",
    ),
    Table(
        "dim_vendor",
        "vendor_id",
        """vendor_id bigint, vendor_name varchar(100), vendor_type varchar(50),
        contact_person varchar(100), phone varchar(20), email varchar(150)""",
    ),
    Table(
        "dim_course",
        "course_id",
        """course_id bigint, course_code varchar(20), course_name varchar(200),
        department varchar(100), credit_hours int, credits_repaired boolean,
        course_level varchar(20)""",
    ),
    Table(
        "dim_student",
        "student_id",
        """student_id bigint, first_name varchar(100), last_name varchar(100),
        gender varchar(10), birth_date date, admission_year int, year_repaired boolean,
        program varchar(100), city varchar(100), country varchar(100), created_at date,
        age int""",
    ),
    Table(
        "dim_employee",
        "employee_id",
        """employee_id bigint, first_name varchar(100), last_name varchar(100),
        email varchar(150), phone varchar(20), hire_date date, job_title varchar(100),
        salary decimal(10,2), department_id bigint, department_repaired boolean,
        manager_id bigint, employment_type varchar(50), benefits_eligible boolean,
        tenure_years decimal(5,1)""",
        parents={"department_id": "dim_department"},
    ),
)

FACTS = _index_by_name(
    Table(
        "fact_academics",
        "record_id",
        """enrolment_id bigint, record_id bigint, date_key bigint, student_id bigint,
        course_id bigint, employee_id bigint, grade decimal(5,2),
        attendance_percent decimal(5,2), fee_paid decimal(10,2), created_ts timestamp""",
        parents={
            "date_key": "dim_date",
            "student_id": "dim_student",
            "course_id": "dim_course",
            "employee_id": "dim_employee",
        },
    ),
    Table(
        "fact_hr_metrics",
        "record_id",
        """review_id bigint, record_id bigint, employee_id bigint, department_id bigint,
        date_key bigint, salary_amount decimal(10,2), bonus_amount decimal(10,2),
        overtime_hours decimal(6,2), leave_days_taken int, performance_rating decimal(3,2)""",
        parents={
            "employee_id": "dim_employee",
            "department_id": "dim_department",
            "date_key": "dim_date",
        },
    ),
    Table(
        "fact_finance",
        "record_id",
        """posting_id bigint, record_id bigint, date_key bigint, account_id bigint,
        department_id bigint, vendor_id bigint, transaction_type string, amount decimal(16,2),
        description varchar(200), reference_number varchar(50)""",
        parents={
            "date_key": "dim_date",
            "account_id": "dim_account",
            "department_id": "dim_department",
            "vendor_id": "dim_vendor",
        },
        allowed_values={"transaction_type": rules.TRANSACTION_TYPES},
    ),
)

WAREHOUSE = DIMENSIONS | FACTS

# Rejected events from all feeds, with the first validation check that each one failed.
QUARANTINE = Table(
    "quarantine",
    "event_id",
    "feed string, event_id bigint, reason string, event string",
)

# The input that each warehouse table is built from.
SOURCE_OF = {
    "dim_date": "raw_calendar",
    "dim_department": "department_docs",
    "dim_account": "raw_accounts",
    "dim_vendor": "raw_vendors",
    "dim_course": "raw_courses",
    "dim_student": "raw_students",
    "dim_employee": "raw_employees",
    "fact_academics": "enrolments",
    "fact_hr_metrics": "staff_reviews",
    "fact_finance": "postings",
}

# Required columns per input. Without them, every row would be dropped or rejected.
REQUIRED_COLUMNS = {
    **{name: (table.key,) for name, table in INPUTS.items()},
    "raw_students": ("student_id", "birth_date"),
    "enrolments": (
        "enrolment_id",
        "date_key",
        "student_id",
        "course_id",
        "employee_id",
    ),
    "staff_reviews": ("review_id", "date_key", "employee_id"),
    "postings": ("posting_id", "date_key", "account_id", "department_id", "vendor_id"),
}

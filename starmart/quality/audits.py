"""Data quality reports on staged data, intended for source system owners."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.aggregates import distinct_sketch
from starmart.functions.parsing import parse_date
from starmart.functions.text import strip_text
from starmart.functions.values import is_not_true, case_when
from starmart.operators import constraints
from starmart.operators.dedupe import first_per_key
from starmart.operators.joins import join_lookup
from starmart.operators.tables import union_with_labels
from starmart.schemas import DIMENSIONS, INPUTS, SOURCE_OF, WAREHOUSE
from starmart.session import create_local_df
from starmart.sources.staging import Staging
from starmart.warehouse import dimensions

# Master data date columns that are staged as strings, keyed by input name.
_DATE_COLUMNS = {
    "raw_students": "birth_date",
    "raw_employees": "hire_date",
    "raw_calendar": "calendar_date",
}


def inventory(staging: Staging) -> DataFrame:
    """Return whether each declared input is ``present``, and its row count (null if missing)."""
    missing_df = create_local_df(
        staging.spark, [(False, None)], "present boolean, row_count bigint"
    )
    metrics = F.lit(True).alias("present"), F.count("*").alias("row_count")
    return union_with_labels(
        {
            name: staging[name].agg(*metrics) if name in staging else missing_df
            for name in INPUTS
        }
    )


def cleansing_summary(
    staging: Staging, output_counts: Mapping[str, int], as_of: date
) -> DataFrame:
    """Return the staged, dropped (by reason) and output row counts for each dimension."""
    summaries = {}
    for name, table in DIMENSIONS.items():
        is_valid = F.lit(True)
        if name == "dim_student":
            is_valid = dimensions.has_valid_student_age(F.col("birth_date"), as_of)
        key = F.col(table.key)
        counts_df = staging[SOURCE_OF[name]].agg(
            F.count("*").alias("raw_rows"),
            F.count_if(key.isNull()).alias("null_id_rows"),
            F.count_if(key.isNotNull() & ~is_valid).alias("filtered_rows"),
        )
        summaries[name] = counts_df.withColumn(
            "valid_rows", F.lit(output_counts[name]).cast("bigint")
        )
    accounted_rows = (
        F.col("null_id_rows") + F.col("filtered_rows") + F.col("valid_rows")
    )
    return union_with_labels(summaries, "dimension").select(
        "dimension",
        "raw_rows",
        "null_id_rows",
        "filtered_rows",
        (F.col("raw_rows") - accounted_rows).alias("duplicate_rows"),
        "valid_rows",
    )


def find_domain_violations(staging: Staging) -> DataFrame:
    """Return master data and finance history values that violate warehouse column constraints."""
    violations = {
        SOURCE_OF[name]: constraints.domain_violations(
            staging[SOURCE_OF[name]], table, "src_seq"
        )
        for name, table in DIMENSIONS.items()
        if name != "dim_date"
    }
    violations["finance_records"] = constraints.domain_violations(
        staging["finance_records"], WAREHOUSE["fact_finance"], "record_id"
    )
    return union_with_labels(violations)


def undefined_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return undefined department ids referenced by employees, with their ``employee_count``."""
    return (
        employees.filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count("*").alias("employee_count"))
        .join(departments, "department_id", "left_anti")
    )


def repair_log(staging: Staging, as_of: date) -> DataFrame:
    """Return the staged values that the dimension builds replace with sampled or default values."""

    def deduplicate(name: str) -> DataFrame:
        return first_per_key(staging[name], INPUTS[name].key)

    def find_orphans(df: DataFrame, column: str, parent: str) -> DataFrame:
        parent_ids = (
            staging[parent].select(F.col(INPUTS[parent].key).alias(column)).distinct()
        )
        return join_lookup(df, parent_ids, column, "left_anti")

    students = dimensions.accepted_students(staging["raw_students"], as_of)
    invalid_rows = {
        ("raw_students", "admission_year"): first_per_key(
            students, "student_id"
        ).filter(
            is_not_true(
                dimensions.is_valid_admission_year(F.col("admission_year"), as_of)
            )
        ),
        ("raw_courses", "credit_hours"): deduplicate("raw_courses").filter(
            is_not_true(F.col("credit_hours").isin(*rules.CREDIT_HOURS))
        ),
        ("raw_accounts", "account_type"): deduplicate("raw_accounts").filter(
            is_not_true(F.col("account_type").isin(*rules.ACCOUNT_TYPES))
        ),
        ("raw_employees", "department_id"): find_orphans(
            deduplicate("raw_employees"), "department_id", "department_docs"
        ),
        ("department_docs", "manager_id"): find_orphans(
            deduplicate("department_docs"), "manager_id", "raw_employees"
        ).filter(is_not_true(F.col("manager_id") == dimensions.NO_MANAGER)),
    }
    return union_with_labels(
        {
            table: df.select(
                F.lit(column).alias("column_name"),
                F.col(INPUTS[table].key).alias("entity_id"),
                F.col(column).cast("string").alias("old_value"),
            )
            for (table, column), df in invalid_rows.items()
        }
    )


def audit_date_parsing(staging: Staging, formats: Sequence[str]) -> DataFrame:
    """Return the first matching format (``form``), ``date`` and ``status`` for each staged date.

    The status is ``parsed``, ``missing`` or ``unreadable``. Use this to find out which date
    formats a source needs.
    """

    def audit_column(table: str, raw_date: Column) -> DataFrame:
        parsed_dates = {fmt: parse_date(raw_date, fmt) for fmt in formats}
        matched_format = case_when(
            [(parsed.isNotNull(), fmt) for fmt, parsed in parsed_dates.items()]
        )
        cases = [
            (F.col("form").isNotNull(), "parsed"),
            (strip_text(raw_date) != "", "unreadable"),
        ]
        return (
            staging[table]
            .withColumns(
                {"form": matched_format, "date": F.coalesce(*parsed_dates.values())}
            )
            .select(
                "src_seq", case_when(cases, "missing").alias("status"), "form", "date"
            )
        )

    results = {
        table: audit_column(table, F.col(column))
        for table, column in _DATE_COLUMNS.items()
    }
    return union_with_labels(results)


def text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, empty and approximate distinct counts and max length per string column.

    Each table is scanned once.
    """

    def profile_column(name: str) -> Column:
        value = F.col(name)
        # Hash the values first, because the HLL sketch ignores empty strings.
        sketch = distinct_sketch(F.when(value.isNotNull(), F.xxhash64(value)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "").alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = {}
    for table, df in tables.items():
        column_stats = F.array(
            *(profile_column(name) for name, dtype in df.dtypes if dtype == "string")
        )
        profiles[table] = df.agg(column_stats.alias("columns")).select(
            F.inline("columns")
        )
    return union_with_labels(profiles)

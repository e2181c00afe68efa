"""Measures shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.aggregates import exact_sum, safe_divide, sum_or_zero
from starmart.operators.joins import join_lookup
from starmart.warehouse.star import Star


def with_dates(records: DataFrame, star: Star) -> DataFrame:
    """Join records to ``dim_date``, dropping those with no match or no parseable date."""
    return join_lookup(
        records, star["dim_date"].filter(F.col("date").isNotNull()), "date_key"
    )


def with_departments(rows: DataFrame, star: Star) -> DataFrame:
    """Add department name and budget, dropping rows with no match in ``dim_department``."""
    departments = star["dim_department"].select(
        "department_id", "department_name", "budget"
    )
    return join_lookup(rows, departments, "department_id")


def passed() -> Column:
    """Return whether the grade meets the pass mark, or null if the grade is null."""
    return F.col("grade") >= rules.PASS_MARK


def grade_sums() -> list[Column]:
    """Return partial grade aggregates that can be re-aggregated at a coarser grain."""
    return [
        exact_sum("grade").alias("grade_total"),
        F.count("grade").alias("graded_count"),
        F.count_if(passed()).alias("pass_count"),
    ]


def mean_of_grade_sums() -> Column:
    """Compute ``avg_grade`` from the partial aggregates produced by ``grade_sums``."""
    return safe_divide(F.sum("grade_total"), F.sum("graded_count")).alias("avg_grade")


def is_expense() -> Column:
    return F.col("transaction_type") == rules.EXPENSE


def is_revenue() -> Column:
    return F.col("transaction_type") == rules.REVENUE


def is_transaction_with_amount() -> Column:
    """Return whether the row is a revenue or expense transaction with a non-null amount."""
    return (is_revenue() | is_expense()) & F.col("amount").isNotNull()


def revenue_and_expense() -> list[Column]:
    """Return revenue and expense totals, ignoring other transaction types."""
    return [
        sum_or_zero(F.when(is_revenue(), F.col("amount"))).alias("revenue"),
        sum_or_zero(F.when(is_expense(), F.col("amount"))).alias("expense"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum partial counts or totals, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]

"""Reports on the salaries and bonuses recorded in historical appraisals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.aggregates import percentage
from starmart.functions.values import case_when, all_not_null
from starmart.reports import measures
from starmart.warehouse.star import Star

# Bonuses use the unrounded rating, which can differ from the stored rating by up to this amount.
_RATING_ROUNDING = Decimal("0.05")
_CENT = Decimal("0.01")


def bonus_discrepancies(appraisals: DataFrame) -> DataFrame:
    """Return appraisals that violate the bonus rule, with ``expected_bonus`` and ``finding``.

    ``finding`` is ``unpaid``, ``reversed`` (sign flipped), ``hundredfold`` (cents recorded as
    whole currency units) or ``other``.
    """
    salary = F.col("salary_amount")
    bonus = F.col("bonus_amount")
    expected_bonus = salary * F.col("performance_rating") * rules.BONUS_PER_POINT
    tolerance = F.abs(salary) * (_RATING_ROUNDING * rules.BONUS_PER_POINT) + _CENT

    def matches_expected(factor: int) -> Column:
        return F.abs(bonus - expected_bonus * factor) <= tolerance * abs(factor)

    cases = [
        (bonus == 0, "unpaid"),
        (matches_expected(-1), "reversed"),
        (matches_expected(100), "hundredfold"),
    ]
    return appraisals.filter(~matches_expected(1)).select(
        "record_id",
        "employee_id",
        "bonus_amount",
        expected_bonus.cast("decimal(10,2)").alias("expected_bonus"),
        case_when(cases, "other").alias("finding"),
    )


def salary_progression(star: Star, appraisals: DataFrame) -> DataFrame:
    """Return each employee's latest positive salary per year and its change from ``previous_year``.

    Appraisals are first aggregated to one row per employee and year, which keeps every window
    partition small.
    """
    valid_appraisals = appraisals.filter(
        all_not_null("employee_id") & (F.col("salary_amount") > 0)
    )
    latest_salary = F.max_by("salary_amount", F.struct("date", "record_id")).alias(
        "salary"
    )
    yearly_salaries = (
        measures.with_dates(valid_appraisals, star)
        .groupBy("employee_id", "year")
        .agg(latest_salary)
    )
    employee_window = Window.partitionBy("employee_id").orderBy("year")
    previous_salary = F.lag("salary").over(employee_window)
    return yearly_salaries.withColumns(
        {
            "previous_year": F.lag("year").over(employee_window),
            "rise_percent": percentage(
                F.col("salary") - previous_salary, previous_salary
            ),
        }
    )

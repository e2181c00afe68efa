"""Eligibility predicates for instructors, review dates and posting dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.text import contains_any


def has_teaching_title() -> Column:
    """Match employees whose job title contains a teaching title (case-sensitive)."""
    return contains_any("job_title", rules.TEACHING_TITLES)


def is_review_day(as_of: date) -> Column:
    """Match dates in the last month of a quarter, on or after the start of the review window."""
    window_start = F.add_months(F.lit(as_of), -rules.REVIEW_WINDOW_MONTHS)
    return (F.col("date") >= window_start) & F.col("month").isin(*rules.REVIEW_MONTHS)


def is_posting_day() -> Column:
    """Match dates in a year that is open for postings."""
    return F.col("year") >= rules.FIRST_POSTING_YEAR

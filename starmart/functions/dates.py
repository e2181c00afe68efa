"""Date expressions that are independent of the system clock and the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_timestamp

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _years_since(start_date: Column | str, as_of: date) -> Column:
    return F.datediff(F.lit(as_of), start_date) / DAYS_PER_YEAR


def age_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in completed 365.25-day years, or 0 if the birth date is null."""
    return F.coalesce(_years_since(birth_date, as_of).cast("int"), F.lit(0))


def tenure_years(hire_date: Column | str, as_of: date) -> Column:
    """Return years of service to one decimal place; negative for future dates and 0 for null."""
    return F.coalesce(_years_since(hire_date, as_of), F.lit(0.0)).cast("decimal(5,1)")


def semester(date_col: Column | str) -> Column:
    """Return a semester label such as ``Fall 2024``. Each term spans four months."""
    month = F.month(date_col)
    term = F.when(month <= 4, "Spring ").when(month <= 8, "Summer ").otherwise("Fall ")
    return F.concat(term, F.year(date_col).cast("string"))


def date_key(date_col: Column | str) -> Column:
    """Return an integer date key in ``yyyyMMdd`` format."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Derive calendar attributes from a date. ``is_weekend`` is false for null dates."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "weekday": F.date_format(date_col, "EEEE"),
        "is_weekend": F.coalesce(F.weekday(date_col) >= 5, F.lit(False)),
        "semester": semester(date_col),
    }


def month_label(year: Column, month: Column) -> Column:
    """Format a month-year label without zero padding, such as ``1-2020``."""
    return F.concat(month.cast("string"), F.lit("-"), year.cast("string"))


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Convert columns named ``date``, ``*_date`` or ``*_at`` to dates, dropping the time part."""
    converters = {
        "string": lambda value: utc_date(parse_timestamp(value)),
        "timestamp": utc_date,
        "timestamp_ntz": F.to_date,
    }
    return df.withColumns(
        {
            name: converters[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in converters
            and (name == "date" or name.endswith(("_date", "_at")))
        }
    )

"""Parse strings into typed values. Malformed input returns null instead of failing the job.

Formats are validated first because Spark's casts are lenient: they accept ``2020`` as a date
and ``1e3`` as a number.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"

# Regex pattern for each supported date format field.
_FORMAT_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"([01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "S": r"\d",
}


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a valid calendar date using the first matching format, dropping any time part.

    A format such as ``dd/MM/yyyy HH:mm`` requires one digit per letter and allows surrounding
    whitespace. If no formats are given, the text must match ``yyyy-MM-dd`` exactly.
    """
    if formats:
        return F.coalesce(
            *(_parse_date_with_format(strip_text(text), fmt) for fmt in formats)
        )
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    fmt = fmt.replace("'", "")
    tokens = re.findall(f"{'|'.join(_FORMAT_FIELD_PATTERNS)}|.", fmt)
    date_fields = ("yyyy", "MM", "dd")
    is_unknown = (
        token.isalpha() and token not in (*_FORMAT_FIELD_PATTERNS, "T", "Z")
        for token in tokens
    )
    if any(is_unknown) or any(tokens.count(field) != 1 for field in date_fields):
        raise ValueError(
            f"{fmt!r} needs yyyy, MM and dd once, and no field but {list(_FORMAT_FIELD_PATTERNS)}"
        )
    pattern = "".join(
        _FORMAT_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    date_parts = (
        F.substring(text, fmt.index(field) + 1, len(field)) for field in date_fields
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat_ws("-", *date_parts).try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC regardless of the session time zone."""
    text_with_tz = (
        F.when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z"),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_tz.try_cast("timestamp")


def is_plain_number(text: Column) -> Column:
    """Check that the text consists of digits with an optional minus sign and fractional part."""
    return text.rlike(r"\A-?\d++(\.\d++)?\z")


def parse_decimal(text: Column, dtype: str) -> Column:
    """Parse a plain number as ``dtype``, rounding half away from zero. Overflow returns null."""
    return F.when(is_plain_number(text), text.try_cast(dtype))


def parse_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse an integer, including the ``36.0`` format some tools write for columns with nulls."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"\A-?\d++(\.0++)?\z"), integer_part.try_cast(dtype))


def parse_boolean(text: Column) -> Column:
    """Parse ``1``/``true`` and ``0``/``false`` as booleans, ignoring case."""
    is_true = text.rlike(r"(?i)\A(1|true)\z")
    is_false = text.rlike(r"(?i)\A(0|false)\z")
    return F.when(is_true, True).when(is_false, False)


def parse_as(text: Column, dtype: str) -> Column:
    """Parse text as the Spark type named ``dtype``."""
    if dtype.startswith("decimal"):
        return parse_decimal(text, dtype)
    if dtype in ("int", "bigint"):
        return parse_integer(text, dtype)
    parsers = {
        "date": parse_date,
        "timestamp": parse_timestamp,
        "boolean": parse_boolean,
    }
    return parsers[dtype](text) if dtype in parsers else text.try_cast(dtype)

"""Free-text normalization helpers. Nulls are preserved."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 is the highest such code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_UNCASED_CHAR_PATTERN = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"


def strip_text(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def title_case(text: Column) -> Column:
    """Strip, then capitalise each run of cased letters: ``o'neil`` becomes ``O'Neil``.

    ``initcap`` only treats spaces as word boundaries, so a space is temporarily inserted after
    each uncased character. This keeps the expression eligible for codegen. Most names are
    already title-cased, so a cheap regex match provides a fast path.
    """
    padded = F.regexp_replace(strip_text(text), _UNCASED_CHAR_PATTERN, "$1 ")
    title_cased = F.regexp_replace(F.initcap(padded), f"{_UNCASED_CHAR_PATTERN} ", "$1")
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(title_cased)


def normalize_email(text: Column | str) -> Column:
    """Strip and lowercase an email address without validating it."""
    return F.lower(strip_text(text))


def normalize_code(text: Column | str) -> Column:
    """Strip and uppercase a code."""
    return F.upper(strip_text(text))


def contains_any(
    text: Column | str, keywords: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    flags = "(?iu)" if ignore_case else ""
    pattern = "|".join(map(re.escape, keywords))
    return F.rlike(text, F.lit(flags + pattern)) if pattern else F.lit(False)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)

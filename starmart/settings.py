"""Settings for reproducible runs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Run settings. Results are deterministic for the same inputs and settings.

    ``as_of`` is the reference date for ages, tenures and cut-off dates; it defaults to the
    2025 year-end close. ``seed`` is the random seed for all imputation, sampling and models.
    ``date_forms`` lists the date formats accepted in master data, as passed to ``parse_date``;
    if it is empty, only ``yyyy-MM-dd`` is parsed.
    """

    as_of: date = date(2025, 12, 31)
    seed: int = 42
    date_forms: tuple[str, ...] = ()


DEFAULTS = Settings()

"""Change detection between two stored versions of the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.values import case_when
from starmart.operators.tables import union_with_labels
from starmart.plans.database_load import CONTROL_MEASURES
from starmart.plans.refresh import build_facts
from starmart.schemas import FACTS, FEEDS, SOURCE_OF
from starmart.settings import DEFAULTS, Settings
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions
from starmart.warehouse.star import Star, read_stored_star

# Ages, tenures and the review window make these facts depend on the as-of date.
DATED_FACTS = ("fact_academics", "fact_hr_metrics")


def compare_versions(
    old: Star, new: Star, fact_names: Sequence[str] = tuple(FACTS)
) -> DataFrame:
    """Return one row per event ``added``, ``removed`` or ``restated`` (control measure changed).

    Facts are joined on event id, because every refresh reassigns record ids.
    """
    return union_with_labels(
        {name: _diff_fact(old, new, name) for name in fact_names}, "fact_table"
    )


def as_of_restatements(
    staging: Staging, path: str, previous_as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and compare date-dependent facts as of ``previous_as_of`` and ``settings.as_of``."""
    new = build_facts(staging, DATED_FACTS, path, settings, earlier=[previous_as_of])
    old = read_stored_star(staging.spark, Versions(staging.spark, path).published()[-2])
    return compare_versions(old, new, DATED_FACTS)


def _diff_fact(old: Star, new: Star, name: str) -> DataFrame:
    event_id = FEEDS[SOURCE_OF[name]].key
    measure = CONTROL_MEASURES[name]

    def select_diff_columns(version: Star, label: str) -> DataFrame:
        fact_df = version[name].select(event_id, measure, F.lit(True))
        return fact_df.toDF("event_id", f"{label}_value", f"in_{label}")

    change_type = case_when(
        [
            (F.col("in_old").isNull(), "added"),
            (F.col("in_new").isNull(), "removed"),
            (~F.col("old_value").eqNullSafe(F.col("new_value")), "restated"),
        ]
    )
    return (
        select_diff_columns(old, "old")
        .join(select_diff_columns(new, "new"), "event_id", "full")
        .select("event_id", change_type.alias("change"), "old_value", "new_value")
        .filter(F.col("change").isNotNull())
    )

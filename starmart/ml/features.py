"""Feature preparation and scaling for models trained on academic results."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import exact_mean
from starmart.functions.values import all_not_null
from starmart.operators.joins import join_lookup
from starmart.warehouse.star import Star

MEASURES = ("grade", "attendance_percent", "fee_paid")
Z_SCORES = ("grade_z", "attendance_z", "fee_z")

_MAX_TASKS = 20_000


def get_complete_results(records_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Filter to results with all three measures and join them to the given students."""
    complete_df = records_df.filter(all_not_null(*MEASURES)).select(
        "record_id", "student_id", *MEASURES
    )
    return join_lookup(complete_df, students_df, "student_id")


def get_results_with_program(star: Star) -> DataFrame:
    """Return the complete results of students who have a program."""
    students_df = (
        star["dim_student"]
        .select("student_id", "program")
        .filter(all_not_null("program"))
    )
    return get_complete_results(star["fact_academics"], students_df)


def repartition_deterministically(df: DataFrame, target_partitions: float) -> DataFrame:
    """Repartition and sort by all columns, as MLlib fits depend on partitioning and row order."""
    num_partitions = min(max(math.ceil(target_partitions), 1), _MAX_TASKS)
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


class Scaling(NamedTuple):
    """The mean and population standard deviation of each measure."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaling":
        """Compute the scaling statistics. A constant measure gets a standard deviation of 1."""

        def stddev_or_one(name: str) -> Column:
            value = F.col(name).cast("double")
            return F.when(F.max(value) > F.min(value), F.stddev_pop(value)).otherwise(
                1.0
            )

        means = (F.zeroifnull(exact_mean(name)) for name in MEASURES)
        return cls(
            *df.agg(F.array(*means), F.array(*map(stddev_or_one, MEASURES))).first()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardised measures as the ``Z_SCORES`` columns."""
        return df.withColumns(
            {
                z_score: (F.col(name).cast("double") - mean) / stddev
                for z_score, name, mean, stddev in zip(Z_SCORES, MEASURES, *self)
            }
        )

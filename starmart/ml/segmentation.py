"""K-means clustering of academic results into three segments by grade, attendance and fee."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import exact_mean
from starmart.ml import kmeans
from starmart.ml.features import MEASURES, Z_SCORES, Scaling, get_results_with_program
from starmart.scratch import materialize
from starmart.sources.stored import publish_record, read_published
from starmart.warehouse.star import Star

# Segment names in descending order of mean grade.
SEGMENTS = ("high performers", "average performers", "needs support")

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and one cluster centre per segment, in ``SEGMENTS`` order."""

    scaling: Scaling
    centres: Sequence[kmeans.Point]

    @classmethod
    def fit(cls, results: DataFrame, seed: int) -> "SegmentModel":
        """Cluster the results and rank clusters by mean grade. Scans the input several times."""
        scaling = Scaling.fit(results)
        clusters = kmeans.fit(scaling.transform(results), Z_SCORES, len(SEGMENTS), seed)
        ranked = sorted(
            clusters, key=lambda cluster: -cluster.mean[MEASURES.index("grade")]
        )
        return cls(scaling, [cluster.centre for cluster in ranked])

    def transform(self, results: DataFrame) -> DataFrame:
        """Add a ``segment`` column. The results must have all three measures."""
        segment = F.get(
            F.lit(list(SEGMENTS)), kmeans.nearest_centre_index(Z_SCORES, self.centres)
        )
        return self.scaling.transform(results).select(
            *results.columns, segment.alias("segment")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model to ``path``, replacing any previous version."""
        publish_record(spark, (*self.scaling, self.centres), _MODEL_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load the latest model saved at ``path``."""
        means, stddevs, centres = read_published(spark, path).first()
        return cls(Scaling(means, stddevs), [tuple(centre) for centre in centres])


def segment_results(
    star: Star,
    seed: int,
    extra_cols: Sequence[str] = ("record_id", "student_id", "program"),
) -> DataFrame:
    """Return ``extra_cols``, the measures and the assigned ``segment`` of each complete result."""
    results = materialize(get_results_with_program(star).select(*extra_cols, *MEASURES))
    return SegmentModel.fit(results, seed).transform(results)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the size and unscaled means of each segment, highest mean grade first."""
    return (
        segmented.groupBy("segment")
        .agg(
            F.count("*").alias("record_count"),
            exact_mean("grade").alias("avg_grade"),
            exact_mean("attendance_percent").alias("avg_attendance"),
            exact_mean("fee_paid").alias("avg_fee"),
        )
        .orderBy(F.desc("avg_grade"))
    )


def segment_distribution_by_program(segmented: DataFrame) -> DataFrame:
    """Count each program's results, in total and per segment."""
    aliases = ("high_count", "average_count", "support_count")
    counts = [
        F.count_if(F.col("segment") == segment).alias(alias)
        for segment, alias in zip(SEGMENTS, aliases)
    ]
    return segmented.groupBy("program").agg(F.count("*").alias("record_count"), *counts)

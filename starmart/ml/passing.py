"""A random forest classifier that predicts whether a result is a pass.

The label is derived from the grade, so the default features leak it and accuracy is near 1.
Exclude ``grade`` from the features, or see ``early_warning``, for a real forecast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import percentage, safe_divide
from starmart.functions.draws import fast_uniform
from starmart.ml.features import get_complete_results, repartition_deterministically
from starmart.operators.joins import join_lookup
from starmart.operators.sampling import held_out
from starmart.reports import measures
from starmart.scratch import checkpoint, materialize, store_with_metrics
from starmart.session import create_local_df
from starmart.sources import files
from starmart.sources.stored import Versions
from starmart.warehouse.star import Star

DEFAULT_FEATURES = ("attendance_percent", "grade")
TEST_FRACTION = 0.3
TREES = 100

# Example (attendance, grade) pairs that show how the model weighs the two features.
EXAMPLE_CASES = ((95, 45), (60, 75), (85, 65))

_RECORDS_PER_TASK = 15_000
_MAX_TASKS = 512
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MODEL_METADATA_SCHEMA = "features array<string>, base_rate double"


def split_results(
    star: Star, seed: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return complete results with ``passed`` (0 or 1) and ``split`` (``train`` or ``test``).

    ``weight`` is the number of results that a row represents, initially 1.
    """
    students = star["dim_student"].select("student_id")
    results = materialize(
        get_complete_results(star["fact_academics"], students).drop("student_id")
    )
    is_test = held_out(results, "record_id", test_fraction, seed)
    return results.withColumns(
        {
            "passed": measures.passed().cast("int"),
            "split": F.when(is_test, "test").otherwise("train"),
            "weight": F.lit(1),
        }
    )


def aggregate_duplicate_results(
    split_df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES
) -> DataFrame:
    """Materialize one weighted row per distinct combination of split, ``features`` and label.

    Training and evaluation give the same results on this small table without rescanning the facts.
    """
    return materialize(_weighted_points(split_df, ["split", *features]))


@dataclass(frozen=True)
class PassModel:
    """A fitted random forest, or only a base rate if the training data lacks either class."""

    features: Sequence[str]
    forest: RandomForestClassificationModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        seed: int,
        features: Sequence[str] = DEFAULT_FEATURES,
        *,
        max_training_rows: int = 100_000,
        max_depth: int = 6,
        max_bins: int = 1024,
    ) -> "PassModel":
        """Fit on the ``train`` rows only. Each tree uses a bootstrap sample and all features.

        A class with more than half of ``max_training_rows`` is downsampled to that limit and
        upweighted to compensate, so a rare class keeps all of its records.
        """
        weight, passed = F.col("weight"), F.col("passed")
        points, class_counts = store_with_metrics(
            checkpoint,
            _weighted_points(split_df.filter(F.col("split") == "train"), features),
            passes=F.zeroifnull(F.sum(weight * passed)),
            fails=F.zeroifnull(F.sum(weight * (1 - passed))),
        )
        passes = class_counts["passes"]
        fails = class_counts["fails"]
        base_rate = passes / (passes + fails) if passes or fails else 0.5
        if not (passes and fails):
            return cls(features, None, base_rate)

        target_passes, target_fails = (
            min(count, max_training_rows / 2) for count in (passes, fails)
        )
        fraction = F.when(passed == 1, target_passes / passes).otherwise(
            target_fails / fails
        )
        jitter = fast_uniform(seed, "training rows", F.struct(*features, "passed"))
        weights = F.array_repeat(
            1 / fraction, F.floor(weight * fraction + jitter).cast("int")
        )
        sampled = repartition_deterministically(
            points.select(
                *features, "passed", F.posexplode(weights).alias("copy", "weight")
            ),
            (target_passes + target_fails) / _RECORDS_PER_TASK,
        )
        # MLlib scans its input several times, plus once more if the class count is not provided.
        train_df = checkpoint(
            _with_feature_vector(sampled, features).withMetadata(
                "passed", _BINARY_LABEL_METADATA
            )
        )
        # With feature subsampling, MLlib stops splitting a node that gets an uninformative feature.
        classifier = RandomForestClassifier(
            labelCol="passed",
            weightCol="weight",
            numTrees=TREES,
            featureSubsetStrategy="all",
            maxDepth=max_depth,
            maxBins=max_bins,
            seed=seed,
        )
        # Copying drops the training summary, which references the session and is not serializable.
        return cls(features, classifier.fit(train_df).copy(), base_rate)

    @property
    def importances(self) -> dict[str, float | None]:
        """Each feature's importance, as its share of the total impurity reduction."""
        if self.forest is None:
            return dict.fromkeys(self.features)
        return dict(
            zip(self.features, map(float, self.forest.featureImportances.toArray()))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pass_probability`` and ``predicted`` (0 or 1) to a DataFrame with the features."""
        if self.forest is None:
            scored = df.withColumn("pass_probability", F.lit(float(self.base_rate)))
        else:
            scored = self.forest.transform(
                _with_feature_vector(df, self.features)
            ).select(
                *df.columns,
                vector_to_array(F.col("probability"))[1].alias("pass_probability"),
            )
        return scored.withColumn(
            "predicted", (F.col("pass_probability") > 0.5).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model to ``path``, replacing any previous version."""
        store = Versions(spark, path)
        folder = store.next_folder()
        metadata = create_local_df(
            spark, [(list(self.features), self.base_rate)], _MODEL_METADATA_SCHEMA
        )
        metadata.write.parquet(files.join_path(folder, "header"))
        if self.forest is not None:
            self.forest.save(files.join_path(folder, "forest"))
        store.publish(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PassModel":
        """Load the latest model saved at ``path``."""
        folder = Versions(spark, path).current()
        metadata = (
            spark.read.schema(_MODEL_METADATA_SCHEMA)
            .parquet(files.join_path(folder, "header"))
            .first()
        )
        forest_path = files.join_path(folder, "forest")
        forest = (
            RandomForestClassificationModel.load(forest_path)
            if files.exists(spark, forest_path)
            else None
        )
        return cls(metadata.features, forest, metadata.base_rate)


def _weighted_points(results: DataFrame, features: Sequence[str]) -> DataFrame:
    return results.groupBy(*features, "passed").agg(F.sum("weight").alias("weight"))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def _score_points(points: DataFrame, model: PassModel) -> DataFrame:
    """Repartition and score points. This small but CPU-heavy input would otherwise get one task."""
    num_partitions = min(
        points.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
    )
    return model.score(points.repartition(num_partitions, *model.features))


def holdout_predictions(split_df: DataFrame, model: PassModel) -> DataFrame:
    """Return the label and prediction for every result in the test set.

    Evaluating a hundred trees costs far more than a join, so duplicate features are scored once.
    """
    test_df = split_df.filter(F.col("split") == "test")
    features = list(model.features)
    predictions = materialize(
        _score_points(test_df.select(*features).distinct(), model)
    )
    return join_lookup(test_df, predictions, features).select(
        "record_id", "passed", "predicted"
    )


def confusion_matrix(split_df: DataFrame, model: PassModel) -> DataFrame:
    """Count test set results by label and prediction. Duplicate results are scored once."""
    points = _weighted_points(split_df.filter(F.col("split") == "test"), model.features)
    record_count = F.sum("weight").alias("record_count")
    return _score_points(points, model).groupBy("passed", "predicted").agg(record_count)


def evaluate(split_df: DataFrame, model: PassModel) -> DataFrame:
    """Return one row with test accuracy, feature importances and statistics over all results."""
    correct = F.when(
        F.col("predicted") == F.col("passed"), F.col("record_count")
    ).otherwise(0)
    accuracy = confusion_matrix(split_df, model).agg(
        F.sum(correct) / F.sum("record_count")
    )
    importances = model.importances
    weight = F.col("weight")

    def weighted_count(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, weight)))

    def weighted_mean(measure: str) -> Column:
        return safe_divide(F.sum(F.col(measure) * weight), F.sum(weight))

    return split_df.agg(
        weighted_count(F.col("split") == "train").alias("train_rows"),
        weighted_count(F.col("split") == "test").alias("test_rows"),
        F.lit(accuracy.first()[0]).cast("double").alias("accuracy"),
        F.lit(importances.get("grade")).cast("double").alias("grade_importance"),
        F.lit(importances.get("attendance_percent"))
        .cast("double")
        .alias("attendance_importance"),
        percentage(weighted_count(F.col("passed") == 1), F.sum(weight)).alias(
            "pass_rate"
        ),
        weighted_mean("grade").alias("avg_grade"),
        weighted_mean("attendance_percent").alias("avg_attendance"),
    )


def rank_features(spark: SparkSession, model: PassModel) -> DataFrame:
    """Return one row per feature with its importance, highest first."""
    ranked = sorted(model.importances.items(), key=lambda item: -(item[1] or 0))
    return create_local_df(spark, ranked, "feature string, importance double")


def example_cases(spark: SparkSession) -> DataFrame:
    """Return ``EXAMPLE_CASES`` as a DataFrame ready for scoring."""
    return create_local_df(spark, EXAMPLE_CASES, "attendance_percent int, grade int")


def predict_outcomes(df: DataFrame, model: PassModel) -> DataFrame:
    """Add ``pass_probability`` and an ``outcome`` of ``PASS`` or ``FAIL`` to each row."""
    outcome = F.when(F.col("predicted") == 1, "PASS").otherwise("FAIL")
    return model.score(df).withColumn("outcome", outcome).drop("predicted")

"""Machine learning queries over the historical data in a staging directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.ml import anomalies, early_warning, features, passing, segmentation
from starmart.scratch import discarding_intermediates, keeps_only_result
from starmart.settings import DEFAULTS
from starmart.sources.staging import Staging
from starmart.warehouse.star import Star, build_history_star


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade, attendance and fee of every complete result as z-scores."""
    results = features.get_results_with_program(_star(spark, data_dir))
    return (
        features.Scaling.fit(results)
        .transform(results)
        .select("record_id", *features.Z_SCORES)
    )


@keeps_only_result
def student_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean grade, attendance and fee of each of the three segments."""
    return segmentation.segment_profiles(_get_segmented_results(spark, data_dir))


def student_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment assigned to every complete result."""
    return _get_segmented_results(spark, data_dir, "record_id", "student_id").drop(
        *features.MEASURES
    )


@keeps_only_result
def program_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each program's results by segment to show where support is needed."""
    return segmentation.segment_distribution_by_program(
        _get_segmented_results(spark, data_dir, "program")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 70/30 train/test assignment of every complete result."""
    return _get_split_results(spark, data_dir).select("record_id", "passed", "split")


@keeps_only_result
def pass_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass model's accuracy and feature importances with overall pass statistics."""
    split_df = passing.aggregate_duplicate_results(_get_split_results(spark, data_dir))
    return passing.evaluate(split_df, passing.PassModel.fit(split_df, DEFAULTS.seed))


@keeps_only_result
def pass_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass model's prediction for every result in the test set."""
    split_df = _get_split_results(spark, data_dir)
    return passing.holdout_predictions(
        split_df, passing.PassModel.fit(split_df, DEFAULTS.seed)
    )


@discarding_intermediates()
def pass_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pass model's features by descending importance."""
    model = passing.PassModel.fit(_get_split_results(spark, data_dir), DEFAULTS.seed)
    return passing.rank_features(spark, model)


@keeps_only_result
def pass_confusion_without_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of a pass model trained on attendance only."""
    feature_cols = ["attendance_percent"]
    split_df = passing.aggregate_duplicate_results(
        _get_split_results(spark, data_dir), feature_cols
    )
    return passing.confusion_matrix(
        split_df, passing.PassModel.fit(split_df, DEFAULTS.seed, feature_cols)
    )


@discarding_intermediates()
def pass_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass model's predictions for the example (attendance, grade) pairs."""
    model = passing.PassModel.fit(_get_split_results(spark, data_dir), DEFAULTS.seed)
    return passing.predict_outcomes(passing.example_cases(spark), model)


def early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of this year's results with a model trained on earlier years."""
    year_start = DEFAULTS.as_of.replace(month=1, day=1)
    return early_warning.failure_risks(_star(spark, data_dir), year_start)


@keeps_only_result
def early_warning_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted failure risks with observed failure rates."""
    return early_warning.calibration(early_warning_model(spark, data_dir))


def finance_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most anomalous 5% of finance records."""
    return anomalies.get_flagged_records(_get_scored_transactions(spark, data_dir))


def finance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and flag of every complete finance record."""
    return anomalies.labelled_scores(_get_scored_transactions(spark, data_dir))


def finance_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, rate and amounts of finance anomalies."""
    return anomalies.summarize_anomalies(_get_scored_transactions(spark, data_dir))


def finance_anomalies_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finance anomalies by department."""
    return anomalies.summarize_anomalies(
        _get_scored_transactions(spark, data_dir), "department_id", "department_name"
    )


def _star(spark: SparkSession, data_dir: str) -> Star:
    return build_history_star(Staging(spark, data_dir))


def _get_segmented_results(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return segmentation.segment_results(
        _star(spark, data_dir), DEFAULTS.seed, extra_cols
    )


def _get_split_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return passing.split_results(_star(spark, data_dir), DEFAULTS.seed)


def _get_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.score_transactions(_star(spark, data_dir), DEFAULTS.seed)

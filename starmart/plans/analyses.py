"""Jobs that persist the results of the three analyses as tables.

Each job fits its model once, publishes every result to ``<folder>/<result>``, and returns the
results read back from storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.ml import anomalies, features, passing, segmentation
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import run_concurrently
from starmart.sources.files import join_path
from starmart.sources.stored import publish_table
from starmart.warehouse.star import Star

Results = dict[str, DataFrame]


@discarding_intermediates()
def store_segments(
    spark: SparkSession, star: Star, output_dir: str, seed: int
) -> Results:
    """Publish segment profiles and assignments, and save the model as ``segment_model``."""
    results_df = materialize(features.get_results_with_program(star).drop("program"))
    model = segmentation.SegmentModel.fit(results_df, seed)
    model.save(spark, join_path(output_dir, "segment_model"))
    segmented_df = model.transform(results_df)
    return _publish(
        spark,
        output_dir,
        segment_profiles=segmentation.segment_profiles(segmented_df),
        segment_members=segmented_df.select("record_id", "student_id", "segment"),
    )


@discarding_intermediates()
def store_pass_model(
    spark: SparkSession, star: Star, output_dir: str, seed: int
) -> Results:
    """Publish the pass model's results, and save the model as ``pass_model`` for later scoring."""
    split = passing.aggregate_duplicate_results(passing.split_results(star, seed))
    model = passing.PassModel.fit(split, seed)
    model.save(spark, join_path(output_dir, "pass_model"))
    return _publish(
        spark,
        output_dir,
        pass_model_summary=passing.evaluate(split, model),
        pass_feature_ranking=passing.rank_features(spark, model),
        pass_examples=passing.predict_outcomes(passing.example_cases(spark), model),
    )


def store_anomalies(
    spark: SparkSession, star: Star, output_dir: str, seed: int
) -> Results:
    """Publish the finance records flagged for review and an anomaly summary."""
    scored_df = anomalies.score_transactions(star, seed)
    return _publish(
        spark,
        output_dir,
        anomalies=anomalies.get_flagged_records(scored_df),
        anomaly_summary=anomalies.summarize_anomalies(scored_df),
    )


ANALYSES = {
    "segmentation": store_segments,
    "prediction": store_pass_model,
    "anomalies": store_anomalies,
}


def _publish(spark: SparkSession, output_dir: str, **results: DataFrame) -> Results:
    write_tasks = [
        partial(publish_table, results[name], join_path(output_dir, name))
        for name in results
    ]
    return dict(zip(results, run_concurrently(spark, write_tasks)))

import random
from collections import Counter

import numpy as np
import pytest

from starmart.ml import segmentation
from starmart.ml.features import MEASURES, get_results_with_program
from starmart.ml.segmentation import SEGMENTS, SegmentModel
from starmart.session import configured
from starmart.sources.staging import Staging
from starmart.warehouse.star import build_history_star
from tests.helpers import rows


def predict_segments(stage, points: list[tuple]) -> list[str]:
    records = [{"student_id": 1, **dict(zip(MEASURES, point))} for point in points]
    segmented_df = segmentation.segment_results(
        build_history_star(stage(academic_records=records)), 42
    )
    return [segment for _, segment in rows(segmented_df, "record_id", "segment")]


def test_recovers_synthetic_clusters_and_labels_them_by_grade(stage):
    rng = random.Random(1)
    centroids = [(90, 60, 500), (65, 95, 750), (40, 70, 1000)]
    points = [
        tuple(rng.gauss(value, 2) for value in centroid) for centroid in centroids * 100
    ]
    assert predict_segments(stage, points) == list(SEGMENTS) * 100


@pytest.mark.parametrize(
    ("grades", "places"),
    [
        ([70, 70], [0, 0]),
        ([40, 90, 40], [1, 0, 1]),
        ([100] * 50 + [10.01, 10], [0] * 50 + [1, 2]),
    ],
)
def test_segment_count_is_limited_by_distinct_points(stage, grades, places):
    actual = predict_segments(stage, [(grade, 80, 500) for grade in grades])
    assert actual == [SEGMENTS[index] for index in places]


def test_segmentation_converges_deterministically_with_exact_summaries(
    spark, larger_sample_dir
):
    star = build_history_star(Staging(spark, larger_sample_dir))
    segmented_df = segmentation.segment_results(star, 42)
    records = rows(segmented_df, "record_id", "segment", "program", *MEASURES)
    points = np.array([record[3:] for record in records], dtype=float)
    labels = np.array([SEGMENTS.index(record[1]) for record in records])

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.995

    profiles = segmentation.segment_profiles(segmented_df).collect()
    assert [row[:2] for row in profiles] == list(zip(SEGMENTS, np.bincount(labels)))
    assert np.array([row[2:] for row in profiles]) == pytest.approx(centroids)

    expected_counts = Counter(record[1:3] for record in records)
    for program, total, *counts in rows(
        segmentation.segment_distribution_by_program(segmented_df)
    ):
        assert counts == [expected_counts[segment, program] for segment in SEGMENTS]
        assert total == sum(counts)

    conf_overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, conf_overrides):
        rerun_rows = rows(
            segmentation.segment_results(star, 42), "record_id", "segment"
        )
    assert rerun_rows == [record[:2] for record in records]


def test_loaded_model_labels_subset_consistently_with_full_dataset(
    spark, sample_dir, tmp_path
):
    results_df = get_results_with_program(
        build_history_star(Staging(spark, sample_dir))
    )
    model = SegmentModel.fit(results_df, 42)
    model.save(spark, str(tmp_path))
    labelled_df = SegmentModel.load(spark, str(tmp_path)).transform(
        results_df.filter("grade > 60")
    )
    assert rows(labelled_df) == rows(model.transform(results_df).filter("grade > 60"))

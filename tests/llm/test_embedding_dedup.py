import math

import numpy as np

from starmart.llm import queries
from starmart.llm.crosscheck import EMBEDDING_DUPLICATE_GROUPS_SQL
from starmart.llm.embedding_dedup import embedding_duplicates
from starmart.llm.vector_cells import IndexConfig, spherical_kmeans
from starmart.session import create_local_df
from tests.helpers import rows
from tests.llm.corpus import (
    assert_equals_sql,
    find_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def deduplicate(
    spark, vectors: np.ndarray, index: IndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `embedding_duplicates` output rows and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    embeddings_df = create_local_df(
        spark, [(*row, 0) for row in enumerate(vectors.tolist())], EMBEDDING_SCHEMA
    )
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (normalized @ normalized.T >= index.threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    return np.array(rows(embedding_duplicates(embeddings_df, index))), adjacency


def test_kmeans_finds_one_centroid_per_tight_cluster():
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(4, 16)))
    vectors = generate_vectors_at_similarity(
        centres[rng.integers(4, size=400)], 0.99, rng
    )
    centroids = spherical_kmeans(vectors, 12, max_cosine=0.93)
    assert len(centroids) == 4 and ((centres @ centroids.T).max(axis=1) > 0.999).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    above_threshold, below_threshold = (
        generate_vectors_at_similarity(originals, cosine, rng)
        for cosine in (0.931, 0.929)
    )
    vectors = np.vstack([originals, above_threshold[:1_000], below_threshold[1_000:]])
    actual, adjacency = deduplicate(
        spark, vectors, IndexConfig(cell_size=256, max_children=24)
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.95 * adjacency.sum() > 0


def test_counts_duplicates_exactly_in_large_cluster(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 32)))
    sizes = {1: 200, 0.99: 300, 0.95: 90}
    cluster_vectors = [
        generate_vectors_at_similarity(centre.repeat(size, 0), cosine, rng)
        for cosine, size in sizes.items()
    ]
    vectors = rng.permutation(
        np.vstack([*cluster_vectors, rng.normal(size=(1_000, 32))])
    )
    actual, adjacency = deduplicate(spark, vectors * 1e-3, IndexConfig(cell_size=64))
    assert (actual[:, 1] == adjacency.sum(axis=1)).all()
    assert dict(actual[:, [0, 2]]) == find_connected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )


def test_invalid_vectors_and_null_or_mismatched_labels_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [math.inf, 1],
    ] * 2
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    input_rows += [
        (1, [1, 1], 1),
        (2, [3e38, 3e38], 1),
        (2, [3e38, 3e38], 1),
        (None, [1, 1], 1),
    ]
    input_rows += [
        (3, [1, 1], 2),
        (4, [1, 1], None),
        (5, [1, 1], None),
        (6, [1, 1, 0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, input_rows, EMBEDDING_SCHEMA)
    )
    singletons = [(n, 0, n, True) for n in (3, 4, 5, 6, *range(10, 24))]
    expected = [(1, 1, 1, True), (2, 1, 1, False), *singletons]
    assert rows(embedding_duplicates(embeddings_df, within="label")) == expected


def test_matches_reference_sql_on_sample_data(spark, larger_sample_dir):
    groups_df = queries.embedding_duplicate_groups(spark, larger_sample_dir)
    assert_equals_sql(
        groups_df, EMBEDDING_DUPLICATE_GROUPS_SQL, larger_sample_dir, "embeddings"
    )

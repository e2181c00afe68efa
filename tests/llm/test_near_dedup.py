import random
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import queries, shingles
from starmart.llm.chosen_path import required_tree_count
from starmart.llm.crosscheck import NEAR_DUPLICATE_GROUPS_SQL
from starmart.llm.near_dedup import SearchConfig, near_duplicates
from tests.helpers import rows
from tests.llm.corpus import (
    assert_equals_sql,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


def get_shingles(text: str | None, shingle_words: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    return {tuple(words[start : start + shingle_words]) for start in starts}


def brute_force_near_dedup(
    texts: dict[int, str | None], shingle_words: int
) -> list[tuple]:
    sets = {doc_id: get_shingles(text, shingle_words) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    roots = find_connected_components(sets, edges)
    return sorted(
        (member_id, len(sets[member_id]), root, member_id == root)
        for member_id, root in roots.items()
    )


def test_shingle_counts_intersections_and_minhash_match_reference_sets():
    rng = random.Random(1)
    base_text = generate_text(rng, 5_000)
    texts = [
        base_text,
        base_text.upper(),
        replace_random_words(rng, base_text, 300),
        "one two",
        "one\ttwo",
        "two one",
        "",
    ]
    reference_sets = [get_shingles(text, 3) for text in texts]
    hashed_sets = shingles.shingle_sets([text.encode() for text in texts], 3)
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))
    intersection_sizes = shingles.pairwise_intersection_sizes(hashed_sets)
    assert all(
        intersection_sizes[a, b] == len(reference_sets[a] & reference_sets[b])
        for a, b in combinations(range(7), 2)
    )

    base_sketches, edited_sketches = (
        shingles.sketch_matrix(
            [shingles.minhash_sketch(shingle_set, seed) for seed in range(30)]
        )
        for shingle_set in (hashed_sets[0], hashed_sets[2])
    )
    jaccard = len(reference_sets[0] & reference_sets[2]) / len(
        reference_sets[0] | reference_sets[2]
    )
    assert np.mean(base_sketches == edited_sketches) == pytest.approx(
        jaccard, abs=0.025
    )


def test_required_tree_count_increases_with_depth_and_recall():
    assert required_tree_count(1.0, 9, 0.999) == 1
    assert (
        required_tree_count(0.8, 3, 0.99)
        < required_tree_count(0.8, 9, 0.99)
        < required_tree_count(0.8, 9, 0.9999)
    )


def test_matches_reference_sql_on_sample_data(spark, larger_sample_dir):
    groups_df = queries.near_duplicate_groups(spark, larger_sample_dir)
    assert_equals_sql(
        groups_df, NEAR_DUPLICATE_GROUPS_SQL, larger_sample_dir, "documents"
    )


def test_borderline_pairs_chains_and_large_clusters_match_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for pair_id in range(120):
        words = [f"w{pair_id}x{position}" for position in range(101 + pair_id % 2)]
        texts += [" ".join(words), " ".join(words[:81])]
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 4))
    tight_cluster_base = generate_text(rng, 100)
    loose_cluster_base = generate_text(rng, 100)
    texts += chain + [
        replace_random_words(rng, tight_cluster_base, rng.choice([0, 1, 1, 1, 5, 7]))
        for _ in range(300)
    ]
    texts += [replace_random_words(rng, loose_cluster_base, 4) for _ in range(150)]
    rng.shuffle(texts)
    result_df = near_duplicates(
        documents(spark, texts), SearchConfig(shingle_words=2, leaf_size=16)
    )
    assert rows(result_df) == brute_force_near_dedup(dict(enumerate(texts)), 2)


def test_edge_case_rows_match_brute_force(odd_documents, odd_texts):
    assert rows(near_duplicates(odd_documents)) == brute_force_near_dedup(odd_texts, 5)

import random
from collections import Counter

import pytest

from starmart.llm import mixing, queries
from starmart.session import create_local_df
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import words_of

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def make_source_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    texts = [
        ("w " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(texts)],
        SOURCE_DOCUMENT_SCHEMA,
    )


def test_caps_targets_and_redistributes_excess_until_all_are_within_cap(spark):
    sizes_by_source = {"B": [500], "a": [10], "é": [45, 45], None: [400]}
    plan_df = mixing.plan_mix(
        make_source_documents(spark, sizes_by_source),
        mixing.round_robin_weights(1, 2, 3),
    )
    assert dict(rows(plan_df, "source", "target")) == {
        "B": 350,
        "a": 30,
        "é": 270,
        None: 350,
    }
    assert rows(plan_df.filter("source IN ('a', 'é')"), "copies") == [(3,)] * 3


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sizes_by_source = {
        name: rng.choices(range(40), k=count)
        for name, count in zip("abc", (900, 300, 70))
    }
    docs_df = make_source_documents(spark, sizes_by_source)
    weights = mixing.fixed_weights({"a": 4, "b": 5}, default=1)
    plan_df = mixing.plan_mix(docs_df, weights, fan_in=12)
    totals = plan_df.groupBy("source", "target").sum("taken").collect()
    total_words = sum(map(sum, sizes_by_source.values()))
    assert {
        source: target / total_words for source, target, _ in totals
    } == pytest.approx({"a": 0.4, "b": 0.5, "c": 0.1})
    assert all(
        abs(sampled_words - target) <= 39 / 2 for _, target, sampled_words in totals
    )
    assert plan_df.filter(
        "size > 0 AND abs(copies - target / source_size) >= 1"
    ).isEmpty()
    assert rows(mixing.plan_mix(docs_df.repartition(5), weights, fan_in=12)) == rows(
        plan_df
    )


def test_meets_budget_with_skewed_document_sizes(spark):
    docs_df = make_source_documents(spark, {"a": [1_000] + [4] * 500})
    plan_df = mixing.plan_mix(docs_df, mixing.round_robin_weights(1), budget=0.5)
    assert sum(row.taken for row in plan_df.collect()) == 1_500


def test_sampling_rate_is_independent_of_document_size(spark):
    docs_df = make_source_documents(spark, {"a": [1, 5, 25] * 2_000})
    plan_df = mixing.plan_mix(docs_df, mixing.tempered_weights(0.5), budget=0.3)
    sampling_rates = collect_as_dict(
        plan_df.groupBy("size").avg("copies"), "size", "avg(copies)"
    )
    assert sampling_rates == pytest.approx(dict.fromkeys([1, 5, 25], 0.3), abs=0.035)


def test_edge_case_rows_are_counted_once_and_replicated_as_planned(
    spark, odd_corpus_dir, odd_documents, odd_texts
):
    plan_df = queries.source_mix(spark, odd_corpus_dir)
    assert plan_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    expected_sizes = {doc_id: len(words_of(text)) for doc_id, text in odd_texts.items()}
    assert collect_as_dict(plan_df, "doc_id", "size") == expected_sizes
    assert all(
        row.taken == row.copies * row.size <= 3 * row.size for row in plan_df.collect()
    )

    mixed_df = mixing.apply_mix(odd_documents, plan_df)
    assert mixed_df.dtypes == odd_documents.dtypes
    copy_counts = Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id"))
    assert copy_counts == Counter(collect_as_dict(plan_df, "doc_id", "copies"))

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from starmart.llm import queries
from starmart.scratch import materialize, shared_folder
from starmart.session import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    replace_random_words,
    generate_text,
)

QUERIES = [
    queries.source_mix,
    queries.exact_duplicate_groups,
    queries.page_articles,
    queries.document_licenses,
    queries.documents_without_repeats,
    queries.embedding_duplicate_groups,
    queries.near_duplicate_groups,
    queries.document_languages,
    queries.document_shards,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_docs = [
        (generate_text(rng, 150, name), name) for name in list(SYLLABLES) * 30
    ]
    (first_text, language), (second_text, _) = clean_docs[0], clean_docs[3]
    texts_to_drop = [
        "404 ...",
        first_text.replace(" ", "\n"),
        replace_random_words(rng, second_text, 1),
    ]
    texts = clean_docs + [(text, language) for text in texts_to_drop]
    rows = [
        (n, text, lang, "ab"[n % 2], len(text)) for n, (text, lang) in enumerate(texts)
    ]

    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs_df = materialize(stage(spark, docs_df, ""))
        doc_level_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        id_counts_by_stage[name] = Counter(row.doc_id for row in doc_level_df.collect())
    assert id_counts_by_stage["language_id"] == Counter([*range(90), 91, 92])
    assert id_counts_by_stage["exact_dedup"] == Counter([*range(90), 92])
    assert id_counts_by_stage["near_dedup"] == Counter(range(90))
    assert Counter(
        doc_id % 2 for doc_id in id_counts_by_stage["source_mix"].elements()
    ) == {0: 30, 1: 60}
    assert id_counts_by_stage["packing"] == id_counts_by_stage["source_mix"]


def test_handles_edge_case_rows_and_cleans_up_intermediate_tables(
    spark, odd_corpus_dir
):
    existing_tables = set(Path(shared_folder(spark)).glob("table-*"))
    packed_doc_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, odd_corpus_dir).collect()
    }
    assert packed_doc_ids and packed_doc_ids.isdisjoint(
        {None, -2, -1, 0, 1, 3, 6, 7, 9, 11}
    )
    assert len(set(Path(shared_folder(spark)).glob("table-*")) - existing_tables) == 1


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []

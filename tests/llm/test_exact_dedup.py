import random
from collections import defaultdict

from starmart.llm import queries
from starmart.llm.crosscheck import EXACT_DUPLICATE_GROUPS_SQL
from starmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.helpers import rows
from tests.llm.corpus import assert_equals_sql, documents, generate_text, words_of


def brute_force_exact_dedup(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)):
        groups["".join(words_of(texts[doc_id]))].append(doc_id)
    return sorted(
        (member_id, ids[0], len(ids), member_id == ids[0])
        for ids in groups.values()
        for member_id in ids
    )


def test_matches_reference_sql_on_sample_data(spark, larger_sample_dir):
    groups_df = queries.exact_duplicate_groups(spark, larger_sample_dir)
    assert_equals_sql(
        groups_df, EXACT_DUPLICATE_GROUPS_SQL, larger_sample_dir, "documents"
    )


def test_chunked_hashing_matches_brute_force_for_large_duplicate_group(spark):
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 12, "east")
    texts = [duplicate_text + " " * (n % 5) for n in range(600)] + [
        generate_text(rng, n % 9) for n in range(60)
    ]
    result_df = exact_duplicates(documents(spark, texts), chunk_bytes=7)
    assert rows(result_df) == brute_force_exact_dedup(dict(enumerate(texts)))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["abcd", "ab cd", "abcdabcd", "abcd abcd", "abce", "a b c d"]
    result_df = exact_duplicates(documents(spark, texts), chunk_bytes=4, modulus=1)
    assert rows(result_df) == brute_force_exact_dedup(dict(enumerate(texts)))


def test_deduplicates_edge_case_rows_and_preserves_schema(odd_documents, odd_texts):
    expected = brute_force_exact_dedup(odd_texts)
    assert rows(exact_duplicates(odd_documents)) == expected
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    expected_retained = [
        (doc_id, odd_texts[doc_id])
        for doc_id, *_, is_retained in expected
        if is_retained
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected_retained

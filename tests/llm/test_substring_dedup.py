import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from starmart.llm.queries import documents_without_repeats, read_table
from starmart.llm.substring_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from starmart.llm.words import Words
from starmart.session import configured
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import documents, replace_random_words, generate_text, words_of


def brute_force_substring_dedup(
    texts: list[str], passage_words: int, within_documents: bool = False
) -> list[tuple]:
    """Compute the expected deduplication output by indexing every occurrence of each word n-gram."""
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for offset in range(len(words) - passage_words + 1):
            ngram_index[tuple(words[offset : offset + passage_words])].append(
                (doc_id, offset)
            )
    offsets_to_remove = defaultdict(set)
    ids_with_duplicates = set()
    for occurrences in ngram_index.values():
        (first_doc_id, first_offset), (last_doc_id, _) = occurrences[0], occurrences[-1]
        for doc_id, offset in occurrences:
            if doc_id > first_doc_id or (
                within_documents and offset >= first_offset + passage_words
            ):
                offsets_to_remove[doc_id].update(range(offset, offset + passage_words))
            if last_doc_id > first_doc_id:
                ids_with_duplicates.add(doc_id)

    results = []
    for doc_id, text in enumerate(texts):
        words = enumerate(re.finditer(r"\S+", text, re.ASCII))
        runs = [
            list(run)
            for is_removed, run in groupby(
                words, lambda w: w[0] in offsets_to_remove[doc_id]
            )
            if is_removed
        ]
        spans = [(run[0][1].start(), run[-1][1].end()) for run in runs]
        remaining_text = text
        for start, end in reversed(spans):
            remaining_text = remaining_text[:start] + remaining_text[end:]
        results.append(
            (
                doc_id,
                remaining_text,
                len(text) - len(remaining_text),
                spans,
                doc_id in ids_with_duplicates,
            )
        )
    return results


def generate_overlapping_texts(rng: random.Random, count: int) -> list[str]:
    """Build texts from overlapping excerpts of around passage length, with random whitespace."""
    sources = [
        generate_text(rng, 400, language).split()
        for language in ("north", "south", "east")
    ]
    sources += [
        rng.choices("abc", k=400),
        ["la"] * 400,
        generate_text(rng, 7).split() * 60,
    ]
    texts = []
    for _ in range(count):
        words = []
        for source in rng.choices(sources, k=rng.randint(0, 4)):
            start = rng.randrange(300)
            words += source[start : start + rng.randint(15, 110)]
            words += generate_text(rng, rng.choice([0, 0, 1, 20])).split()
        texts.append(
            "".join(word + rng.choice([*"      \n\t", " \r\n"]) for word in words)
        )
    return [*texts, *texts[:5], texts[7].upper()]


def test_gear_hashes_match_rolling_hash_recurrence():
    data = random.Random(1).randbytes(300)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(gear_hashes(bytes([byte]))[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = generate_text(random.Random(1), 600).encode()
    versions = (text, b"three new words " + text)
    boundaries, shifted_boundaries = (
        np.unique(find_chunk_boundaries(Words([version]), 10)) for version in versions
    )
    assert np.diff(boundaries[1:]).max() <= 10
    assert (
        boundaries[boundaries > 15].tolist()
        == (shifted_boundaries[shifted_boundaries > 18] - 3).tolist()
    )


def test_keeps_only_first_occurrence_of_long_passages(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 50, "south") for _ in range(150)]
    passages += [" ".join(rng.choices("abcdefghijklmnop", k=50)) for _ in range(150)]
    short_passage = generate_text(rng, 49)
    contexts = [
        (
            generate_text(rng, rng.randint(1, 30)),
            f"{generate_text(rng, 9)}\n{short_passage}",
        )
        for _ in range(900)
    ]
    texts = [
        f"{start} {passage} {end}"
        for passage, (start, end) in zip(passages * 3, contexts)
    ]
    texts = [text.replace("\n", f" {doc_id}\n") for doc_id, text in enumerate(texts)]
    docs_df = documents(spark, texts)
    actual = rows(remove_repeated_passages(docs_df))
    assert actual[:300] == [
        (doc_id, text, 0, [], True) for doc_id, text in enumerate(texts[:300])
    ]
    for doc_id, remaining_text, removed_chars, ((start, end),), _ in actual[300:]:
        text = texts[doc_id]
        assert (remaining_text, removed_chars) == (
            text[:start] + text[end:],
            end - start,
        )
        assert text[start:end] in texts[doc_id % 300] + texts[doc_id - 300]
        assert passages[doc_id % 300] in text[start:end]
    assert rows(remove_repeated_passages(docs_df.coalesce(1))) == actual


@pytest.mark.parametrize(
    ("passage_words", "chunk_words", "within_documents"),
    [(50, 12, False), (50, 41, True), (20, 1, True), (90, 5, False)],
)
def test_removed_spans_match_brute_force(
    spark, passage_words, chunk_words, within_documents
):
    texts = generate_overlapping_texts(random.Random(passage_words), 150)
    result_df = remove_repeated_passages(
        documents(spark, texts),
        passage_words=passage_words,
        chunk_words=chunk_words,
        within_documents=within_documents,
    )
    assert rows(result_df) == brute_force_substring_dedup(
        texts, passage_words, within_documents
    )


def test_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    ids, texts = zip(
        *rows(read_table(spark, larger_sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (ids[index], *fields)
        for index, *fields in brute_force_substring_dedup(list(texts), 50)
    ]
    assert rows(documents_without_repeats(spark, larger_sample_dir)) == expected


def test_notice_in_every_document_does_not_cause_shuffle_skew(
    spark, small_groups_are_hot, shuffled_rows_per_task
):
    rng = random.Random(4)
    notice = generate_text(rng, 49)
    suffixes = [f"end{index}" for index in range(1_500)]
    texts = [f"{notice} {rng.choice(suffixes)}" for _ in range(3_000)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:50]]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert rows(
            remove_repeated_passages(documents(spark, texts))
        ) == brute_force_substring_dedup(texts, 50)
    assert max(shuffled_rows_per_task()) < len(texts) / 3


def test_removes_duplicate_lines_exactly_and_within_document_dedup_is_opt_in(spark):
    rng = random.Random(3)
    shared_line, first_body, second_body, repeated_line = (
        generate_text(rng, num_words) for num_words in (70, 12, 12, 60)
    )
    texts = [
        f"{shared_line}\n{first_body}\n{shared_line}",
        f"{shared_line}\n{second_body}\n{shared_line}\nend",
        f"{repeated_line}\n{repeated_line}",
    ]
    docs_df = documents(spark, texts)
    remaining_text = f"\n{second_body}\n\nend"
    actual = rows(remove_repeated_passages(docs_df), "doc_id", "text", "has_duplicate")
    assert actual == [
        (0, texts[0], True),
        (1, remaining_text, True),
        (2, texts[2], False),
    ]
    actual = collect_as_dict(
        remove_repeated_passages(docs_df, within_documents=True), "doc_id", "text"
    )
    assert actual == {
        0: f"{shared_line}\n{first_body}\n",
        1: remaining_text,
        2: f"{repeated_line}\n",
    }


def test_removes_only_duplicate_passages_from_edge_case_rows(odd_documents, odd_texts):
    actual = collect_as_dict(remove_repeated_passages(odd_documents), "doc_id", "text")
    assert actual == odd_texts | {7: "", 8: "", 10: " tor", 11: "\n"}

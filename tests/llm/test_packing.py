import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import WindowCapacityTree, assemble_sequences, pack_documents
from starmart.llm.tokenizing import CachingEncoder, read_tokenizer, shared_encoder
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

EDGE_CASE_FRAGMENTS = [*" \n\t  　\x85\x1c.,'aslé1漢😀\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(chunks: list) -> Counter:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer_ids(definition, ids_of, texts):
    encoded = shared_encoder(definition).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_caching_encoder_falls_back_to_full_text_for_other_tokenizer_types():
    definition = read_tokenizer("word_bpe_49k.json")
    text = "Two  Words, and more."
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert CachingEncoder(definition).encode([text.encode()])[0].tolist() == expected


@pytest.mark.parametrize("size", [1, 37, 64])
def test_segment_tree_finds_best_fit_window(size):
    rng, tree, remaining_capacities = random.Random(1), WindowCapacityTree(size), []
    for length in rng.choices(range(1, size + 1), k=500):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=size,
        )
        window, offset = tree.place(length)
        remaining_capacities += [size] * (window == len(remaining_capacities))
        assert remaining_capacities[window] == best_fit == size - offset
        remaining_capacities[window] -= length


def test_documents_round_trip_through_densely_packed_sequences(
    spark, definition, ids_of
):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(900)]
    docs_df = documents(spark, texts)
    options = {"window": 100, "documents_per_bucket": 400}
    packed_df = pack_documents(docs_df, definition, **options).cache()
    sequences = collect_as_dict(
        assemble_sequences(packed_df, window=100), "sequence_id", "input_ids"
    )
    restored_ids = [[] for _ in texts]
    chunks = sorted(packed_df.collect())
    for chunk in chunks:
        restored_ids[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored_ids == [[*ids_of(text), 0] for text in texts]
    assert all(chunk.start % 100 == 0 for chunk in chunks)
    assert get_sequence_lengths(chunks).total() > 0.97 * 100 * len(sequences)
    assert all(
        len(ids) == 100 or len(ids).bit_count() == 1 for ids in sequences.values()
    )
    assert rows(pack_documents(docs_df.repartition(3), definition, **options)) == rows(
        packed_df
    )


def test_packs_all_edge_case_rows_without_truncation(spark, odd_corpus_dir, ids_of):
    chunks = queries.packed_pieces(spark, odd_corpus_dir).collect()
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_documents():
        ids = np.array([*ids_of(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk_tokens = ids[start : start + 1024]
            expected[
                doc_id, start, len(chunk_tokens), zlib.crc32(chunk_tokens), len(ids)
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert max(get_sequence_lengths(chunks).values()) == 1024
    assert sorted(chunk.copy for chunk in chunks if chunk.doc_id == 6) == [0, 1, 2]

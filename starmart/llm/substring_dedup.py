"""Substring deduplication using content-defined chunking with a gear rolling hash.

A chunk boundary follows each word whose trailing gear hash is the minimum in a lookahead window.
Boundaries depend only on nearby bytes, so an insertion affects only local boundaries and a passage
is chunked the same way wherever it appears. A chunk spans two boundaries far enough apart to make
chance matches unlikely. Using local minima instead of a hash threshold bounds the chunk length,
so every passage contains a complete chunk.

Chunks are deduplicated by digest. Each chunk carries a short checksum for every passage anchored
to it. Checksums are compared among chunks with the same digest, so a duplicate passage is removed
in full. Only digests, checksums and offsets are shuffled to find the duplicates.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import map_batch_slices, to_utf8_bytes
from starmart.llm.identity import hint_shuffle_hash, deduplicate_by_id
from starmart.llm.words import Words, code_point_offsets, ngram_hashes, mix64
from starmart.operators import skew
from starmart.operators.joins import join_lookup
from starmart.scratch import keeps_only_result, materialize

# One random value per byte. The hash has 16 bits, so it depends only on the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

# Enough words to exceed that 16-byte window, even if each is one letter plus a space.
_WARM_UP_WORDS = 9

# A chunk anchors at most ``reach`` passages, so this cap lets them fit in an integer bitmask.
_MAX_LOOKAHEAD_WORDS = 30

# A chunk's ``passages`` begin at consecutive words, starting from word index ``start``.
_CHUNK_SCHEMA = "id bigint, start int, passages int, digest bigint, checks array<int>, last_id bigint"
_CLEANED_SCHEMA = """id bigint, text string, removed_chars bigint,
    removed array<struct<start: int, end: int>>, has_duplicate boolean"""
_PASSAGE_KEYS = ["digest", "check"]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    passage_words: int = 50,
    chunk_words: int = 12,
    within_documents: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages and return each document's id, cleaned ``text`` and removal info.

    A word is removed if and only if it is part of a run of ``passage_words`` words that also
    appears in a document with a smaller id. Matching is case-sensitive and ignores differences in
    whitespace between words. With ``within_documents``, a run is also removed where it follows its
    first occurrence in the same document. ``chunk_words`` is the minimum chunk length and does not
    affect the result.

    ``removed`` lists the removed spans as ``start`` and ``end`` code point offsets in the original
    text, and ``removed_chars`` is their total length. ``has_duplicate`` is also set on the document
    that retains a shared passage.

    Null, empty and short texts are returned unchanged. Rows with a null id are dropped, rows are
    deduplicated by id, and empty input returns an empty result.
    """
    reach = min(
        (passage_words - chunk_words - _WARM_UP_WORDS) // 2 + 1, _MAX_LOOKAHEAD_WORDS
    )
    if reach < 1 or chunk_words < 1:
        raise ValueError(
            f"passage_words must exceed a positive chunk_words by {_WARM_UP_WORDS}"
        )
    texts = deduplicate_by_id(docs, id_col, text_col).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    digest_batch = partial(
        _digest_chunks,
        passage_words=passage_words,
        chunk_words=chunk_words,
        reach=reach,
    )
    should_remove = F.col("first.id") < F.col("id")
    if within_documents:
        should_remove |= F.col("first.word") + passage_words <= F.col("word")
    repeats = _find_repeats(
        map_batch_slices(texts, "text", digest_batch, _CHUNK_SCHEMA),
        should_remove,
        reach,
    )

    with_repeats = texts.join(hint_shuffle_hash(repeats), "id", "left")
    clean_batch = partial(_remove_repeats_in_batch, passage_words=passage_words)
    return map_batch_slices(
        with_repeats, "text", clean_batch, _CLEANED_SCHEMA
    ).withColumnRenamed("id", id_col)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, using recursive doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(words: Words, reach: int) -> np.ndarray:
    """Return the word offset of the chunk boundary in each sliding window of ``reach`` words."""
    windows = sliding_window_view(gear_hashes(words.data)[words.ends - 1], reach)
    return np.arange(len(windows)) + windows.argmin(axis=1) + 1


@keeps_only_result
def _find_repeats(chunks: DataFrame, should_remove: Column, reach: int) -> DataFrame:
    """Return ``is_shared`` and ``repeats`` (bitmasks of passages to remove) per affected ``id``."""
    chunks = materialize(chunks)
    is_resolved = F.col("last_id").isNull()
    all_passages_mask = (F.expr("shiftleft(1, passages)") - 1).alias("bits")
    resolved = chunks.filter(is_resolved).select(
        "id", "start", all_passages_mask, F.lit(True).alias("is_shared")
    )
    unresolved = chunks.filter(~is_resolved)
    compared = skew.transform_by_group_size(
        unresolved,
        skew.hot_group_condition(unresolved, ["digest"], fan_out=reach),
        ordinary=lambda df: _aggregate_chunk_decisions(
            _compare_colocated_chunks(df), should_remove
        ),
        hot=lambda df: _aggregate_chunk_decisions(
            _compare_skewed_chunks(df), should_remove
        ),
    )
    repeats = F.collect_list(F.when(F.col("bits") > 0, F.array("start", "bits")))
    return (
        compared.unionByName(resolved)
        .groupBy("id")
        .agg(repeats.alias("repeats"), F.bool_or("is_shared").alias("is_shared"))
    )


def _compare_colocated_chunks(chunks: DataFrame) -> DataFrame:
    """Compare passages after a single shuffle by digest, filtering out unique chunks first."""
    has_duplicates = (F.count("*").over(Window.partitionBy("digest")) > 1) | (
        F.col("last_id") > F.col("id")
    )
    passages = _explode_passages(
        chunks.withColumn("has_peers", has_duplicates).filter("has_peers")
    )
    window = Window.partitionBy(_PASSAGE_KEYS)
    return passages.withColumns(
        {name: agg.over(window) for name, agg in _first_last_aggregates().items()}
    )


def _compare_skewed_chunks(chunks: DataFrame) -> DataFrame:
    """Compare passages of digests too hot for one task via partial aggregates and a salted join."""
    passages = _explode_passages(chunks)
    aggs = (agg.alias(name) for name, agg in _first_last_aggregates().items())
    return join_lookup(
        passages, materialize(passages.groupBy(_PASSAGE_KEYS).agg(*aggs)), _PASSAGE_KEYS
    )


def _explode_passages(chunks: DataFrame) -> DataFrame:
    checksums = F.posexplode("checks").alias("bit", "check")
    passages = chunks.select("id", "start", "digest", "last_id", checksums)
    return passages.withColumn("word", F.col("start") + F.col("bit"))


def _first_last_aggregates() -> dict[str, Column]:
    """Return aggregates for a passage's ``first`` occurrence and ``last`` document id."""
    return {"first": F.min(F.struct("id", "word")), "last": F.max("last_id")}


def _aggregate_chunk_decisions(passages: DataFrame, should_remove: Column) -> DataFrame:
    """Aggregate to one row per chunk, keeping the digest as a key to avoid another shuffle."""
    is_shared = F.col("first.id") < F.col("last")
    removal_mask = F.bit_or(F.when(should_remove, F.expr("shiftleft(1, bit)")))
    return (
        passages.filter(should_remove | is_shared)
        .groupBy("digest", "id", "start")
        .agg(removal_mask.alias("bits"), F.bool_or(is_shared).alias("is_shared"))
        .drop("digest")
    )


def _digest_chunks(
    batch: pa.RecordBatch, passage_words: int, chunk_words: int, reach: int
) -> Sequence:
    """Compute chunk digests and passage checksums for a batch of documents.

    Each passage is anchored to the first chunk whose boundaries depend only on that passage.
    A chunk whose passages also appear in an earlier document of the batch is resolved locally: it
    has no checksums and a null ``last_id``, and the earlier chunk's ``last_id`` accounts for it.
    """
    words = Words([b" ".join(text.split()) for text in to_utf8_bytes(batch["text"])])
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    passage_starts = np.flatnonzero(
        np.arange(len(doc_indices)) + passage_words <= words.bounds[doc_indices + 1]
    )
    if not len(passage_starts):
        return []
    hashes = ngram_hashes(words.hashes(fold_case=False), passage_words)[passage_starts]

    boundaries = find_chunk_boundaries(words, reach)
    anchors = boundaries[passage_starts + _WARM_UP_WORDS - 1]
    chunk_starts, offsets, counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    byte_starts = words.starts[chunk_starts]
    byte_ends = words.ends[boundaries[chunk_starts + chunk_words - 1] - 1]
    contents = map(
        words.data.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
    )
    digests = np.fromiter(
        map(xxh3_64_intdigest, contents), np.uint64, len(chunk_starts)
    )

    ids = batch["id"].to_numpy()[doc_indices[chunk_starts]]
    min_ids, max_ids = _min_max_id_by_key(ids, np.add.reduceat(hashes, offsets))
    is_unresolved = ids == min_ids
    checksums = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts * is_unresolved)).astype(np.int32),
        hashes[np.repeat(is_unresolved, counts)].astype(np.int32),
    )
    word_offsets = passage_starts[offsets] - words.bounds[doc_indices[chunk_starts]]
    return (
        ids,
        word_offsets,
        counts,
        digests.view(np.int64),
        checksums,
        pa.array(max_ids, mask=~is_unresolved),
    )


def _min_max_id_by_key(
    ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each element, the minimum and maximum id among elements with the same key."""
    _, key_indices = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(ids), ids.max())
    max_ids = np.full(len(ids), ids.min())
    np.minimum.at(min_ids, key_indices, ids)
    np.maximum.at(max_ids, key_indices, ids)
    return min_ids[key_indices], max_ids[key_indices]


def _remove_repeats_in_batch(batch: pa.RecordBatch, passage_words: int) -> Sequence:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    results = [
        (
            _remove_spans(text, _get_removal_offsets(text, repeats, passage_words))
            if repeats
            else (text, 0, [])
        )
        for text, repeats in zip(texts, batch["repeats"].to_pylist())
    ]
    cleaned_texts, removed_chars, removed_spans = zip(*results)
    cleaned_texts = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    return (
        batch["id"],
        cleaned_texts,
        removed_chars,
        removed_spans,
        batch["is_shared"].fill_null(False),
    )


def _get_removal_offsets(
    text: bytes, repeats: list[list[int]], passage_words: int
) -> list[int]:
    """Return alternating start and end byte offsets of the spans to remove.

    Adjacent or overlapping passages are merged into one span.
    """
    starts, bitmasks = np.array(repeats).T
    chunk_indices, bit_indices = np.nonzero(
        bitmasks[:, None] >> np.arange(_MAX_LOOKAHEAD_WORDS) & 1
    )
    passage_starts = np.sort(starts[chunk_indices] + bit_indices)
    is_gap = np.diff(passage_starts) > passage_words
    first_starts = passage_starts[np.append(True, is_gap)]
    last_starts = passage_starts[np.append(is_gap, True)]
    words = Words([text])
    spans = np.column_stack(
        [words.starts[first_starts], words.ends[last_starts + passage_words - 1]]
    )
    return (spans - words.text_starts[0]).ravel().tolist()


def _remove_spans(text: bytes, offsets: list[int]) -> tuple:
    cleaned_text = b"".join(
        text[a:b] for a, b in zip([0, *offsets[1::2]], [*offsets[0::2], len(text)])
    )
    char_offsets = code_point_offsets(text, offsets)
    spans = [
        (char_offsets[start], char_offsets[end])
        for start, end in zip(offsets[0::2], offsets[1::2])
    ]
    return cleaned_text, sum(end - start for start, end in spans), spans

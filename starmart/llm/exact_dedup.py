"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A fingerprint treats the text's bytes as polynomial coefficients, evaluated at 256 modulo a prime
(Karp and Rabin, 1987). The fingerprint of a concatenation is the prefix's hash, shifted by the
suffix's length, plus the suffix's hash, so chunks of a large document can be hashed in parallel.
Fingerprints only identify candidate groups: a document is confirmed as a duplicate once all of
its chunks match those of the group's canonical document.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_batch_slices, to_utf8_bytes
from starmart.llm.identity import (
    RUNTIME_BLOOM_FILTER_CONF,
    prepare_id_filter,
    deduplicate_by_id,
    filter_kept_documents,
)
from starmart.llm.words import WHITESPACE
from starmart.operators.joins import join_lookup
from starmart.operators.tables import union_all
from starmart.scratch import keeps_only_result, materialize, store_with_metrics
from starmart.session import configured

# A 61-bit safe prime, so the powers of 256 do not repeat within any text.
MODULUS = 1_876_543_210_987_655_339

# Prepended to every text, since leading zero bytes would otherwise not affect the hash.
_HASH_PREFIX = b"\x01"

# Number of group members per copy of the canonical chunk. Bounds the comparison's buffer size.
_MEMBERS_PER_SALT_BUCKET = 128


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds. Null is treated as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE.decode(),
        F.coalesce(text, F.lit("")),
    )


@keeps_only_result
def exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] = without_white_space,
    carry: Sequence[str] = (),
    chunk_bytes: int = 1 << 16,
    modulus: int = MODULUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns.

    Texts are duplicates if ``normalize`` produces the same bytes. Each group keeps the text with
    the most code points before normalization, breaking ties by smallest id. Null and empty texts
    are equal. Rows with null ids are dropped, duplicate ids count once, and empty input returns an
    empty result. The result is the same for any ``chunk_bytes`` and any ``modulus`` below 2^62.
    """
    texts = deduplicate_by_id(docs, id_col, text_col).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).alias("text"),
        F.struct(id_col, *carry).alias("carried"),
    )
    content = normalize(F.col("text")).cast("binary").alias("content")
    length = F.coalesce(F.length("text"), F.lit(0)).alias("length")
    scanned = materialize(
        map_batch_slices(
            texts.select("id", "carried", length, content),
            "content",
            partial(_hash_or_chunk_batch, chunk_bytes=chunk_bytes, modulus=modulus),
            f"id bigint, carried {dict(texts.dtypes)['carried']}, length int, "
            "fingerprint bigint, chunks array<binary>",
        )
    )

    pending = _compute_fingerprints(scanned, modulus)
    verified = []
    while True:
        members = _assign_canonical_ids(pending)
        with configured(docs.sparkSession, RUNTIME_BLOOM_FILTER_CONF):
            collisions, metrics = store_with_metrics(
                materialize,
                _find_hash_collisions(texts, content, members, chunk_bytes),
                rows=F.count("*"),
            )
        if not metrics["rows"]:
            verified.append(members)
            break
        # Hash collision: regroup the documents that differ from their canonical one and retry.
        verified.append(
            _assign_canonical_ids(pending.join(collisions, "id", "left_anti"))
        )
        pending = materialize(pending.join(collisions, "id", "left_semi"))

    keep_id = F.coalesce("keep_id", "id")
    return scanned.join(union_all(verified), "id", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("id")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Drop the duplicates found by ``exact_duplicates``, preserving all columns."""
    decisions = exact_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    return filter_kept_documents(docs, decisions, id_col, text_col)


def _compute_fingerprints(scanned: DataFrame, modulus: int) -> DataFrame:
    """Return the ``id``, ``length`` and ``fingerprint`` of every document.

    Single-chunk documents were hashed during the scan. Chunks of longer documents are
    repartitioned and hashed here.
    """
    chunks = scanned.select(
        "id", "length", F.posexplode("chunks").alias("place", "chunk")
    )
    chunk_hashes = map_batch_slices(
        chunks.repartition("id", "place"),
        "chunk",
        partial(_hash_chunks, modulus=modulus),
        "id bigint, length int, place int, hash bigint, shift bigint",
    )

    def combine_hashes(acc: Column, chunk: Column) -> Column:
        shifted = acc.cast("decimal(19, 0)") * chunk["shift"].cast("decimal(19, 0)")
        return ((shifted + chunk["hash"]) % modulus).cast("bigint")

    ordered_hashes = F.array_sort(F.collect_list(F.struct("place", "hash", "shift")))
    multi_chunk_docs = chunk_hashes.groupBy("id", "length").agg(
        F.aggregate(
            ordered_hashes, F.lit(_HASH_PREFIX[0]).cast("bigint"), combine_hashes
        ).alias("fingerprint")
    )
    single_chunk_docs = scanned.filter(F.col("fingerprint").isNotNull()).select(
        multi_chunk_docs.columns
    )
    return single_chunk_docs.unionByName(materialize(multi_chunk_docs))


def _assign_canonical_ids(fingerprints: DataFrame) -> DataFrame:
    """Return ``id``, ``keep_id`` and ``group_size`` for documents that share a fingerprint."""
    canonical_id = F.min(F.struct(-F.col("length"), "id"))["id"]
    groups = fingerprints.groupBy("fingerprint").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    candidate_groups = materialize(groups.filter(F.col("group_size") > 1))
    members = join_lookup(fingerprints, candidate_groups, "fingerprint")
    return materialize(members.select("id", "keep_id", "group_size"))


def _find_hash_collisions(
    texts: DataFrame, content: Column, members: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ids of group members that differ from their canonical document in any chunk.

    Groups are salted, with the canonical document replicated to every salt bucket. Chunks are
    compared per bucket and position, so no task has to hold an entire group or document.
    """
    is_canonical = F.col("id") == F.col("keep_id")
    num_buckets = F.ceil(F.col("group_size") / _MEMBERS_PER_SALT_BUCKET)
    salts = F.when(is_canonical, F.sequence(F.lit(0), num_buckets - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), num_buckets))
    )
    candidates = texts.join(
        prepare_id_filter(members.filter(F.col("group_size") > 1)), "id"
    )
    chunks = map_batch_slices(
        candidates.select("id", "keep_id", "group_size", content),
        "content",
        partial(_chunk_contents, chunk_bytes=chunk_bytes),
        "id bigint, keep_id bigint, group_size bigint, chunks array<binary>",
    ).select(
        "id", "keep_id", "group_size", F.posexplode("chunks").alias("place", "chunk")
    )

    canonical_first_window = (
        Window.partitionBy("keep_id", "lane", "place")
        .orderBy(is_canonical.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    canonical_chunk = F.first(F.when(is_canonical, F.col("chunk"))).over(
        canonical_first_window
    )
    comparisons = chunks.withColumn("lane", F.explode(salts)).select(
        "id", canonical_chunk.eqNullSafe(F.col("chunk")).alias("matches")
    )
    return comparisons.filter(~F.col("matches")).select("id").distinct()


def _polynomial_hash(content: bytes, modulus: int) -> int:
    return int.from_bytes(content, "big") % modulus


def _split_into_chunks(content: bytes, chunk_bytes: int) -> list[bytes]:
    """Split content into full chunks followed by a shorter, possibly empty, final chunk.

    The final chunk prevents a text from matching a longer text that it is a prefix of.
    """
    return [
        content[start : start + chunk_bytes]
        for start in range(0, len(content) + 1, chunk_bytes)
    ]


def _hash_or_chunk_batch(
    batch: pa.RecordBatch, chunk_bytes: int, modulus: int
) -> Sequence:
    results = [
        (
            (_polynomial_hash(_HASH_PREFIX + content, modulus), None)
            if len(content) < chunk_bytes
            else (None, _split_into_chunks(content, chunk_bytes))
        )
        for content in to_utf8_bytes(batch["content"])
    ]
    return batch["id"], batch["carried"], batch["length"], *zip(*results)


def _hash_chunks(batch: pa.RecordBatch, modulus: int) -> Sequence:
    chunks = to_utf8_bytes(batch["chunk"])
    hashes = [_polynomial_hash(chunk, modulus) for chunk in chunks]
    shifts = [pow(256, len(chunk), modulus) for chunk in chunks]
    return batch["id"], batch["length"], batch["place"], hashes, shifts


def _chunk_contents(batch: pa.RecordBatch, chunk_bytes: int) -> Sequence:
    chunks = [
        _split_into_chunks(content, chunk_bytes)
        for content in to_utf8_bytes(batch["content"])
    ]
    return batch["id"], batch["keep_id"], batch["group_size"], chunks

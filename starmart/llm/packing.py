"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full windows and a remainder. Chunks are
hashed into buckets, Spark sorts each bucket by descending length, and each chunk is assigned to
the fullest sequence it fits in (Ding et al., "Fewer truncations improve language modeling",
2024). A task retains one integer per open sequence and no tokens.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Batches,
    map_groups,
    map_batch_slices,
    map_groups_streaming,
    to_utf8_bytes,
)
from starmart.llm.tokenizing import shared_encoder

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Full windows never share a sequence, so they can be salted across more buckets.
_FULL_WINDOW_SALT_BUCKETS = 64
_SEQUENCES_PER_BUCKET = 1 << 32


class WindowCapacityTree:
    """A segment tree of partially filled windows, with leaves indexed by remaining capacity.

    Each node stores the maximum remaining capacity of any window in its subtree.
    """

    def __init__(self, size: int):
        self.size, self.opened = size, 0
        self._leaves = 1 << size.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window or a new one, and return the window and offset."""
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            window = self._waiting[capacity].pop()
            self._update(capacity)
        else:
            capacity, window = self.size, self.opened
            self.opened += 1
        if capacity > length:
            self._waiting.setdefault(capacity - length, []).append(window)
            self._update(capacity - length)
        return window, self.size - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._waiting[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    window: int = 1024,
    end_id: int = 0,
    payload: Callable[[Column], Column] = lambda ids: ids,
    documents_per_bucket: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per chunk.

    ``tokenizer`` is a definition from ``read_tokenizer``. ``end_id`` is appended to each document,
    so a null or empty text yields only that token. The columns are the id, ``start`` (in the
    document), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` (unique but not consecutive),
    ``offset`` (in the sequence) and ``copy``. ``ids`` holds little-endian 32-bit token ids as
    bytes, or the result of applying ``payload`` to them before the shuffle.

    All rows are packed, including duplicates and rows with a null id. ``copy`` numbers duplicate
    chunks from 0. Chunks of equal length are ordered by id. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a sequence must hold at least one id")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    chunks = map_batch_slices(
        docs.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
        ),
        "text",
        partial(
            _tokenize_and_split, definition=definition, window=window, end_id=end_id
        ),
        "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    ).withColumn("ids", payload(F.col("ids")))

    n_buckets = max(math.ceil(docs.count() / documents_per_bucket), 1)
    chunk_hash = F.xxhash64("id", "start", "doc_tokens")
    bucket = F.when(
        F.col("length") < window, F.pmod(chunk_hash, F.lit(n_buckets))
    ).otherwise(
        n_buckets + F.pmod(chunk_hash, F.lit(n_buckets * _FULL_WINDOW_SALT_BUCKETS))
    )
    chunk_schema = ", ".join(f"{name} {dtype}" for name, dtype in chunks.dtypes)
    return map_groups_streaming(
        chunks.withColumn("bucket", bucket),
        ["bucket"],
        [F.desc("length"), "id", "start", "doc_tokens", F.xxhash64("ids")],
        partial(_pack_bucket, window=window),
        f"{chunk_schema}, sequence_id bigint, offset bigint, copy int",
    ).withColumnRenamed("id", id_col)


def assemble_sequences(
    chunks: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build ``sequence_id``, ``input_ids`` and ``piece_lengths`` from ``pack_documents`` output.

    Each sequence is padded to ``window`` unless its length is already a power of two.
    """
    return map_groups(
        chunks.select("sequence_id", "offset", "length", "ids"),
        ["sequence_id"],
        ["offset"],
        partial(_assemble_sequence, window=window, pad_id=pad_id),
        "sequence_id bigint, input_ids array<int>, piece_lengths array<int>",
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, definition: Broadcast, window: int, end_id: int
) -> Sequence:
    encoded = shared_encoder(definition.value).encode(to_utf8_bytes(batch["text"]))
    end_token = np.array([end_id], TOKEN_DTYPE)
    chunks = []
    for doc_id, text_token_ids in zip(batch["id"].to_pylist(), encoded):
        token_ids = np.concatenate([text_token_ids, end_token], dtype=TOKEN_DTYPE)
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            chunks.append((doc_id, start, len(chunk), chunk.tobytes(), len(token_ids)))
    return list(zip(*chunks))


def _pack_bucket(batches: Batches, window: int) -> Iterator[tuple]:
    capacity_tree = WindowCapacityTree(window)
    prev_chunk = None
    copy_idx = 0
    for batch in batches:
        for *chunk, bucket in zip(*batch.to_pydict().values()):
            _, _, length, *_ = chunk
            window_idx, offset = capacity_tree.place(length)
            prev_chunk, copy_idx = chunk, copy_idx + 1 if chunk == prev_chunk else 0
            yield *chunk, bucket * _SEQUENCES_PER_BUCKET + window_idx, offset, copy_idx


def _assemble_sequence(
    chunks: pa.RecordBatch, window: int, pad_id: int
) -> Iterator[tuple]:
    token_ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), TOKEN_DTYPE).astype(
        np.int32
    )
    pad_length = 0 if len(token_ids).bit_count() == 1 else window - len(token_ids)
    padded_ids = np.pad(token_ids, (0, pad_length), constant_values=pad_id)
    yield chunks["sequence_id"][0].as_py(), padded_ids, chunks["length"].to_pylist()

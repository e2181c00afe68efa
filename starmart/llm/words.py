"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class Words:
    """Word offsets for a batch of texts split on ``separators``, which must include the line feed.

    ``data`` holds all texts delimited by line feeds; text ``t`` starts at ``text_starts[t]``.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.separators = separators
        self.data = b"\n".join([b"", *texts, b""])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(
            self.data.translate(_build_word_byte_table(separators)), np.bool_
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def vocabulary(self, fold_case: bool = True) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word's index into them. Case folding is ASCII-only."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        word_bytes = self.data.translate(None, self.separators)
        vocab, indices = dictionary_encode_slices(
            word_bytes.lower() if fold_case else word_bytes, offsets
        )
        return as_list(vocab), indices

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case by default."""
        vocab, indices = self.vocabulary(fold_case)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            indices
        ]


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct slices between consecutive offsets and each slice's index into them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def as_list(values: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list, ten times faster than ``to_pylist`` for short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each n-gram of ``length`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(length):
        ngrams = ngrams * np.uint64(_GOLDEN) + hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bijection to uint64 values. Each output bit depends on every input bit."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND)
    return values ^ (values >> np.uint64(31))


def code_point_offsets(text: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map byte offsets in a UTF-8 text to code point offsets."""
    char_offsets, prev_offset, num_chars = {}, 0, 0
    for offset in sorted(byte_offsets):
        num_chars += len(text[prev_offset:offset].decode(errors="replace"))
        char_offsets[offset], prev_offset = num_chars, offset
    return char_offsets


@cache
def _build_word_byte_table(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))

"""Word shingle sets, MinHash sketches and exact intersection sizes."""

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from starmart.llm.words import Words, ngram_hashes, mix64

SKETCH_TOKENS = 128
SKETCH_TOKEN_DTYPE = np.dtype("<u2")

# Number of shingles processed per hashing or matrix multiplication step.
_SHINGLES_PER_CHUNK = 2048


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_words``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(ngrams[start : end - shingle_words + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def minhash_sketch(shingles: np.ndarray, seed: int) -> bytes:
    """Compute a MinHash sketch with one token, the truncated minimum, per random permutation."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    multipliers = _odd_multipliers(seed)
    minima = [
        (keys[i : i + _SHINGLES_PER_CHUNK, None] * multipliers).min(0)
        for i in range(0, len(keys), _SHINGLES_PER_CHUNK)
    ]
    return np.min(minima, axis=0).astype(SKETCH_TOKEN_DTYPE).tobytes()


def sketch_matrix(sketches: Sequence[bytes]) -> np.ndarray:
    """Deserialize sketches into a token matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches), SKETCH_TOKEN_DTYPE).reshape(
        -1, SKETCH_TOKENS
    )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only off-diagonal entries are valid intersection sizes.
    """
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_same = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_same)
    equals_next = np.append(is_same, False)
    is_shared = equals_prev | equals_next
    set_indices = set_indices[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


@cache
def _odd_multipliers(seed: int) -> np.ndarray:
    random_values = mix64(
        mix64(np.arange(SKETCH_TOKENS, dtype=np.uint64)) + np.uint64(abs(seed))
    )
    return random_values.astype(np.uint32) | np.uint32(1)

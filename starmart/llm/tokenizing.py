"""Batch tokenization using a tokenizer file in the ``tokenizers`` library format."""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.words import as_list, dictionary_encode_slices

_MAX_CACHE_BYTES = 10 << 20
_WORDS_PER_TEXT = 100
_WORDS_PER_CALL = 20_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer with the default regex never merges across certain boundaries, so texts
    can be split there and the pieces looked up in the cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_presplitting(self._tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        if self._token_bytes is None:
            return [np.array(ids, np.uint32) for ids in self._encode_whole(texts)]
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_starts] = True
        split_points = np.flatnonzero(is_split_point)

        words, word_indices = dictionary_encode_slices(data, split_points)
        cache_indices = self._look_up(words)
        ids = self._ids.take(cache_indices[word_indices])
        text_ends = ids.offsets.to_numpy()[
            np.searchsorted(split_points, text_starts[1:-1])
        ]
        return np.split(ids.values.to_numpy(), text_ends)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``_words`` and ``_ids``, encoding any cache misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, map(as_list, batches))]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return cache_indices

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words, concatenating them where safe because tokenizer cost is mostly per text."""
        data = b"".join(words)
        starts = np.cumsum([0, *map(len, words)])
        is_text_start = ~_find_safe_split_points(data)[starts]
        is_text_start[::_WORDS_PER_TEXT] = True
        texts = [
            data[start:end] for start, end in pairwise(starts[is_text_start].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._encode_whole(texts)), np.uint32)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), starts, side="right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_whole(self, texts: Sequence[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encoded = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so that its tasks share the word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` of where the byte-level regex always splits.

    It splits before a space or line feed that follows non-whitespace, and before a comma or period
    that follows a letter. Non-ASCII whitespace starts with the byte C2 or E1 to E3.
    """
    padded = np.frombuffer(b"   " + data + b"\0", np.uint8)
    byte = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_whitespace = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 >> 2 != 0xE0 >> 2)
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    return (is_whitespace & after_non_whitespace) | (is_punctuation & after_letter)


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or _find_safe_split_points(token.content.encode()).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths indexed by id. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes

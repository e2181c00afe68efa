"""Detect licence texts and notices in documents.

Each template is reduced to a few fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003)
and stored in an inverted index. Every word trigram of a document is looked up in the index. A hit
gives a candidate template and offset, and a banded local alignment around that offset measures
template coverage. Matching ignores case, punctuation and line breaks, and needs no shuffle.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_batch_slices, to_utf8_bytes
from starmart.llm.license_templates import COMMON_LICENSES, Template
from starmart.llm.words import Words, code_point_offsets, ngram_hashes

_NGRAM_SIZE = 3
_MAX_WINNOW_WINDOW = 4
_MIN_BAND, _MAX_BAND = 3, 48
_MAX_TEMPLATE_WORDS = 2_000_000
_FILTER_BITS = 20
_MATCH, _PENALTY = 2, 1

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# UTF-8 encodings of Latin-1 symbols and general punctuation, such as curly quotes.
_MULTIBYTE_PUNCTUATION_PATTERN = re.compile(rb"\xc2.|\xe2\x80.", re.DOTALL)

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int, words: int>>"
)


class Alignment(NamedTuple):
    """A local alignment of a template to the document's words in the range ``[first, last)``."""

    score: int = 0
    required: int = 0
    matched: int = 0
    first: int = 0
    last: int = 0


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[int]
    is_required: list[bool]


class LicenseIndex:
    """Compiled templates and an inverted index from fingerprints to template positions."""

    def __init__(self, templates: Sequence[Template]):
        self.patterns = [_compile_template(template) for template in templates]
        if sum(len(pattern.words) for pattern in self.patterns) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"an index of over {_MAX_TEMPLATE_WORDS} words is too large to send"
            )
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for pattern_idx, pattern in enumerate(self.patterns):
            ngrams = ngram_hashes(np.array(pattern.words, np.uint64), _NGRAM_SIZE)
            for pos in winnow(ngrams, min(len(ngrams) // 4 + 1, _MAX_WINNOW_WINDOW)):
                self.postings.setdefault(int(ngrams[pos]), []).append(
                    (pattern_idx, pos)
                )
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[[key >> (64 - _FILTER_BITS) for key in self.postings]] = True

    def hits(self, ngrams: np.ndarray) -> list[int]:
        """Return the positions of the n-grams that match a template fingerprint."""
        candidates = np.flatnonzero(
            self._may_hold[ngrams >> np.uint64(64 - _FILTER_BITS)]
        )
        return [pos for pos in candidates.tolist() if int(ngrams[pos]) in self.postings]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    *,
    min_coverage: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its longest match's ``license`` and ``coverage``, and all ``matches``.

    Each match has a ``license``, ``coverage`` (the fraction of template words matched in order),
    ``start`` and ``end`` offsets in code points, and the number of matched ``words``. Matches are
    sorted by position. If several templates match the same passage, the highest alignment score
    is selected, with ties broken by higher coverage and then by template order.

    Texts with no match, including null and empty texts, get an empty list and nulls. All rows are
    preserved, including duplicates and rows with a null id. Empty input produces empty output.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates))
    scanned = map_batch_slices(
        docs.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
        ),
        "text",
        partial(_scan_batch, index=index, min_coverage=min_coverage),
        f"id bigint, license string, coverage double, matches {_MATCHES_SCHEMA}",
    )
    return scanned.withColumnRenamed("id", id_col)


def winnow(ngrams: np.ndarray, window: int) -> list[int]:
    """Return the position of each window's minimum hash, so every window has a fingerprint."""
    windows = sliding_window_view(ngrams, window)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1)).tolist()


def align(
    template: Sequence[int],
    is_required: Sequence[bool],
    words: Sequence[int | None],
    shift: int,
    band: int,
) -> Alignment:
    """Return the best Smith-Waterman local alignment within ``band`` words of offset ``shift``.

    Each cell stores its path's counts and start position, so only the previous row is kept and no
    traceback is needed.
    """
    best, prev_row = Alignment(), {}
    for i, (template_word, required) in enumerate(zip(template, is_required)):
        row = {}
        for j in range(max(i + shift - band, 0), min(i + shift + band + 1, len(words))):
            predecessors = (prev_row.get(j - 1), prev_row.get(j), row.get(j - 1))
            paths = [(path[0] - _PENALTY, *path[1:]) for path in predecessors if path]
            if words[j] == template_word:
                score, n_required, n_matched, start = predecessors[0] or (0, 0, 0, j)
                paths.append(
                    (score + _MATCH, n_required + required, n_matched + 1, start)
                )
            if paths and (path := max(paths))[0] > 0:
                row[j] = path
                if path[0] > best.score:
                    best = Alignment(*path, j + 1)
        prev_row = row
    return best


def _split_words(texts: Sequence[bytes]) -> Words:
    def mask_punctuation(text: bytes) -> bytes:
        if b"\xc2" not in text and b"\xe2" not in text:
            return text
        return _MULTIBYTE_PUNCTUATION_PATTERN.sub(
            lambda match: b" " * len(match[0]), text
        )

    return Words([mask_punctuation(text) for text in texts], _SEPARATORS)


def _compile_template(template: Template) -> _CompiledTemplate:
    words = _split_words([part.encode() for part in re.split(r"{{|}}", template.text)])
    if len(words.starts) < _NGRAM_SIZE:
        raise ValueError(
            f"a template of {template.license} has fewer than {_NGRAM_SIZE} words"
        )
    is_required = words.text_of(np.arange(len(words.starts))) % 2 == 1
    return _CompiledTemplate(
        template.license, words.hashes().tolist(), is_required.tolist()
    )


def _scan_batch(
    batch: pa.RecordBatch, index: Broadcast, min_coverage: float
) -> Sequence:
    texts = to_utf8_bytes(batch["text"])
    words = _split_words(texts)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, _NGRAM_SIZE)

    matches: list[list[tuple]] = [[] for _ in texts]
    for doc_idx, hits in groupby(index.value.hits(ngrams), words.text_of):
        doc_slice = slice(*words.bounds[doc_idx : doc_idx + 2].tolist())
        shift_counts = defaultdict(Counter)
        for hit in hits:
            for pattern_idx, pos in index.value.postings[int(ngrams[hit])]:
                shift_counts[pattern_idx][hit - doc_slice.start - pos] += 1
        selected = _select_best_alignments(
            hashes[doc_slice].tolist(), index.value.patterns, shift_counts, min_coverage
        )

        starts, ends = (
            np.stack([words.starts[doc_slice], words.ends[doc_slice]])
            - words.text_starts[doc_idx]
        )
        spans = [
            (int(starts[alignment.first]), int(ends[alignment.last - 1]))
            for _, alignment in selected
        ]
        char_offsets = code_point_offsets(
            texts[doc_idx], (offset for span in spans for offset in span)
        )
        for (pattern, alignment), (start, end) in zip(selected, spans):
            coverage = alignment.matched / len(pattern.words)
            matches[doc_idx].append(
                (
                    pattern.license,
                    coverage,
                    char_offsets[start],
                    char_offsets[end],
                    alignment.matched,
                )
            )

    longest = [
        max(doc_matches, key=lambda match: match[-1], default=(None, None))[:2]
        for doc_matches in matches
    ]
    return batch["id"], *zip(*longest), matches


def _select_best_alignments(
    words: list[int],
    patterns: list[_CompiledTemplate],
    shift_counts: dict[int, Counter],
    min_coverage: float,
) -> list[tuple[_CompiledTemplate, Alignment]]:
    """Return accepted alignments in text order, dropping those mostly covered by better ones."""
    candidates = [
        (patterns[pattern_idx], alignment)
        for pattern_idx in sorted(shift_counts)
        for alignment in _find_alignments(
            patterns[pattern_idx], words, shift_counts[pattern_idx], min_coverage
        )
    ]
    candidates.sort(
        key=lambda match: (-match[1].score, len(match[0].words) - match[1].matched)
    )
    is_covered = np.zeros(len(words), bool)
    selected = []
    for pattern, alignment in candidates:
        if is_covered[alignment.first : alignment.last].mean() < 0.5:
            is_covered[alignment.first : alignment.last] = True
            selected.append((pattern, alignment))
    return sorted(selected, key=lambda match: match[1].first)


def _find_alignments(
    pattern: _CompiledTemplate,
    words: list[int],
    shift_counts: Counter,
    min_coverage: float,
) -> Iterator[Alignment]:
    """Align at each candidate shift by descending hit count, matching each word at most once."""
    pattern_len = len(pattern.words)
    band = min(max(pattern_len // 4, _MIN_BAND), _MAX_BAND)
    required_words = list(compress(pattern.words, pattern.is_required))
    unused_words: list[int | None] = list(words)
    for shift, _ in shift_counts.most_common():
        while set(
            unused_words[max(shift - band, 0) : shift + pattern_len + band]
        ).issuperset(required_words):
            alignment = align(
                pattern.words, pattern.is_required, unused_words, shift, band
            )
            min_matched = max(min_coverage * pattern_len, _NGRAM_SIZE)
            if alignment.matched < min_matched or alignment.required < len(
                required_words
            ):
                break
            unused_words[alignment.first : alignment.last] = [None] * (
                alignment.last - alignment.first
            )
            yield alignment

"""Training and inference for a language classifier based on averaged hashed subword embeddings.

Based on Joulin et al., "Bag of tricks for efficient text classification", 2016. Subwords are
character n-grams of length one to four, with a boundary marker at both ends of each word.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from starmart.llm.words import Words

UNDETERMINED_LANGUAGE = "und"

_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_CHARS_PER_CHUNK = 1 << 16
_WORDS_PER_CHUNK = 1 << 16

# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)

# A text is out of distribution if its subword coverage is below this fraction of the baseline
# measured during calibration.
_FOREIGN_SHARE = 0.5

# A (text, language index) pair.
Example = tuple[str, int]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with hash bucket embeddings, a linear layer and calibration parameters.

    Logits are scaled by ``sharpness * subword_counts ** growth``, because the same average is
    stronger evidence in a longer text. ``familiar`` is a mask of the buckets seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(
        self, texts: Sequence[bytes]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the most likely language, its probability and a rejection flag per UTF-8 text.

        Texts without letters are undetermined and rejected, with score 0. A model with no
        languages labels every text as undetermined, but rejects only those without letters.
        """
        logits, subword_counts, coverage = self._evidence(texts)
        if not self.languages:
            return (
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                subword_counts == 0,
            )
        scores = np.where(
            subword_counts > 0,
            self._probabilities(logits, subword_counts).max(axis=1),
            0.0,
        )
        predictions = np.where(
            subword_counts > 0,
            np.take(self.languages, logits.argmax(1)),
            UNDETERMINED_LANGUAGE,
        )
        is_low_confidence = (scores < self.min_score) | (
            coverage < self.min_familiarity
        )
        return predictions.tolist(), scores, (subword_counts == 0) | is_low_confidence

    def calibrated(
        self,
        segments: Sequence[Example],
        documents: Sequence[Example],
        false_rejection_rate: float,
    ) -> "LanguageModel":
        """Return a copy with probabilities and thresholds calibrated on held-out examples.

        A grid search over ``sharpness`` and ``growth`` maximizes the likelihood of ``segments``.
        ``false_rejection_rate`` is an approximate upper bound on the fraction of ``documents``
        that the thresholds reject. The score threshold is capped at 0.5.
        """
        logits, subword_counts, _ = self._evidence(
            [text.encode() for text, _ in segments]
        )
        label_indices = np.arange(len(segments)), [label for _, label in segments]
        candidates = (
            replace(self, sharpness=sharpness, growth=growth)
            for growth, sharpness in product(
                np.linspace(0, 0.5, 6), np.geomspace(0.01, 4, 27)
            )
        )
        best_model = max(
            candidates,
            key=lambda model: np.log(
                model._probabilities(logits, subword_counts)[label_indices] + 1e-6
            ).sum(),
        )
        logits, subword_counts, coverage = self._evidence(
            [text.encode() for text, _ in documents]
        )
        scores = best_model._probabilities(logits, subword_counts).max(axis=1)
        return replace(
            best_model,
            min_score=min(
                np.quantile(scores, false_rejection_rate, method="lower"), 0.5
            ),
            min_familiarity=_FOREIGN_SHARE
            * np.quantile(coverage, false_rejection_rate),
        )

    def _probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * subword_counts**self.growth)[:, None]
        )

    def _evidence(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and coverage (fraction seen in training)."""
        words = Words(texts)
        vocabulary, word_ids = words.vocabulary()
        word_sums = self._word_sums(b"\n".join(vocabulary).decode(errors="replace"))
        sums = np.zeros((len(texts), word_sums.shape[1]))
        for text_index, (text_start, text_end) in enumerate(
            zip(words.bounds, words.bounds[1:])
        ):
            for start in range(text_start, text_end, _WORDS_PER_CHUNK):
                chunk_word_ids = word_ids[
                    start : min(start + _WORDS_PER_CHUNK, text_end)
                ]
                sums[text_index] += word_sums.take(chunk_word_ids, axis=0).sum(axis=0)
        subword_counts = sums[:, -1]
        means = sums / np.maximum(subword_counts, 1)[:, None]
        return means[:, :_EMBEDDING_DIM] @ self.weights, subword_counts, means[:, -2]

    def _word_sums(self, lines: str) -> np.ndarray:
        """Return each line's summed embeddings, known subword count and total subword count."""
        buckets, line_ids = subword_buckets(lines)
        sums = np.zeros((line_ids[-1] + 1, _EMBEDDING_DIM + 2))
        for start in range(0, len(line_ids), _CHARS_PER_CHUNK):
            chunk_buckets = buckets[:, start : start + _CHARS_PER_CHUNK]
            chunk_line_ids = line_ids[start : start + _CHARS_PER_CHUNK]
            features = np.empty((len(chunk_line_ids), _EMBEDDING_DIM + 2), np.float32)
            features[:, :_EMBEDDING_DIM] = sum(
                self.embeddings.take(bucket_ids, axis=0) for bucket_ids in chunk_buckets
            )
            features[:, -2], features[:, -1] = self.familiar[chunk_buckets].sum(
                axis=0
            ), (chunk_buckets > 0).sum(axis=0)
            line_starts = np.flatnonzero(np.diff(chunk_line_ids, prepend=-1))
            sums[chunk_line_ids[line_starts]] += np.add.reduceat(
                features, line_starts, dtype=np.float64
            )
        return sums


def subword_buckets(lines: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length and position, and the line index of each position.

    Bucket 0 means no subword. Any non-letter character ends a word.
    """
    padded = "\n" + lines.lower() + " " * _MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(padded.encode("utf-32-le", "replace"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letters = code_points * is_letter
    size = len(code_points) - _MAX_SUBWORD_LENGTH

    buckets = np.zeros((_MAX_SUBWORD_LENGTH, size), np.int32)
    hashes = np.zeros(size, np.uint32)
    inside_word = np.ones(size, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            hashes + letters[offset : offset + size] + np.uint32(1)
        ) * _HASH_MULTIPLIER
        if offset > 1:
            inside_word &= is_letter[offset - 1 : offset - 1 + size]
        is_subword = (
            inside_word
            if offset > 1
            else is_letter[:size] | is_letter[offset : offset + size]
        )
        buckets[offset] = (
            np.maximum(hashes >> np.uint32(32 - _BUCKET_BITS), 1) * is_subword
        )
    return buckets, np.cumsum(code_points[:size] == ord("\n"), dtype=np.int32) - 1


def train(
    examples: Sequence[Example],
    languages: Sequence[str],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train with SGD on cross-entropy loss, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(_EMBEDDING_DIM, len(languages))).astype(np.float32)
    seen_mask = np.zeros(len(embeddings), bool)
    for step in range(steps if examples else 0):
        texts, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=_BATCH_SIZE))
        )
        active_buckets, frequencies = _subword_frequencies(texts)
        hidden = frequencies @ embeddings[active_buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        embeddings[active_buckets] -= frequencies.T @ (errors @ weights.T)
        weights -= hidden.T @ errors / _BATCH_SIZE
        seen_mask[active_buckets] = True
    return LanguageModel(tuple(languages), embeddings, weights, seen_mask)


def _subword_frequencies(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in the texts and their relative frequencies per text."""
    buckets, line_ids = subword_buckets(
        "\n".join(text.replace("\n", " ") for text in texts)
    )
    active_buckets, columns = np.unique(buckets[buckets > 0], return_inverse=True)
    flat_indices = (
        np.broadcast_to(line_ids, buckets.shape)[buckets > 0] * len(active_buckets)
        + columns
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(active_buckets)
    ).astype(np.float32)
    counts = counts.reshape(len(texts), len(active_buckets))
    return active_buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

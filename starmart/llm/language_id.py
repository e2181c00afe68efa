"""Document language identification using a model fitted on a bounded sample."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform
from starmart.llm.batches import slice_bounds, to_utf8_bytes
from starmart.llm.language_model import Example, LanguageModel, train
from starmart.operators.joins import join_lookup
from starmart.scratch import discarding_intermediates, materialize, store_with_metrics
from starmart.shipping import ship_package

_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")

# Texts are split into segments of these character lengths so the model also learns short texts.
_SEGMENT_LENGTHS = (8, 24, 72, 216)

# Every nth text in each language's sample is held out for calibration.
_CALIBRATION_STRIDE = 4


def fit_language_model(
    labeled_docs: DataFrame,
    *,
    sample_rows: int = 4_000,
    sample_chars: int = 8_000_000,
    steps: int = 1_000,
    false_rejection_rate: float = 0.005,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a classifier on a random sample of full texts and calibrate it on a holdout set.

    The sample has at most ``sample_rows`` distinct texts and ``sample_chars`` characters, split
    evenly across languages; increase these and ``steps`` when there are many languages. Rows with
    no language label or no letters are ignored. ``false_rejection_rate`` is an approximate upper
    bound on the fraction of in-distribution documents rejected. If the sample is too small for
    calibration, the model rejects only texts without letters.
    """
    examples = labeled_docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    sample = _sample_by_language(
        examples.filter(F.col("lang").isNotNull()), sample_rows, sample_chars, seed
    )
    train_set, holdout_set = [], []
    for label, texts in enumerate(sample.values()):
        for position, text in enumerate(texts, 1):
            (train_set if position % _CALIBRATION_STRIDE else holdout_set).append(
                (text, label)
            )

    rng = np.random.default_rng(abs(seed))
    model = train(list(_split_examples(train_set, rng)), list(sample), steps, rng)
    if not holdout_set:
        return model
    return model.calibrated(
        [*_split_examples(holdout_set, rng), *holdout_set],
        holdout_set,
        false_rejection_rate,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred``, ``score`` and ``rejected``, using only its full text.

    ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its
    calibrated probability. A text is rejected if its score is too low or too few of its subwords
    were seen in training, as with an unknown script. Null texts and texts without letters are
    labeled ``und`` with score 0 and rejected. Every input row produces an output row, including
    duplicates and rows with null ids. No shuffle is required.
    """
    predictions = docs.select(
        F.col(id_col).alias("id"),
        _predict_language(docs, model, text_col).alias("guess"),
    )
    return predictions.select(F.col("id").alias(id_col), "guess.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.filter(~_predict_language(docs, model, text_col)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    """Broadcast the model and return a struct column of its predictions.

    The model's size, 17 MB plus 64 bytes per language, does not grow with the data.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_model.value.predict(to_utf8_bytes(texts[start:end]))
            for start, end in slice_bounds(texts)
        ]
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(result, _PREDICTION_COLUMNS)
                for result in results
            ]
        )

    return predict_udf(text_col)


def _sample_by_language(
    examples: DataFrame, max_rows: int, max_chars: int, seed: int
) -> dict[str, list[str]]:
    """Collect a stratified sample of the texts with the lowest random draws in each language.

    Rows are prefiltered by draw so that only likely candidates are shuffled.
    """
    has_letters = F.col("text").rlike(r"\p{L}")
    with discarding_intermediates():
        lang_counts, metrics = store_with_metrics(
            materialize, examples.groupBy("lang").count(), languages=F.count("*")
        )
        max_rows, max_chars = (
            max(limit // max(metrics["languages"], 1), 1)
            for limit in (max_rows, max_chars)
        )
        lang_window = Window.partitionBy("lang").orderBy("draw", "text")
        sample = (
            join_lookup(examples, lang_counts, "lang")
            .withColumn("draw", fast_uniform(seed, "language sample", "text"))
            .filter(F.col("draw") * F.col("count") < 2 * max_rows)
            .filter((F.length("text") <= max_chars) & has_letters)
            .distinct()
            .withColumn("rows", F.row_number().over(lang_window))
            .withColumn("chars", F.sum(F.length("text")).over(lang_window))
            .filter((F.col("rows") <= max_rows) & (F.col("chars") <= max_chars))
        )
        texts_by_lang: dict[str, list[str]] = {}
        for lang, _, text in sorted(sample.select("lang", "rows", "text").collect()):
            texts_by_lang.setdefault(lang, []).append(text)
    return texts_by_lang


def _split_examples(
    examples: Sequence[Example], rng: np.random.Generator
) -> Iterator[Example]:
    """Split each text into consecutive segments, breaking at a nearby space where possible."""
    for text, label in examples:
        start = 0
        while start < len(text):
            end = start + _SEGMENT_LENGTHS[int(rng.random() * len(_SEGMENT_LENGTHS))]
            end = max(end, text.find(" ", end, end + 24))
            yield text[start:end], label
            start = end

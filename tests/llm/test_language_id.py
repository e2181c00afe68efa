import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from starmart.session import create_local_df
from tests.helpers import collect_as_dict, rows
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    training_rows = [
        (generate_text(rng, rng.randint(3, 90), lang), lang)
        for lang in list(SYLLABLES) * 60
    ]
    return fit_language_model(
        create_local_df(spark, training_rows, "text string, lang string"), steps=300
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    docs_df = queries.read_table(spark, larger_sample_dir, "documents")
    labels = collect_as_dict(docs_df, "doc_id", "lang")
    results = rows(queries.document_languages(spark, larger_sample_dir))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, *_ in results
    )
    assert (
        fmean(
            prediction == labels[doc_id]
            for doc_id, is_holdout, prediction, *_ in results
            if is_holdout
        )
        >= 0.98
    )
    assert all(0 < score <= 1 for *_, score, _ in results)
    assert fmean(rejected for *_, rejected in results) < 0.01

    holdout_condition = F.col("doc_id").isin(
        [doc_id for doc_id, is_holdout, *_ in results if is_holdout]
    )
    relabelled_df = docs_df.withColumn(
        "lang", F.when(holdout_condition, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    relabelled_results = rows(queries.document_languages(spark, str(tmp_path)))
    assert relabelled_results == [pytest.approx(row) for row in results]


def test_single_word_scores_are_calibrated(spark, larger_sample_dir):
    docs_df = queries.read_table(spark, larger_sample_dir, "documents")
    model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    holdout_rows = docs_df.filter("doc_id % 2 = 1").collect()
    words, labels = zip(
        *((word, row.lang) for row in holdout_rows for word in row.text.split()[::20])
    )
    predictions, scores, rejected = model.predict([word.encode() for word in words])
    is_correct = np.equal(predictions, labels)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert is_correct[rejected].mean() < 0.6 < 0.85 < is_correct[~rejected].mean()


def test_predict_uses_full_text_and_rejects_unknown_scripts(model):
    rng = random.Random(2)
    mixed_language_text = (
        f"{generate_text(rng, 3_000)} {generate_text(rng, 90_000, 'south')}"
    )
    texts = [mixed_language_text, "漢字だけの文章です", "12 + 3", ""]
    predictions, scores, rejected = model.predict([text.encode() for text in texts])
    assert (predictions[0], predictions[2:], scores[2:].tolist()) == (
        "south",
        ["und"] * 2,
        [0, 0],
    )
    assert predictions[1] in SYLLABLES
    assert rejected.tolist() == [False, True, True, True]


def test_classifies_all_edge_case_rows_and_drops_rejected(model, odd_documents):
    predictions_df = identify_languages(odd_documents, model).cache()
    assert predictions_df.count() == len(make_edge_case_documents())
    assert rows(predictions_df.filter("lang_pred = 'und'"), "doc_id") == [
        (-2,),
        (-1,),
        (0,),
        (1,),
    ]
    identified_df = drop_unidentified(odd_documents, model)
    assert identified_df.dtypes == odd_documents.dtypes
    assert rows(identified_df, "doc_id") == rows(
        predictions_df.filter("NOT rejected"), "doc_id"
    )


def test_model_fit_without_labels_rejects_only_texts_without_letters(odd_documents):
    model = fit_language_model(odd_documents.filter("lang IS NULL"))
    predictions, _, rejected = model.predict([b"some words", b"123"])
    assert (predictions, rejected.tolist()) == (["und", "und"], [False, True])

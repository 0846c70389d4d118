"""Tests for language identification."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import SYLLABLES, create_test_df, make_edge_case_documents, prose
from wardflow.llm import language, queries
from wardflow.llm.corpus import read_table
from wardflow.llm.sampling import sample_stratified_examples

TRAINING_ROWS = [
    (10 * n + lang_index, prose(n, 5 + 3 * n, lang), lang, "a")
    for n in range(30)
    for lang_index, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        create_test_df(spark, TRAINING_ROWS + make_edge_case_documents()),
        max_landmarks=24,
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = [prose(seed, 12, lang) for seed in range(2) for lang in SYLLABLES] + ["a"]
    landmarks = language.Landmarks([language.ngram_set(text) for text in texts])
    kernel = landmarks.kernel_rows(pa.array([text.upper().encode() for text in texts]))
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    assert np.allclose(kernel.to_pylist(), expected, atol=0.01)


def test_segmentation_preserves_all_ngrams(monkeypatch):
    text = prose("segments", 200, "east")
    expected = language.ngram_set(text)
    monkeypatch.setattr(language, "SEGMENT_CHARS", 7)
    assert np.array_equal(language.ngram_set(text), expected)


def test_edge_case_rows_have_valid_predictions(spark, model):
    rows = make_edge_case_documents()
    predictions = language.identify_language(
        create_test_df(spark, rows), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) if has_letter else (row.lang_pred == "und")
        assert (0 < row.score <= 1) if has_letter else (row.score == 0)


def test_long_text_is_not_truncated(spark, model):
    docs = create_test_df(
        spark, [(1, "1 " * 400_000 + prose("end", 200, "east"), None, None)]
    )
    assert language.identify_language(docs, model).first().lang_pred == "east"


def test_prediction_is_independent_of_batch(model):
    texts = pa.array([prose(seed, 40, "south").encode() for seed in range(50)])
    assert model.predict(texts)[37] == model.predict(texts[37:38])[0]


def test_filter_preserves_rows_in_requested_languages(spark, model):
    rows = [(n, prose("new", 50, lang), None, None) for n, lang in enumerate(SYLLABLES)]
    docs = create_test_df(
        spark, [*rows, (7, "404", "north", None), (8, None, "north", None)]
    )
    assert language.filter_by_language(docs, model).collect() == docs.collect()[:3]
    south_df = language.filter_by_language(docs, model, languages=["south"])
    assert [row.doc_id for row in south_df.collect()] == [1]


def test_handles_empty_training_set(spark):
    empty_df = create_test_df(spark, [])
    untrained = language.train_language_model(empty_df)
    assert language.identify_language(empty_df, untrained).count() == 0
    docs = create_test_df(spark, [(1, "some words", None, None), (2, "42", None, None)])
    predictions = language.identify_language(docs, untrained).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
    assert [
        row.doc_id for row in language.filter_by_language(docs, untrained).collect()
    ] == [1]


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    label = when(col("id") < 5, "rare").otherwise("common")
    df = spark.range(5_000).withColumns(
        {"label": label, "text": col("id").cast("string")}
    )
    sample = sample_stratified_examples(
        df.drop("label"), df.drop("text"), 100
    ).collect()
    assert 30 < len(sample) <= 100
    assert sorted(row.rank for row in sample if row.label == "rare") == [0, 1, 2, 3, 4]


def test_held_out_accuracy(spark, medium_dir):
    holdout_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = holdout_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98

"""Tests for the compression-based quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import create_test_df, junk, make_edge_case_documents, prose
from wardflow.llm import quality, queries
from wardflow.llm.corpus import read_table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 3 else junk)(n, 150), None, None) for n in range(90)]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    edge_case_labels = [
        (1, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (9_001, 1),
        (9_002, 0),
        (12_345, 0),
    ]
    docs = create_test_df(spark, rows + make_edge_case_documents())
    return quality.train_quality_model(
        docs, create_test_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def collect_scores(spark, model, texts):
    docs = create_test_df(
        spark, [(n, text, None, None) for n, text in enumerate(texts)]
    )
    return [row.score for row in quality.score_quality(docs, model).collect()]


def test_classifies_correctly_at_any_length(spark, model):
    lengths = (30, 300, 50_000)
    assert (
        min(
            collect_scores(spark, model, [prose("new", n_words) for n_words in lengths])
        )
        > 0.8
    )
    assert (
        max(collect_scores(spark, model, [junk("new", n_words) for n_words in lengths]))
        < 0.4
    )


def test_low_quality_text_with_clean_prefix_scores_low(spark, model):
    (score,) = collect_scores(
        spark, model, [f"{prose('opening', 2_000)} {junk('rest', 20_000)}"]
    )
    assert score < 0.5


def test_header_shared_by_both_classes_is_not_penalised():
    header = b"Welcome to our made-up site, where 1000 bargains await you."
    bad = [header + b"\n" + junk(n, 60).encode() for n in range(300)]
    good = [(header + b"\n") * (n == 0) + prose(n, 100).encode() for n in range(300)]
    (bytes_saved,) = quality.CompressionDictionaries.build(bad, good, 4_096).savings(
        pa.array([header])
    )
    assert bytes_saved.as_py() > -len(header) / 5


def test_edge_case_rows_have_valid_scores(spark, model):
    rows = make_edge_case_documents()
    scored_rows = quality.score_quality(create_test_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if not row.text} == {0.0}
    assert scored_rows[0].score == scored_rows[1].score


def test_filter_preserves_high_quality_rows(spark, model):
    docs = create_test_df(
        spark, [(1, prose("a", 80), "x", None), (2, junk("b", 80), "x", None)]
    )
    assert quality.filter_by_quality(docs, model).collect() == docs.collect()[:1]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)]], ids=["no labels", "one class"]
)
def test_returns_neutral_score_when_a_training_class_is_missing(spark, labels):
    docs = create_test_df(spark, [(n, prose(n, 20), None, None) for n, _ in labels])
    model = quality.train_quality_model(
        docs, create_test_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_scores(spark, model, ["any text", ""]) == [0.5, 0.0]
    assert quality.score_quality(docs, model).count() == len(labels)


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    holdout_df = queries.document_quality(spark, medium_dir).filter("held_out")
    rows = holdout_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.95
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.25
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03

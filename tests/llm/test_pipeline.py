"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.samples import (
    SYLLABLES,
    create_test_df,
    junk,
    make_edge_case_documents,
    prose,
)
from wardflow.sources.scratch import materialize, get_shared_folder

LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = [
    (n, prose(n, 200, LANGUAGES[n % 3]), LANGUAGES[n % 3], "aab"[n // 3 % 3])
    for n in range(90)
]
LOW_QUALITY_DOCS = [(n, junk(n, 200), "north", "a") for n in range(100, 130)]
DUPLICATE_DOCS = [(n + 200, text, lang, "b") for n, text, lang, _ in CLEAN_DOCS[:10]]


def write_corpus(spark, data_dir, documents, labels):
    create_test_df(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    create_test_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    labels = (
        [(row[0], 1) for row in CLEAN_DOCS]
        + [(row[0], 0) for row in LOW_QUALITY_DOCS]
        + [(None, None)]
    )
    documents = (
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + make_edge_case_documents()
    )
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents, labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_stages_pass_rows_through_unchanged(results):
    stage_rows = list(results.values())[:-1]
    for before, after in zip(stage_rows, stage_rows[1:]):
        assert set(after) <= set(before)
        assert after[0].asDict().keys() == before[0].asDict().keys()


def test_drops_low_quality_and_duplicate_docs_and_keeps_clean_docs(results):
    assert not ids(results["quality_classifier"]) & {row[0] for row in LOW_QUALITY_DOCS}
    assert all(any(map(str.isalpha, row.text)) for row in results["language_id"])
    assert ids(results["language_id"]) >= {
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS
    }
    deduplicated = results["simhash_near_dedup"]
    assert sorted(
        row.doc_id for row in deduplicated if row.doc_id in range(300)
    ) == list(range(90))
    assert len({row.text for row in deduplicated}) == len(deduplicated)


def test_mixing_repeats_documents_at_most_three_times(results):
    assert max(Counter(results["source_mixing"]).values()) in (2, 3)


def test_every_copy_in_the_mix_is_tokenised(results):
    mixed = results["source_mixing"]
    encoded = results["byte_bpe"]
    expected = [(row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed]
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        expected
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_empty_corpus_returns_empty_result_and_releases_intermediate_tables(
    spark, tmp_path
):
    shared_dir = Path(get_shared_folder(spark))
    existing_tables = set(shared_dir.glob("work-*"))
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.count() == 0 and "token_ids" in result_df.columns
    assert len(set(shared_dir.glob("work-*")) - existing_tables) == 1

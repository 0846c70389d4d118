"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the input columns, regardless of their names. Every stage processes texts without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.corpus import (
    SOURCE_WEIGHT_CYCLE,
    is_language_holdout,
    is_quality_holdout,
    read_table,
    tokenize_with_digests,
)
from wardflow.llm.language import filter_by_language, train_language_model
from wardflow.llm.mixing import SourceMixer, assign_cyclic_weights
from wardflow.llm.quality import filter_by_quality, train_quality_model
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.session import build_session
from wardflow.sources.scratch import materialize_result, release


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on `labels`.

    Drops null and empty texts. The 0.5 threshold is inclusive; duplicate rows get the same result.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    Texts with no letters are dropped, and duplicate rows get the same result. A null `lang` only
    excludes a row from training.
    """
    return filter_by_language(
        docs, train_language_model(docs.filter(~is_language_holdout()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates.

    Null ids sort last, duplicate rows are reduced to one, and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each.

    Null is treated as its own source, duplicate rows are queued separately, and blank texts are
    dropped.
    """
    return SourceMixer(assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts produce no tokens. Each copy of a document gets its own output row.
    """
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared folder.

    A stage's intermediate tables and input are released as soon as its result is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_result(stage, spark, docs, data_dir)
        release(previous)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)

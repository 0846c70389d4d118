"""Queries that run each corpus operator with default settings on a corpus folder's full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from wardflow.llm.corpus import (
    SOURCE_WEIGHT_CYCLE,
    is_language_holdout,
    is_quality_holdout,
    read_table,
    tokenize_with_digests,
)
from wardflow.llm.embeddings import EmbeddingDeduplicator
from wardflow.llm.language import identify_language, train_language_model
from wardflow.llm.licenses import LicenseScanner
from wardflow.llm.mixing import SourceMixer, assign_cyclic_weights
from wardflow.llm.quality import score_quality, train_quality_model
from wardflow.llm.sharding import ShardWriter
from wardflow.llm.simhash import find_simhash_groups
from wardflow.llm.text import to_hex64, encode_utf8
from wardflow.llm.urls import (
    UrlRule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from wardflow.sources.scratch import create_working_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
NUM_SHARDS = 24
ID_BYTES = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_language_holdout()
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_quality_holdout()
    )
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to boosted trees trained on seed labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(generate_seed_labels(pages, URL_RULES))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex64(col("fingerprint")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9) and the minimum id in its group."""
    return EmbeddingDeduplicator().groups(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = read_table(spark, data_dir, "documents")
    plan = SourceMixer(assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).plan(docs)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return LicenseScanner().scan(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards and return a manifest of the written records."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = ShardWriter(NUM_SHARDS).write(
        docs, f"{create_working_folder(spark)}/shards"
    )
    text_bytes = encode_utf8(col("text"))
    return sharded_docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

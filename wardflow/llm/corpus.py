"""Corpus table access, plus the settings and helpers shared by the queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from wardflow.llm.bpe import ByteBpe
from wardflow.llm.text import encode_utf8

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory.

    The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `pages`
    (page_id, url) and `embeddings` (vec_id, embedding).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_language_holdout() -> Column:
    """Flag the quarter of documents held out from language classifier training."""
    return _assign_fold(4) == 2


def is_quality_holdout() -> Column:
    """Flag the third of documents held out from quality model training."""
    return _assign_fold(3) == 1


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize every row and compute SHA-256 digests of the token ids and the decoded bytes.

    Duplicate rows are preserved and null text is treated as empty. Token ranks are loaded from
    `RANKS_FILE` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    tokenizer = ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return docs.select(
        "doc_id", tokenizer.round_trip(col("text")).alias("trip")
    ).select(
        "doc_id",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.token_ids",
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. Null ids map to fold 0."""
    return crc32(encode_utf8(col("doc_id").cast("string"))) % num_folds

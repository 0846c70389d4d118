"""Compression-based quality scoring: good text compresses better with a good-text dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from wardflow.llm.batches import map_chunks
from wardflow.llm.sampling import sample_stratified_examples
from wardflow.llm.text import evaluate_once, encode_utf8
from wardflow.sources.scratch import materialize, release

# Compress in blocks. Otherwise back-references within a long text would dominate the dictionary
# matches, and the difference between the two dictionaries would shrink as texts get longer.
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3

# Short texts give noisy scores, so smooth with a prior worth this many bytes of typical good text.
PRIOR_BYTES = 64

# Every Nth example is held out of dictionary training and used to calibrate the score.
CALIBRATE_EVERY = 3
NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionDictionaries:
    """One Zstandard dictionary for each class of text."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, bad_blocks: Sequence[bytes], good_blocks: Sequence[bytes], size: int
    ) -> CompressionDictionaries:
        """Train one dictionary per class, excluding lines that appear in both classes.

        Otherwise one dictionary could overfit to a common header and bias every text containing it.
        """
        shared_lines = set(b"\n".join(bad_blocks).split(b"\n")) & set(
            b"\n".join(good_blocks).split(b"\n")
        )

        def remove_shared_lines(block: bytes) -> bytes:
            return b"\n".join(
                line for line in block.split(b"\n") if line not in shared_lines
            )

        return cls(
            *(
                _train_dictionary(list(map(remove_shared_lines, blocks)), size)
                for blocks in (bad_blocks, good_blocks)
            )
        )

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_dict_id=False,
            ).compress
            for dict_data in (self.bad, self.good)
        )
        bytes_saved = [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            for text in texts.to_pylist()
        ]
        return pa.array(bytes_saved, pa.int64())


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and a sigmoid that maps savings per byte to a probability."""

    dictionaries: CompressionDictionaries
    typical_saving: float
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null and empty texts score 0."""
        num_bytes = length(encode_utf8(text))
        savings_per_byte = _smoothed_savings_per_byte(
            _compute_compression_savings(text, self.dictionaries),
            num_bytes,
            self.typical_saving,
        )
        probability = 1 / (1 + exp(-(savings_per_byte * self.slope + self.intercept)))
        return when(num_bytes > 0, probability).otherwise(0.0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 6_000,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents labelled 1 (good) or 0 (bad) in `labels`.

    Other labels, null ids and null texts are ignored, and duplicate rows count once. Each
    dictionary's training data is capped at 64 times `dictionary_bytes`. Calibration needs at least
    two examples per class; with fewer, every non-empty text scores 0.5.
    """
    texts = docs.select(id_col, text_col).toDF("id", "text")
    train_labels = labels.select(id_col, col(label_col).try_cast("double")).toDF(
        "id", "label"
    )
    train_labels = materialize(
        train_labels.filter(col("label").isin(0, 1)).join(texts, "id", "left_semi")
    )
    examples = sample_stratified_examples(texts, train_labels, max_examples)

    is_calibration = col("rank") % CALIBRATE_EVERY == 1
    bad_blocks, good_blocks = (
        _sample_blocks(
            examples.filter(~is_calibration & (col("label") == label)),
            64 * dictionary_bytes,
        )
        for label in (0, 1)
    )
    dictionaries = CompressionDictionaries.build(
        bad_blocks, good_blocks, dictionary_bytes
    )
    calibration_rows = (
        examples.filter(is_calibration & (col("text") != ""))
        .select(
            "rank",
            "label",
            _compute_compression_savings(col("text"), dictionaries),
            octet_length("text"),
        )
        .collect()
    )
    release(train_labels, examples)
    _, is_good, bytes_saved, num_bytes = (
        np.array(sorted(calibration_rows), float).reshape(-1, 4).T
    )
    if len(set(is_good)) < 2:
        return QualityModel(dictionaries, 0.0, 0.0, 0.0)
    typical_saving = float(np.median((bytes_saved / num_bytes)[is_good == 1]))
    sigmoid_params = _fit_sigmoid(
        _smoothed_savings_per_byte(bytes_saved, num_bytes, typical_saving), is_good
    )
    return QualityModel(dictionaries, typical_saving, *sigmoid_params)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` and `predicted` columns. `predicted` is 1 if the score is at least 0.5, else 0.

    Texts are not truncated, and null or empty texts score 0. Returns one row per input row, so
    duplicates are preserved and empty input gives empty output. Existing columns with these names
    are overwritten.
    """
    scored = docs.withColumn("score", model.score(col(text_col)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(model.score(col(text_col)) >= min_score)


def _compute_compression_savings(
    text: Column, dictionaries: CompressionDictionaries
) -> Column:
    return map_chunks(encode_utf8(text), dictionaries.savings, "long")


def _smoothed_savings_per_byte[T: (Column, np.ndarray)](
    bytes_saved: T, num_bytes: T, typical_saving: float
) -> T:
    return (bytes_saved + PRIOR_BYTES * typical_saving) / (num_bytes + PRIOR_BYTES)


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = max(1, -(-len(text) // BLOCK_BYTES))
    boundaries = (len(text) * i // num_blocks for i in range(num_blocks + 1))
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def _sample_blocks(examples: DataFrame, max_bytes: int) -> list[bytes]:
    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), length(data), lit(BLOCK_BYTES))
        return transform(starts, lambda start: substring(data, start, BLOCK_BYTES))

    blocks = examples.filter(col("text") != "").select(
        "rank",
        posexplode(evaluate_once(encode_utf8(col("text")), split_bytes)).alias(
            "number", "block"
        ),
    )
    sampled = blocks.orderBy(xxhash64("rank", "number")).limit(max_bytes // BLOCK_BYTES)
    return [bytes(row.block) for row in sampled.collect()]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=256, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them directly as a raw-content dictionary.
        return b"".join(samples)[:size]
    return dictionary.as_bytes()


def _fit_sigmoid(feature: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept with Platt scaling. Label smoothing keeps both finite."""
    num_good = is_good.sum()
    num_bad = (1 - is_good).sum()
    targets = np.where(is_good == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    design = np.column_stack([feature, np.ones(len(feature))])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        weights += np.linalg.lstsq(hessian, design.T @ (targets - probabilities))[0]
    return float(weights[0]), float(weights[1])

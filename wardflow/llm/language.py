"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the character n-grams of length up to `LONGEST_NGRAM`
shared by two texts, with cosine normalisation. The Nyström approximation keeps the regression
small by comparing each text with a few hundred landmark texts instead of every training example.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardflow.llm.batches import (
    flatten_lists,
    unflatten_lists,
    map_chunks,
    find_run_starts,
)
from wardflow.llm.sampling import sample_stratified_examples
from wardflow.llm.text import encode_utf8
from wardflow.sources.scratch import release

UNDETERMINED = "und"
LONGEST_NGRAM = 4

# N-grams are hashed to this many bits, which bounds the size of each n-gram set and of the model.
HASH_BITS = 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Working memory limits: characters hashed per segment, and the matrix multiplication block shape.
SEGMENT_CHARS = 1 << 18
MATMUL_BLOCK_TEXTS = 32
MATMUL_BLOCK_NGRAMS = 1 << 13


def ngram_set(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of all character n-grams in the text.

    Case is ignored. Digits and ASCII or Latin-1 symbols are treated as spaces.
    """
    padded = f" {text.lower()} "
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(padded), SEGMENT_CHARS):
        segment = padded[start : start + SEGMENT_CHARS + LONGEST_NGRAM - 1]
        codes = np.frombuffer(segment.encode("utf-32-le"), np.uint32).copy()
        codes[(codes < ord("a")) | ((codes > ord("z")) & (codes < ord("À")))] = ord(" ")
        hashes = np.ones(len(codes) + 1, np.uint32)
        parts = [unique_hashes]
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes[:-1] + codes[offset:]) * HASH_MULTIPLIER
            parts.append(hashes >> (32 - HASH_BITS))
        unique_hashes = np.sort(np.concatenate(parts))
        unique_hashes = unique_hashes[find_run_starts(unique_hashes)]
    return unique_hashes


@dataclass(frozen=True)
class Vocabulary:
    """Sorted n-gram hashes of the landmarks. Only these n-grams contribute to kernel values."""

    ngrams: np.ndarray

    def multiply(
        self,
        texts: Sequence[str],
        get_rows: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram.

        Texts are processed in batches, fetching only the rows for n-grams present in the batch.
        """
        oov_index = len(self.ngrams)
        hash_to_row = np.full(1 << HASH_BITS, oov_index, np.int32)
        hash_to_row[self.ngrams] = np.arange(oov_index)
        products = []
        for batch in batched(texts, MATMUL_BLOCK_TEXTS):
            presence = np.zeros((len(batch), oov_index + 1), bool)
            ngram_counts = np.empty((len(batch), 1))
            for i, ngrams in enumerate(map(ngram_set, batch)):
                presence[i][hash_to_row.take(ngrams)] = True
                ngram_counts[i] = len(ngrams)
            active_rows = np.flatnonzero(presence[:, :oov_index].any(axis=0))
            product = np.zeros((len(batch), width))
            for start in range(0, len(active_rows), MATMUL_BLOCK_NGRAMS):
                rows = active_rows[start : start + MATMUL_BLOCK_NGRAMS]
                block = get_rows(rows)
                product += presence.take(rows, axis=1).astype(block.dtype) @ block
            products.append(product / np.sqrt(ngram_counts))
        return np.concatenate(products)


class Landmarks:
    """Landmark texts stored as a bit-packed presence matrix of n-grams by landmarks."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]) -> None:
        self.vocabulary = Vocabulary(np.unique(np.concatenate(ngram_sets)))
        self.norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        self.bits = np.zeros(
            (len(self.vocabulary.ngrams), -(-len(ngram_sets) // 8)), np.uint8
        )
        for i, ngrams in enumerate(ngram_sets):
            rows = np.searchsorted(self.vocabulary.ngrams, ngrams)
            self.bits[rows, i // 8] |= 0x80 >> (i % 8)

    def kernel_rows(self, texts: pa.Array) -> pa.Array:
        """Compute the kernel value between each text and every landmark."""
        width = len(self.norms)
        kernel = (
            self.vocabulary.multiply(_decode_texts(texts), self._presence, width)
            / self.norms
        )
        return unflatten_lists(kernel.ravel(), np.full(len(texts), width))

    def ngram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights so that scoring is one matrix product."""
        rows = np.arange(len(self.bits))
        blocks = np.array_split(rows, len(rows) // MATMUL_BLOCK_NGRAMS + 1)
        scaled = coefficients / self.norms[:, None]
        weights = np.concatenate([self._presence(block) @ scaled for block in blocks])
        # Round to multiples of 2**-30 so that sums are exact and scores don't depend on batching.
        return np.round(weights * 2**30) / 2**30

    def _presence(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.norms)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier with a regression weight per n-gram and language."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        decoded = _decode_texts(texts)
        logits = self.vocabulary.multiply(
            decoded, self.weights.__getitem__, len(self.languages)
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in decoded])
        class_indices = np.where(has_letter, logits.argmax(axis=1), len(self.languages))
        language = pa.array([*self.languages, UNDETERMINED]).take(class_indices)
        score = np.where(has_letter, np.exp(_log_softmax(logits).max(axis=1)), 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 8_000,
    max_landmarks: int = 256,
    ridge: float = 0.03,
) -> LanguageModel:
    """Fit a model on at most `max_examples` untruncated texts, with an equal quota per language.

    Ids are used only for sampling. Rows with a null id, text or language, or with no letters, are
    ignored, and duplicate rows count once. If no examples remain, the model only predicts `und`.
    """
    df = docs.select(id_col, text_col, col(lang_col).cast("string")).toDF(
        "id", "text", "label"
    )
    sample_df = sample_stratified_examples(
        df.drop("label"), df.drop("text"), max_examples
    )
    examples_df = sample_df.filter(col("text").rlike(r"\p{L}"))
    text = encode_utf8(col("text"))

    landmarks_df = examples_df.orderBy("rank", "label").limit(max_landmarks)
    _, ngrams, sizes = _collect_in_order(
        landmarks_df, map_chunks(text, _extract_ngram_sets, "array<int>")
    )
    if not len(sizes):
        release(sample_df)
        return LanguageModel((UNDETERMINED,), Vocabulary(ngrams), np.zeros((0, 1)))
    landmarks = Landmarks(np.split(ngrams, np.cumsum(sizes)[:-1]))
    labels, kernel, _ = _collect_in_order(
        examples_df.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        map_chunks(text, landmarks.kernel_rows, "array<double>"),
    )
    release(sample_df)
    languages, class_indices = np.unique(labels, return_inverse=True)
    coefficients = _fit_ridge(kernel.reshape(len(labels), -1), class_indices, ridge)
    weights = landmarks.ngram_weights(coefficients)
    return LanguageModel(tuple(languages), landmarks.vocabulary, weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its probability (`score`) to each row.

    Predictions use the full text and no other columns. Null texts and texts with no letters get
    `und` and 0. Ties resolve to the language that sorts first. The output has one row per input
    row, so duplicates are preserved and empty input gives empty output. Existing columns with
    these names are overwritten.
    """
    prediction = _predict_language(col(text_col), model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows whose predicted language scores at least `min_score`.

    If `languages` is given, the prediction must be one of them. Null texts and texts with no
    letters are always dropped.
    """
    prediction = _predict_language(col(text_col), model)
    is_allowed = (
        lit(True) if languages is None else prediction["lang_pred"].isin(*languages)
    )
    return docs.filter(
        is_allowed & (prediction["score"] > 0) & (prediction["score"] >= min_score)
    )


def _predict_language(text: Column, model: LanguageModel) -> Column:
    return map_chunks(
        encode_utf8(text), model.predict, "lang_pred string, score double"
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _extract_ngram_sets(texts: pa.Array) -> pa.Array:
    ngram_sets = [ngram_set(text).astype(np.int32) for text in _decode_texts(texts)]
    return pa.array(ngram_sets, pa.list_(pa.int32()))


def _collect_in_order(
    examples_df: DataFrame, array_col: Column
) -> tuple[np.ndarray, ...]:
    """Collect the labels, flattened `array_col` values and array lengths, with landmarks first."""
    table = examples_df.select("rank", "label", array_col.alias("lists")).toArrow()
    table = table.sort_by([("rank", "ascending"), ("label", "ascending")])
    return table["label"].to_numpy(), *flatten_lists(table["lists"])


def _fit_ridge(
    kernel: np.ndarray, class_indices: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit coefficients per landmark and class, calibrated so that softmax gives probabilities.

    `kernel` has one row per example and one column per landmark. Landmark rows must come first.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening_matrix = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    features = kernel @ whitening_matrix
    one_hot = class_indices[:, None] == np.arange(class_indices.max() + 1)
    targets = np.where(one_hot, 1.0, -1.0)
    inverse = np.linalg.inv(features.T @ features + ridge * np.eye(features.shape[1]))
    solution = inverse @ (features.T @ targets)

    # Calibrate the scale on leave-one-out predictions, which ridge regression gives in closed form.
    leverage = ((features @ inverse) * features).sum(axis=1, keepdims=True)
    loo_logits = (features @ solution - leverage * targets) / (1 - leverage)
    smoothed_labels = one_hot + 1 / one_hot.size
    scale = max(
        np.geomspace(1, 64, 25),
        key=lambda s: (smoothed_labels * _log_softmax(s * loo_logits)).sum(),
    )
    return scale * whitening_matrix @ solution


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

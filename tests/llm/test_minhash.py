"""Tests for one-permutation MinHash fingerprints."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    uses_python_workers,
)
from wardflow.llm.minhash import MinHasher
from wardflow.session import create_small_dataframe


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def estimate_similarities(spark, pairs, hasher=MinHasher()):
    df = create_small_dataframe(spark, pairs, "left string, right string")
    left, right = (hasher.fingerprint(col(name)) for name in df.columns)
    return np.array(
        [value for (value,) in df.select(hasher.resemblance(left, right)).collect()]
    )


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    text, min_hashes = prose("bins", 400), {}
    for shingle in shingles(text):
        hash_value = 42
        for word in shingle:
            hash_value = xxhash.xxh64_intdigest(word, hash_value)
        bin_index = (hash_value ^ 1 << 63) >> 56
        min_hashes[bin_index] = min(min_hashes.get(bin_index, hash_value), hash_value)
    (packed,) = (
        spark.range(1).select(MinHasher().fingerprint(lit(text.upper()))).first()
    )
    hex_digits = "".join(f"{word % 2**64:016x}" for word in packed)
    assert len(hex_digits) == 256
    assert all(
        int(hex_digits[i], 16) == hash_value % 16
        for i, hash_value in min_hashes.items()
    )


@pytest.mark.parametrize("words", [8, 40, 1_500])
def test_estimates_approximate_jaccard_similarity_at_any_length(spark, words):
    pairs = []
    for seed in range(60):
        base = prose(seed, words).split()
        other = prose(-seed - 1, words).split()
        n_shared = words * (seed % 10 + 1) // 10
        pairs.append((" ".join(base), " ".join(base[:n_shared] + other[n_shared:])))
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = estimate_similarities(spark, pairs) - exact
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.2


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_corrects_for_hash_collisions_in_single_word_texts(spark, bits):
    pairs = [(f"left{n}", f"right{n}") for n in range(60)]
    estimates = estimate_similarities(spark, pairs, MinHasher(bits=bits))
    assert estimates.mean() < 0.05 and estimates.max() < 0.25


def test_null_and_blank_texts_match_only_each_other(spark):
    estimates = estimate_similarities(
        spark, [(None, ""), ("", " \n"), ("a b", "A  b"), (None, "word")]
    )
    assert estimates[:3].tolist() == [1, 1, 1] and estimates[3] < 0.1


def test_fingerprints_edge_case_rows_without_shuffle_or_python_workers(spark):
    rows = make_edge_case_documents()
    docs = create_test_df(spark, rows).coalesce(2)
    result_df = MinHasher().add_fingerprints(docs)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert [len(row.fingerprint) for row in result_df.collect()] == [16] * len(rows)
    assert MinHasher().add_fingerprints(create_test_df(spark, [])).count() == 0


def test_rejects_bin_count_that_cannot_be_packed():
    with pytest.raises(ValueError):
        MinHasher(bins=100)

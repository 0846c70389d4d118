"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_test_df,
    brute_force_components,
    make_edge_case_documents,
    prose,
    count_full_row_shuffles,
)
from wardflow.llm import components, gray_index, queries, simhash
from wardflow.llm.corpus import read_table
from wardflow.session import create_small_dataframe


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= 4
    ]
    return brute_force_components(fingerprints, edges)


def make_clustered_fingerprints(seed, num_clusters, cluster_size, max_bit_flips):
    rng = random.Random(seed)
    return sorted(
        {
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
            )
            for centre in (rng.getrandbits(64) for _ in range(num_clusters))
            for _ in range(cluster_size)
        }
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_index.gray_rank(ranks ^ ranks >> 1), ranks)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(),
    st.lists(st.integers(1, 25), min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_index_finds_each_near_pair_once_per_group(seed, sizes, max_distance):
    groups = [make_clustered_fingerprints(seed, 3, size, 5) for size in sizes]
    codes = np.array(sum(groups, []), np.uint64)
    index = gray_index.GrayIndex(codes, np.array(list(map(len, groups))))
    actual = [
        tuple(sorted(pair))
        for left, right in index.near_pairs(max_distance)
        for pair in zip(index.codes[left].tolist(), index.codes[right].tolist())
    ]
    pairs = (pair for group in groups for pair in combinations(group, 2))
    assert sorted(actual) == sorted(
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    )


def test_index_yields_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(gray_index, "FRONTIER", 50)
    index = gray_index.GrayIndex(np.arange(64, dtype=np.uint64), np.array([64]))
    batch_sizes = [len(left) for left, _ in index.near_pairs(6)]
    assert max(batch_sizes) <= 50 and sum(batch_sizes) == 64 * 63 // 2


def test_splitting_oversized_groups_preserves_connectivity(spark):
    codes = (
        np.array(make_clustered_fingerprints(1, 2, 400, 6), np.uint64)
        .view(np.int64)
        .tolist()
    )
    nodes_df = create_small_dataframe(spark, [(code,) for code in codes], "node long")
    edges = simhash.find_hamming_edges(
        nodes_df, max_distance=4, group_size=120
    ).collect()
    assert brute_force_components(codes, edges) == brute_force_groups(
        {code: code for code in codes}
    )


def test_connected_components_span_edge_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 10)
    chain = random.Random(0).sample(range(100), 24)
    edges = [*zip(chain, chain[1:]), (200, 201)]
    nodes_df = create_small_dataframe(
        spark, [(n, -n) for n in [*chain, 200, 201, 300]], "node long, id long"
    )
    components_df = components.label_connected_components(
        nodes_df, create_small_dataframe(spark, edges, "source long, target long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, -max(chain)) | {
        200: -201,
        201: -201,
    }


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: compute_reference_simhash(row.text) for row in docs}
    groups = brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(groups)
    ]
    assert (
        sorted(queries.near_duplicate_documents(spark, small_dir).collect()) == expected
    )


def test_simhash_groups_handle_edge_case_rows(spark, as_if_large):
    duplicates = [(n, "A b C d e", None, None) for n in range(40)]
    rows = make_edge_case_documents() + duplicates
    actual = simhash.find_simhash_groups(create_test_df(spark, rows)).collect()
    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        compute_reference_simhash(text) for _, text, _, _ in rows
    )
    assert {row.component_id for row in actual if row.fingerprint == 0} == {9_001}
    assert {row.component_id for row in actual if row.doc_id in range(40)} == {0}
    assert {row.component_id for row in actual if row.doc_id is None} == {9_001, None}


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    original = prose("original", 3_000)
    near_duplicates = [
        (3, f"{original} extra", None, None),
        (2, original.upper(), None, None),
    ]
    docs_df = create_test_df(spark, make_edge_case_documents() + near_duplicates)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and count_full_row_shuffles(deduplicated_df) == 1
    )
    doc_ids = sorted(row.doc_id or -1 for row in deduplicated_df.collect())
    assert doc_ids == [-1, 2, 9_000, 9_000, 9_001, 9_004, 9_005, 9_006]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_simhash_groups(create_test_df(spark, [])).count() == 0


def test_rejects_out_of_range_distance(spark):
    with pytest.raises(ValueError):
        simhash.find_hamming_edges(spark.range(1).toDF("node"), 40, 100)

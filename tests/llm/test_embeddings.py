"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.samples import create_test_df, brute_force_components
from wardflow.llm import cell_search, queries
from wardflow.llm.corpus import read_table
from wardflow.llm.embeddings import EmbeddingDeduplicator
from wardflow.llm.multi_index import MultiIndex

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_neighbours(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    normed = unit(np.array(vectors, np.float32).astype(float))
    adjacency = normed @ normed.T >= 0.9
    groups = brute_force_components(range(len(normed)), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, groups[n], groups[n] == n)
        for n in range(len(normed))
    ]


def collect_duplicate_groups(spark, vectors, **settings):
    df = create_test_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    return sorted(EmbeddingDeduplicator(**settings).groups(df).collect())


def test_traversal_visits_all_cells_by_ascending_distance():
    vectors = unit(np.random.default_rng(0).normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(index.nearest_cells(vectors, 25), expected_order)


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(2_000, 64)))
    above_threshold = make_neighbours(rng, originals[:700], 0.901)
    below_threshold = make_neighbours(rng, originals[700:1_000], 0.899)
    vectors = np.concatenate([originals, above_threshold, below_threshold])
    vectors *= rng.uniform(0.1, 50, (len(vectors), 1))
    actual = np.array(
        [
            row.n_links
            for row in collect_duplicate_groups(spark, vectors, max_sample=1_000)
        ]
    )
    exact = np.array([n_links for _, n_links, _, _ in brute_force_groups(vectors)])
    assert (actual <= exact).all()
    assert actual.sum() >= 0.97 * exact.sum()


def test_dense_cluster_split_across_tasks_has_exact_link_counts(spark, monkeypatch):
    monkeypatch.setattr(cell_search, "MEMBER_VALUES", 16 * 30)
    monkeypatch.setattr(cell_search, "VISITOR_VALUES", 16 * 400)
    rng = np.random.default_rng(2)
    background = unit(rng.normal(size=(300, 16)))
    similarities = rng.uniform(0.93, 1, (250, 1))
    cluster = make_neighbours(rng, background[[0] * 250], similarities)
    vectors = rng.permutation(np.concatenate([background, cluster, cluster[[5] * 40]]))
    assert collect_duplicate_groups(
        spark, vectors, target_recall=1
    ) == brute_force_groups(vectors)


def test_links_near_identical_vectors_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("Members of one crowd were compared")

    monkeypatch.setattr(cell_search, "_matches", fail_if_called)
    rng = np.random.default_rng(3)
    vectors = make_neighbours(rng, unit(np.ones((3_000, 8))), 0.99)
    assert collect_duplicate_groups(spark, vectors) == [
        (n, 2_999, 0, n == 0) for n in range(3_000)
    ]


def test_groups_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),
        (2, [3, 0, 1]),
        (None, [-1e-30, 0, 0]),
        (3, [-1e30, 0, 0]),
        (4, [3]),
    ]
    actual = (
        EmbeddingDeduplicator()
        .groups(create_test_df(spark, rows, EMBEDDINGS_SCHEMA))
        .collect()
    )
    assert sorted(actual, key=lambda row: row.vec_id or 0) == [
        (None, 1, 3, False),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 0, 4, True),
        *((n, 0, n, True) for n in range(100, 112)),
    ]


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(spark, np.empty((0, 4))) == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        EmbeddingDeduplicator(threshold=1.5)


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(read_table(spark, small_dir, "embeddings").collect())
    actual = sorted(queries.near_duplicate_embeddings(spark, small_dir).collect())
    assert actual == brute_force_groups([row.embedding for row in rows])

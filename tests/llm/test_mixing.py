"""Tests for source mixing with weighted fair queueing."""

import re
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.samples import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    uses_python_workers,
    count_full_row_shuffles,
)
from wardflow.llm import queries
from wardflow.llm.corpus import read_table
from wardflow.llm.mixing import SourceMixer, assign_cyclic_weights
from wardflow.session import create_small_dataframe
from wardflow.sources.scratch import materialize

SOURCE_WEIGHTS = {"big": 1.0, "mid": 2.0, "tiny": 5.0, None: 1.0}
SOURCE_SIZES = {"big": 300, "mid": 100, "tiny": 6, None: 60, "unlisted": 10}
ROWS = [
    (1_000 * source_index + n, prose(n, 5 + n % 11), None, source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for n in range(count)
]


def compute_reference_targets(sizes, weights, budget):
    targets, uncapped = {}, dict(weights)
    while True:
        remaining = budget - sum(targets.values())
        shares = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        over_cap = [source for source in uncapped if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped[source]


def assert_meets_targets(plan, get_source, weights):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[get_source(row)] += row.size
        sampled_sizes[get_source(row)] += row.taken
    targets = compute_reference_targets(sizes, weights, sizes.total())
    max_doc_size = max(row.size for row in plan)
    for row in plan:
        assert row.source_size == sizes[get_source(row)]
        assert row.target == pytest.approx(targets.get(get_source(row), 0))
        assert row.taken in {copies * row.size for copies in range(4)}
        assert abs(sampled_sizes[get_source(row)] - row.target) <= max_doc_size
    assert abs(sampled_sizes.total() - sum(targets.values())) <= max_doc_size / 2 + 1e-6


@pytest.fixture(scope="module")
def mixer(spark):
    return SourceMixer(
        create_small_dataframe(
            spark, SOURCE_WEIGHTS.items(), "source string, weight double"
        )
    )


@pytest.fixture(scope="module")
def plan(spark, mixer):
    plan_df = mixer.plan(create_test_df(spark, ROWS))
    assert not uses_python_workers(plan_df)
    return plan_df.collect()


def test_redistributes_excess_budget_of_capped_source(plan):
    assert_meets_targets(plan, lambda row: row.source, SOURCE_WEIGHTS)
    assert {len(row.positions) for row in plan if row.source == "tiny"} == {3}
    assert {row.taken for row in plan if row.source == "unlisted"} == {0}


def test_copy_counts_within_a_source_differ_by_at_most_one(plan):
    for source in SOURCE_WEIGHTS:
        copy_counts = [len(row.positions) for row in plan if row.source == source]
        assert max(copy_counts) - min(copy_counts) <= 1


def test_every_prefix_preserves_source_proportions(plan):
    targets = {row.source: row.target for row in plan}
    queue = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in queue] == list(range(len(queue)))
    emitted = Counter()
    for _, row in queue:
        emitted[row.source] += row.size
        progress = emitted.total() / sum(targets.values())
        assert all(
            abs(emitted[name] - progress * target) <= 30
            for name, target in targets.items()
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, mixer, plan, as_if_large):
    docs = materialize(create_test_df(spark, ROWS[::-1]).repartition(7))
    mixed_df = mixer.mix(docs)
    assert mixed_df.columns == docs.columns and count_full_row_shuffles(mixed_df) == 2
    queue = sorted((position, row.doc_id) for row in plan for position in row.positions)
    assert [row.doc_id for row in mixed_df.collect()] == [doc_id for _, doc_id in queue]


def test_heavily_duplicated_row_is_salted_across_tasks(spark, as_if_large):
    rows = [(None, "two words", None, "a")] * 100 + [
        (n, "word", None, "b") for n in range(200)
    ]
    docs = create_test_df(spark, rows)
    mixed_df = SourceMixer(assign_cyclic_weights(docs, (3, 1))).mix(docs)
    assert re.search(r"hashpartitioning\(key#\d+, _salt#", get_physical_plan(mixed_df))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 150, "b": 100}


def test_plan_handles_edge_case_rows(spark, as_if_large):
    rows = make_edge_case_documents() + [
        (n, prose(n, 9_000), None, "a") for n in range(8)
    ]
    docs = create_test_df(spark, rows)
    plan = SourceMixer(assign_cyclic_weights(docs, (1, 2, 3))).plan(docs).collect()
    expected = [
        len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, _, _ in rows
    ]
    assert sorted(row.size for row in plan) == sorted(expected)
    assert_meets_targets(
        plan, lambda row: row.source, {"": 1, "a": 2, "b": 3, "é": 1, None: 2}
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, "big")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_null_text(spark, mixer, rows):
    plan = mixer.plan(create_test_df(spark, rows)).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(rows)


def test_query_meets_source_targets(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    source_by_id = dict(docs.select("doc_id", "source").collect())
    weights = dict(zip(sorted(set(source_by_id.values())), cycle([1, 2, 3])))
    plan = queries.source_mix(spark, small_dir).collect()
    assert sorted(row.doc_id for row in plan) == sorted(source_by_id)
    assert_meets_targets(plan, lambda row: source_by_id[row.doc_id], weights)

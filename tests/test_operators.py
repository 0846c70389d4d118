"""Tests comparing the shared operators' large-table code paths with brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, when

from tests.comparing import rows_of
from tests.samples import NOON
from wardflow.operators import graph, ordered, skew
from wardflow.operators.asof import asof_join
from wardflow.operators.numbering import add_row_numbers, add_running_totals
from wardflow.operators.quantiles import exact_quantiles
from wardflow.session import session_settings, create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", "warm", f"k{rng.randrange(40)}"])
        for _ in range(count)
    ]


def test_find_hot_keys_returns_only_frequent_keys(spark):
    keys = ["hot"] * 600 + [None] * 300 + [f"k{n}" for n in range(300)]
    hot_keys = skew.find_hot_keys(
        create_small_dataframe(spark, [(k,) for k in keys], "key string"), ["key"]
    )
    assert {key for (key,) in hot_keys.table.select("_hot_key.key").collect()} == {
        "hot",
        None,
    }


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        lit("hot").alias("key")
    )
    salted_df = skew.find_hot_keys(duplicates_df, ["key"]).spread(duplicates_df)
    assert max(size for _, size in salted_df.groupBy("_salt").count().collect()) <= 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    keys = make_skewed_keys(random.Random(1), 500) + [None] * 200
    facts = create_small_dataframe(
        spark, [(key, n % 50) for n, key in enumerate(keys)], "key string, n long"
    )
    lookup = [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)]
    lookup = create_small_dataframe(spark, lookup, "key string, value long")
    expected = rows_of(facts.join(lookup, "key", how))
    assert rows_of(skew.skew_join(facts, lookup, ["key"], how)) == expected


def test_prefilter_keeps_all_matches_and_is_skipped_above_size_limit(spark):
    df = create_small_dataframe(spark, [("a",), ("b",), (None,)], "key string")
    probe_df = create_small_dataframe(spark, [("a",), (None,)], "key string")
    assert rows_of(skew.prefilter(df, probe_df, ["key"], 2)) == rows_of(probe_df)
    bloom_filtered_df = skew.prefilter(
        df, probe_df, ["key"], skew.MAX_BROADCAST_HASHES + 1
    )
    assert rows_of(bloom_filtered_df) == rows_of(probe_df)
    max_bloom_keys = (
        skew.MAX_BROADCAST_HASHES
        * skew.BLOOM_WORDS_PER_HASH
        * skew.MAX_BLOOM_KEYS_PER_WORD
    )
    assert skew.prefilter(df, probe_df, ["key"], max_bloom_keys + 1) is df


def test_bloom_prefilter_drops_nearly_all_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 500)
    df = spark.range(20_000).withColumn("tag", when(col("id") % 3 > 0, "x"))
    probe_df = df.filter(col("id") % 10 == 0)
    candidates, unmatched = map(
        rows_of,
        skew.split_by_prefilter(df, probe_df.union(probe_df), ["id", "tag"], 4000),
    )
    assert set(rows_of(probe_df)) <= set(candidates) and len(candidates) < 2200
    assert Counter(candidates + unmatched) == Counter(rows_of(df))


def test_ordered_scan_propagates_state_across_hot_key_slices(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.randrange(9), position if rng.random() < 0.02 else None)
        for position, key in enumerate(make_skewed_keys(rng, 900))
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        positions = [None, *(row[1] for row in key_rows), None]
        total = 0
        last_mark = None
        for n, row in enumerate(key_rows):
            expected.append((*row, positions[n], positions[n + 2], total, last_mark))
            total = total + row[2]
            last_mark = last_mark if row[3] is None else row[3]

    rng.shuffle(rows)
    scans = {
        "before": ordered.previous("place"),
        "after": ordered.next_value("place"),
        "total": ordered.sum_before("amount"),
        "last_mark": ordered.last_non_null_before("mark"),
    }
    df = create_small_dataframe(
        spark, rows, "key string, place long, amount long, mark long"
    )
    assert skew.find_hot_keys(df, ["key"], ["place"]).most_slices > 8
    scanned_df = ordered.scan_in_order(df, ["key"], ["place"], scans)
    assert Counter(rows_of(scanned_df)) == Counter(expected)


def test_ordered_scan_handles_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICES_PER_TASK", skew.MAX_SLICES)
    df = spark.range(4 * skew.MAX_SLICES).withColumn("key", lit("hot"))
    assert skew.find_hot_keys(df, ["key"], ["id"]).most_slices == skew.MAX_SLICES
    scanned_df = ordered.scan_in_order(
        df, ["key"], ["id"], {"before": ordered.previous("id")}
    )
    assert scanned_df.filter("NOT before <=> id - 1").collect() == [(0, "hot", None)]


def test_hot_key_duplicates_are_aggregated_and_can_be_expanded(spark):
    rows = [("hot", 1, 1)] * 300 + [("hot", 2, 1), ("cold", 1, 1)]
    df = create_small_dataframe(spark, rows, "key string, place long, copies long")
    scans = {"before": ordered.sum_before("copies")}
    scanned_df = ordered.scan_in_order(df, ["key"], ["place"], scans, weight="copies")
    assert rows_of(scanned_df) == [
        ("cold", 1, 1, 0),
        ("hot", 1, 300, 0),
        ("hot", 2, 1, 300),
    ]
    expanded = (
        ordered.expand_copies(scanned_df, "copies", "copy")
        .filter("key = 'hot'")
        .collect()
    )
    assert sorted(row["before"] + row["copy"] for row in expanded) == list(range(301))


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_finds_the_nearest_row(spark, direction, inclusive):
    rng = random.Random(3)
    sign = 1 if direction == "backward" else -1
    left = [
        (key, NOON + timedelta(rng.randrange(99))) for key in make_skewed_keys(rng, 200)
    ]
    right = [
        (key, NOON + timedelta(rng.randrange(99)), rng.randrange(5))
        for key in make_skewed_keys(rng, 90)
    ]

    def find_nearest_match(key, left_ts):
        candidates = [
            (sign * (ts - left_ts).days, value, ts)
            for k, ts, value in right
            if k == key
        ]
        _, value, match_ts = max(
            (c for c in candidates if c[0] < inclusive), default=(0, None, None)
        )
        return match_ts, value

    joined_df = asof_join(
        create_small_dataframe(spark, left, "key string, time timestamp_ntz"),
        create_small_dataframe(
            spark, right, "key string, time timestamp_ntz, value long"
        ),
        ["key"],
        "time",
        direction,
        inclusive,
    )
    actual = rows_of(joined_df.select("key", "time", "match.*"))
    assert Counter(actual) == Counter(
        (*row, *find_nearest_match(*row)) for row in set(left)
    )


@pytest.mark.parametrize(
    ("direction", "inclusive"), [("forward", True), ("backward", False)]
)
def test_asof_self_join_matches_two_table_join(spark, direction, inclusive):
    rng = random.Random(5)
    rows = [
        (key, NOON + timedelta(rng.randrange(9)), rng.choice(["ask", "answer", None]))
        for key in make_skewed_keys(rng, 300)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time timestamp_ntz, kind string"
    )
    left_df = df.filter("NOT kind <=> 'answer'")
    right_df = df.filter("kind = 'answer'").drop("kind")
    join_args = (["key"], "time", direction, inclusive)
    self_joined_df = asof_join(df, col("kind") == "answer", *join_args, total=len(rows))
    assert rows_of(self_joined_df) == rows_of(asof_join(left_df, right_df, *join_args))


def test_exact_quantiles_interpolate(spark):
    rng = random.Random(4)
    rows = [
        (key, rng.choice([0.0, rng.random()])) for key in make_skewed_keys(rng, 700)
    ]
    df = create_small_dataframe(spark, rows, "key string, value double")
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    result = exact_quantiles(df, ["key"], "value", probabilities).collect()
    assert len(result) == len(dict(rows))
    for key, *stats in result:
        values = [value for k, value in rows if k == key]
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        ]
        assert stats == pytest.approx(expected)


def test_pagerank_converges_within_tolerance(spark):
    rng, num_nodes = random.Random(5), 60
    weights = {(0, target): rng.randint(1, 9) for target in range(1, 50)}
    weights |= {
        (source, rng.randrange(source)): rng.randint(1, 9) for source in range(1, 40)
    }
    weights |= {(n, n + 1): 1 for n in range(50, 59)} | {(59, 58): 1, (3, 3): 4}
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores = graph.pagerank(
        create_small_dataframe(spark, edges, "source long, target long, weight long")
    )
    scores = dict(scores.collect())
    assert scores == pytest.approx(dict(enumerate(expected)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(201, 200)]
    )
    labels_df = graph.connected_components(
        create_small_dataframe(spark, edges, "source long, target long")
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        [*range(61)],
        [*range(100, 160)],
        [200, 201],
    ]
    assert all(component in nodes for component, nodes in components)


def test_hop_distances_use_shortest_path_through_groups(spark):
    groups = {
        "a": [0, 1],
        "b": [1, 2, 2],
        "c": [2, 3],
        "crowd": [3, *range(10, 80)],
        "x": [8, 9],
    }
    groups["shortcut"] = [1, 3]
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]
    memberships = create_small_dataframe(spark, memberships, "node long, place string")
    seeds = create_small_dataframe(spark, [(0,), (0,), (99,)], "node long")
    expected = {0: 0, 99: 0, 1: 1, 2: 2, 3: 2} | dict.fromkeys(range(10, 80), 3)
    assert sorted(
        graph.compute_hop_distances(seeds, memberships, "node", ["place"]).collect()
    ) == sorted(expected.items())


def test_hop_distances_materialize_only_frontiers_and_clean_them_up(spark, monkeypatch):
    row_counts = []
    original_materialize = graph.materialize_and_count

    def materialize_spy(df):
        materialized_df, row_count = original_materialize(df)
        row_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(graph, "materialize_and_count", materialize_spy)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("work-*"))
    chain = [(group + offset, group) for group in range(8) for offset in (0, 1)]
    memberships = create_small_dataframe(spark, chain, "node long, place long")
    distances_df = graph.compute_hop_distances(
        spark.range(1).toDF("node"), memberships, "node", ["place"]
    )
    assert dict(distances_df.collect()) == {node: node for node in range(9)}
    assert row_counts == [len(chain), *[1] * 8, 0]
    assert len(set(checkpoint_dir.glob("work-*")) - existing_dirs) == 1


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(0, 500, numPartitions=4).select((col("id") * 37 % 500).alias("n"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = add_running_totals(df, ["n"], {"total": col("n")})
        numbered_rows = add_row_numbers(totals_df, [desc("n")], "place").collect()
    assert sorted(numbered_rows) == list(
        zip(range(500), accumulate(range(500)), range(499, -1, -1))
    )

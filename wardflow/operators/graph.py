"""Graph algorithms built on iterative joins. Each runs to convergence with no iteration limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wardflow.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    partition_count_for_rows,
)
from wardflow.sources.scratch import (
    cached,
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)

ITERATIONS_PER_CONVERGENCE_CHECK = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) from edges (`source`, `target`, `weight`).

    Dangling nodes distribute their score uniformly, as teleportation does. Both only scale the
    result, so the iterations solve `mass = 1 + damping * inflow`, which needs no global sum, and
    the ranks are normalised once at the end. The range of rank deltas in one iteration bounds each
    score's relative error, and iteration stops once it is within `tolerance`. Edges must be
    distinct and weights positive.
    """
    edges, num_edges = materialize_and_count(edges)
    endpoints = array(
        struct("source", "weight"),
        struct(col("target").alias("source"), lit(0).alias("weight")),
    )
    nodes = (
        edges.select(inline(endpoints))
        .groupBy("source")
        .agg(F.sum("weight").alias("outgoing"))
    )
    nodes = materialize(nodes)
    normalised_edges = skew_join(edges, nodes, ["source"], total=num_edges).select(
        "source", "target", (col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops preserve every node and its previous rank with one join per iteration.
    links = normalised_edges.union(nodes.select("source", "source", lit(0.0)))
    hot_keys = find_hot_keys(edges, ["source"], total=num_edges)

    ranks = nodes.select("source", lit(1 / (1 - damping)).alias("mass"))
    delta = col("mass") - col("old_mass")
    metrics = struct(F.max(delta) - F.min(delta), F.sum("mass"))
    # A large graph's links are shuffled once; each iteration then shuffles only the ranks.
    num_partitions = partition_count_for_rows(edges.sparkSession, num_edges)
    with cached(
        hot_keys.spread(links).repartition(num_partitions, *hot_keys.salted_keys)
    ) as salted_links:
        while True:
            previous_ranks = ranks
            for _ in range(ITERATIONS_PER_CONVERGENCE_CHECK):
                contributions = _salted_join(salted_links, hot_keys, ranks)
                ranks = contributions.groupBy(col("target").alias("source")).agg(
                    (1 + damping * F.sum(col("share") * col("mass"))).alias("mass"),
                    F.max(when(col("share") == 0, col("mass"))).alias("old_mass"),
                )
            ranks, (error, total_mass) = materialize_and_measure(ranks, metrics)
            release(previous_ranks)
            if not num_edges or error <= tolerance:
                break
    release(edges, nodes)
    return ranks.select("source", col("mass") / total_mass).toDF("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected edges (`source`, `target`) with a member of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the smallest hash, shrinking the graph by a constant factor per iteration. Even
    a single long chain needs only a logarithmic number of iterations.
    """
    symmetric_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    edges, num_edges = materialize_and_count(symmetric_edges)
    mappings: list[DataFrame] = []
    while num_edges or not mappings:
        min_priority = least(
            _hash_priority("source", len(mappings)),
            _hash_priority("target", len(mappings)),
        )
        by_node = edges.groupBy(col("source").alias("node"))
        mapping = materialize(
            by_node.agg(F.min(min_priority)["node"].alias("component"))
        )
        mappings.append(mapping)
        joined = previous_edges = edges
        for endpoint in ("source", "target"):
            joined = skew_join(
                joined,
                mapping.toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
                total=num_edges,
            )
        contracted = joined.select("merged_source", "merged_target").toDF(
            "source", "target"
        )
        remaining = contracted.filter(col("source") != col("target")).distinct()
        edges, num_edges = materialize_and_count(remaining)
        release(previous_edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        component = coalesce("later", "component").alias("component")
        previous_labels = labels
        labels = materialize(resolved.select("node", component))
        release(mapping, previous_labels)
    release(edges)
    return labels


def compute_hop_distances(
    seeds: DataFrame, members: DataFrame, node: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum `hops` from `seeds` to each reachable node; sharing a group is one hop.

    The breadth-first search alternates between nodes and groups to avoid a self-join of group
    members. Memberships are partitioned once by node and once by group, so each iteration shuffles
    and writes only its frontier. A neighbour is at most one hop closer to the seeds, so the last
    two levels are enough to exclude visited nodes.
    """
    members, num_rows = materialize_and_count(
        members.select(node, *group_cols).distinct()
    )
    hot_nodes = find_hot_keys(members, [node], total=num_rows)
    hot_groups = find_hot_keys(members, group_cols, total=num_rows)
    num_partitions = partition_count_for_rows(members.sparkSession, num_rows)
    levels = [materialize(seeds.select(node, lit(0).alias("hops")).distinct())]
    with (
        cached(
            hot_nodes.spread(members).repartition(
                num_partitions, *hot_nodes.salted_keys
            )
        ) as by_node,
        cached(
            hot_groups.spread(members).repartition(
                num_partitions, *hot_groups.salted_keys
            )
        ) as by_group,
    ):
        has_frontier = True
        while has_frontier:
            groups = (
                _salted_join(by_node, hot_nodes, levels[-1])
                .select(*group_cols, "hops")
                .distinct()
            )
            neighbours = _salted_join(by_group, hot_groups, groups).select(
                node, col("hops") + 1
            )
            visited = reduce(lambda acc, level: acc.union(level), levels[-2:])
            unvisited = (
                neighbours.toDF(node, "hops")
                .distinct()
                .join(visited, node, "left_anti")
            )
            frontier, has_frontier = materialize_and_count(unvisited)
            levels.append(frontier)
    distances = materialize(reduce(lambda acc, level: acc.union(level), levels))
    release(members, *levels)
    return distances


def _salted_join(
    salted_df: DataFrame, hot_keys: HotKeys, lookup_df: DataFrame
) -> DataFrame:
    return salted_df.join(
        hot_keys.copy(lookup_df).hint("shuffle_hash"), hot_keys.salted_keys
    )


def _hash_priority(node: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("node"))

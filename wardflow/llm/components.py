"""Group linked near-duplicates into connected components labelled by their minimum id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from wardflow.operators.graph import connected_components
from wardflow.operators.skew import skew_join
from wardflow.sources.scratch import materialize, materialize_and_count, release

# Number of edges a task contracts in memory at once. May be exceeded by up to one Arrow batch.
LINKS_PER_BLOCK = 500_000


class DisjointSets:
    """Vectorized union-find over the integers in `[0, size)`."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union `left` and `right` elementwise. Afterwards `root` holds each set's minimum."""
        while True:
            left, right = self.root[left], self.root[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            np.minimum.at(self.root, left, right)
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def label_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `node` with the minimum `id` in its connected component, as `component_id`.

    `nodes` has one row per `node` (a long) with its `id`. `links` has `source` and `target`.
    Isolated nodes are excluded. Null ids are ignored when computing the minimum.
    """
    members, row_count = materialize_and_count(
        _find_components(links).join(nodes, "node")
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return skew_join(members, min_ids, ["component"], total=row_count).select(
        "node", "component_id"
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Contract bounded edge blocks in memory, then merge components across blocks with joins."""
    links, edge_count = materialize_and_count(links.select("source", "target"))
    blocks = links.coalesce(edge_count // LINKS_PER_BLOCK + 1)
    roots = materialize(
        blocks.mapInArrow(_contract_blocks, "node long, root long")
        .groupBy("node")
        .agg(F.min("root").alias("root"), collect_set("root").alias("root_per_block"))
    )
    root_edges = roots.select("root", explode("root_per_block")).toDF(
        "source", "target"
    )
    root_edges, root_edge_count = materialize_and_count(
        root_edges.filter("source != target").distinct()
    )
    release(links)
    if not root_edge_count:
        return roots.select("node", col("root").alias("component"))
    root_components = connected_components(root_edges).toDF("root", "component")
    labelled = skew_join(
        roots.select("node", "root"), root_components, ["root"], "left"
    )
    return labelled.select("node", coalesce("component", "root").alias("component"))


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    edge_count = 0
    for batch in batches:
        block.append(batch)
        edge_count += len(batch)
        if edge_count >= LINKS_PER_BLOCK:
            yield _contract_edges(pa.Table.from_batches(block))
            block, edge_count = [], 0
    if block:
        yield _contract_edges(pa.Table.from_batches(block))


def _contract_edges(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([links["source"], links["target"]]), return_inverse=True
    )
    sets = DisjointSets(len(nodes))
    sets.unite(*endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[sets.root]})

"""Compare query vectors with the members of the index cells they probe, in bounded-size tasks.

Members are ordered by cell and partitioned into equal-sized tiles. Small cells share a tile, so a
query (visitor) is shuffled once for all of them, while a large cell spans several tiles. A tile
with many queries is replicated, and its queries are salted across the replicas. Tasks emit only
match counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, count_if, lit, posexplode

from wardflow.llm.batches import (
    split_by_size,
    expand_ranges,
    flatten_lists,
    unflatten_lists,
    sizes_to_offsets,
    find_run_starts,
)
from wardflow.llm.components import DisjointSets

# Per-task budgets for member and query vectors, measured in vector elements.
MEMBER_VALUES = 1 << 19
VISITOR_VALUES = 1 << 23

# Block sizes: cosine similarities per matrix product, and probes routed at a time.
COSINES_PER_BLOCK = 1 << 20
PROBES_PER_BLOCK = 1 << 16


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each losslessly so squares cannot overflow."""
    values, lengths = flatten_lists(vectors)
    matrix = values.astype(np.float64).reshape(len(lengths), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between every row of `left` and every row of `right`."""
    squares = np.outer(
        np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
    )
    return left @ right.T / np.sqrt(squares)


def search_cells(
    indexed_df: DataFrame, cells: int, dim: int, threshold: float
) -> DataFrame:
    """Compare each vector with all vectors whose `home` cell is listed in its `cells` column.

    `indexed_df` must also have a unique `node`, a `vector` of length `dim`, and the number of
    `copies` that the row represents. Each task emits one row per matched node, with `links` (its
    match count in that task, including copies) and `root` (its task-local component root).
    """
    layout = TileLayout.plan(indexed_df, cells, dim)
    df = indexed_df.withColumn("unit", lit(0).cast("long"))

    def verify_candidates(member_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _verify(member_rows, query_rows, threshold)

    members = df.mapInArrow(layout.route_members, df.schema).groupBy("unit")
    queries = df.mapInArrow(layout.route_visitors, df.schema).groupBy("unit")
    return members.cogroup(queries).applyInArrow(
        verify_candidates, "node long, root long, links long"
    )


@dataclass(frozen=True)
class TileLayout:
    """Partitioning plan with the offsets of each cell's members and each tile's work units."""

    cell_offsets: np.ndarray
    unit_offsets: np.ndarray
    tile_size: int

    @classmethod
    def plan(cls, indexed_df: DataFrame, cells: int, dim: int) -> TileLayout:
        """Build the layout from exact counts, collecting one row per cell to the driver."""
        exploded = posexplode(array_prepend("cells", col("home"))).alias(
            "place", "cell"
        )
        is_home = col("place") == 0
        stats = (
            indexed_df.select(exploded)
            .groupBy("cell")
            .agg(count_if(is_home).alias("members"), count_if(~is_home).alias("visits"))
            .toArrow()
        )
        members, probes = np.zeros((2, cells), np.int64)
        members[stats["cell"]], probes[stats["cell"]] = (
            stats["members"],
            stats["visits"],
        )
        cell_offsets = sizes_to_offsets(members)
        tile_size = max(1, MEMBER_VALUES // dim)
        first_tile, spans = _get_tile_spans(cell_offsets, tile_size, np.arange(cells))
        tile_probes = np.bincount(
            expand_ranges(first_tile, spans), probes.repeat(spans)
        )
        replicas = np.ceil(tile_probes * dim / VISITOR_VALUES).astype(np.int64)
        return cls(cell_offsets, sizes_to_offsets(replicas), tile_size)

    def route_members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each member vector to every work unit of its tile."""
        for batch in batches:
            home = batch["home"].to_numpy()
            start = self.cell_offsets[home]
            stop = self.cell_offsets[home + 1]
            tile = (
                start + _compute_salt(batch["node"].to_numpy(), stop - start)
            ) // self.tile_size
            first_unit = self.unit_offsets[tile]
            replicas = np.diff(self.unit_offsets)[tile]
            for low, high in split_by_size(replicas, PROBES_PER_BLOCK):
                routed = batch.take(np.arange(low, high).repeat(replicas[low:high]))
                yield _replace_columns(
                    routed, unit=expand_ranges(first_unit[low:high], replicas[low:high])
                )

    def route_visitors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each query to one work unit per probed tile, with the cells it probes there."""
        replicas = np.diff(self.unit_offsets)
        for batch in batches:
            cells, lengths = flatten_lists(batch["cells"])
            first_tile, spans = _get_tile_spans(
                self.cell_offsets, self.tile_size, cells
            )
            offsets = sizes_to_offsets(lengths)
            probe_counts = np.diff(sizes_to_offsets(spans)[offsets])
            for low, high in split_by_size(probe_counts, PROBES_PER_BLOCK):
                block = slice(offsets[low], offsets[high])
                row = np.arange(low, high).repeat(probe_counts[low:high])
                tile = expand_ranges(first_tile[block], spans[block])
                order = np.lexsort([tile, row])
                starts = find_run_starts((row * len(replicas) + tile)[order])
                routed = batch.take(row[order[starts]])
                tile = tile[order[starts]]
                probed_cells = cells[block].repeat(spans[block])[order]
                yield _replace_columns(
                    routed,
                    unit=self.unit_offsets[tile]
                    + _compute_salt(routed["node"].to_numpy(), replicas[tile]),
                    cells=unflatten_lists(
                        probed_cells, np.diff(starts, append=len(order))
                    ),
                )


def _get_tile_spans(
    cell_offsets: np.ndarray, tile_size: int, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first tile and the number of tiles it spans (zero for an empty cell)."""
    start = cell_offsets[cells]
    stop = cell_offsets[cells + 1]
    first_tile = start // tile_size
    return first_tile, np.where(
        stop > start, (stop - 1) // tile_size - first_tile + 1, 0
    )


def _compute_salt(nodes: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Hash each node to a uniform salt in `[0, choices)` that is stable across task retries."""
    fraction = (nodes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 16) / 2**48
    return (fraction * choices).astype(np.int64)


def _replace_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.column_names}
    )


def _verify(members: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    """Count each matching pair once per endpoint, even if two tasks find the same pair."""
    if not len(members) or not len(queries):
        return pa.table(dict.fromkeys(["node", "root", "links"], np.empty(0, np.int64)))
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    nodes, node_idx = np.unique(
        np.concatenate([member_nodes, query_nodes]), return_inverse=True
    )
    copies, links = np.zeros((2, len(nodes)), np.int64)
    copies[node_idx] = np.concatenate([members["copies"], queries["copies"]])
    sets = DisjointSets(len(nodes))

    home_cells, (cells, lengths) = queries["home"].to_numpy(), flatten_lists(
        members["cells"]
    )
    member_probes = np.sort(
        np.append(np.arange(len(members)).repeat(lengths) << 32 | cells, -1)
    )
    for query_idx, member_idx in _matches(members, queries, threshold):
        # Avoid double counting: if both probe each other's cell, keep the smaller node's probe.
        reverse_key = member_idx << 32 | home_cells[query_idx]
        mutual = (
            member_probes.take(np.searchsorted(member_probes, reverse_key), mode="clip")
            == reverse_key
        )
        keep = ~mutual | (query_nodes[query_idx] < member_nodes[member_idx])
        left = node_idx[member_idx[keep]]
        right = node_idx[len(members) + query_idx[keep]]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        sets.unite(left, right)
    return pa.table({"node": nodes, "root": nodes[sets.root], "links": links}).filter(
        links > 0
    )


def _matches(
    members: pa.Table, queries: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (query, member) row indices in probed cells that meet the threshold."""
    member_vectors = to_scaled_matrix(members["vector"])
    query_vectors = to_scaled_matrix(queries["vector"])
    cells, lengths = flatten_lists(queries["cells"])
    queries_by_cell = _group_by_key(np.arange(len(queries)).repeat(lengths), cells)
    for cell, member_idx in _group_by_key(
        np.arange(len(members)), members["home"].to_numpy()
    ).items():
        query_idx = queries_by_cell.get(cell, ())
        block_size = max(1, COSINES_PER_BLOCK // len(member_idx))
        for start in range(0, len(query_idx), block_size):
            block = query_idx[start : start + block_size]
            is_match = (
                pairwise_cosine_similarity(
                    query_vectors[block], member_vectors[member_idx]
                )
                >= threshold
            )
            row, column = np.nonzero(is_match)
            if len(row):
                yield block[row], member_idx[column]


def _group_by_key(rows: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return dict(zip(keys[order[starts]].tolist(), np.split(rows[order], starts[1:])))

"""Detect near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Codebooks are fitted on a bounded sample, and every vector is indexed. Each vector probes enough of
its nearest cells to reach the target recall, and candidates are verified in double precision. There
are therefore no false positives, but a few matches may be missed. Identical vectors are searched
once, and each dense cluster of near-duplicates gets a dedicated cell that only non-members probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from wardflow.llm.batches import unflatten_lists, map_chunks
from wardflow.llm.cell_search import (
    COSINES_PER_BLOCK,
    to_scaled_matrix,
    pairwise_cosine_similarity,
    search_cells,
)
from wardflow.llm.components import label_connected_components
from wardflow.llm.crowds import DenseClusters
from wardflow.llm.multi_index import MultiIndex
from wardflow.llm.sampling import sample_rows, uniform_hash
from wardflow.operators.skew import skew_join
from wardflow.sources.scratch import materialize, release

VECTORS_PER_CELL = 16
MAX_CODEBOOK_SIZE = 1024

# Also cap the total number of vector elements in the sample, regardless of dimensionality.
MAX_SAMPLE_VALUES = 1 << 23
BORDERLINE_PAIRS = 4096


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with a cosine similarity of at least `threshold`, at `target_recall`.

    Recall is calibrated on two sets: synthetic pairs exactly at the threshold, and the least
    similar true match of each of `audit_queries` vectors, found by brute force over all rows. Both
    derive from the sample of at most `max_sample` vectors used to fit the codebooks.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    max_sample: int = 32_768
    audit_queries: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "The threshold and the target recall must be above 0 and at most 1"
            )

    def groups(
        self,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the id, `n_links`, `component_id` and `kept` for each input row.

        `n_links` counts the other rows that match directly, including duplicates. `component_id` is
        the minimum id in the connected component, and `kept` flags the rows with that id. Null ids
        are ignored when choosing it. The similarity threshold is inclusive.

        Vectors that are null, empty or zero, or contain a null or non-finite element, never match,
        nor do vectors of different lengths. Other columns are ignored, and empty input returns an
        empty DataFrame.
        """
        vector = col(vector_col)
        df = embeddings.select(id_col, when(_is_valid_vector(vector), vector)).toDF(
            "id", "vector"
        )
        nodes = materialize(
            df.filter(col("vector").isNotNull())
            .groupBy("vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        matches_per_dim = [
            self._search(
                nodes.filter(size("vector") == dim).drop("id"), dim, num_vectors
            )
            for dim, num_vectors in nodes.groupBy(size("vector")).count().collect()
        ]
        exact_matches = nodes.filter("copies > 1").selectExpr(
            "node", "node root", "copies - 1 links"
        )
        matches = materialize(
            reduce(lambda acc, x: acc.union(x), matches_per_dim, exact_matches)
        )
        links = matches.filter("node != root").selectExpr("node source", "root target")
        results = materialize(
            matches.groupBy("node")
            .agg(F.sum("links").alias("n_links"))
            .join(nodes, "node")
            .join(
                label_connected_components(nodes.select("node", "id"), links),
                "node",
                "left",
            )
            .select(
                "vector",
                "n_links",
                coalesce("component_id", "id").alias("component_id"),
            )
        )
        component_id = coalesce("component_id", "id")
        return skew_join(df, results, ["vector"], "left").select(
            col("id").alias(id_col),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            col("id").eqNullSafe(component_id).alias("kept"),
        )

    def _search(self, nodes: DataFrame, dim: int, num_vectors: int) -> DataFrame:
        limit = max(1, min(self.max_sample, MAX_SAMPLE_VALUES // dim))
        sample_df = sample_rows(
            nodes.select("vector"), uniform_hash("vector"), limit, num_vectors
        )
        sample = _l2_normalize(to_scaled_matrix(sample_df.toArrow()["vector"]))
        clusters = DenseClusters.find(sample, self.threshold)
        # Fit the index on unclustered vectors, since dense clusters would bias its centroids.
        unclustered = sample[~clusters.locate(sample)[0].any(axis=1)]
        target_cells = (
            num_vectors * len(unclustered) // (len(sample) * VECTORS_PER_CELL)
        )
        index, num_probes = self._fit(
            unclustered if len(unclustered) else sample, target_cells, nodes
        )
        assign_cells = partial(_locate, index=index, visits=num_probes, crowds=clusters)
        assignment = map_chunks(
            col("vector"), assign_cells, "home int, cells array<int>"
        )
        indexed_df = materialize(
            nodes.withColumn("place", assignment).select(*nodes.columns, "place.*")
        )
        grid_size = index.size**2
        cell_matches = search_cells(
            indexed_df, grid_size + len(clusters.centres), dim, self.threshold
        )
        matches = materialize(
            cell_matches.union(
                _count_intra_cluster_links(indexed_df.filter(col("home") >= grid_size))
            )
        )
        release(indexed_df)
        return matches

    def _fit(
        self, sample: np.ndarray, target_cells: int, nodes: DataFrame
    ) -> tuple[MultiIndex, int]:
        """Fit an index of about `target_cells` cells and return it with the probes per vector."""
        index = MultiIndex.fit(
            sample, min(math.isqrt(target_cells) + 1, MAX_CODEBOOK_SIZE)
        )
        calibration_sets = (
            self._borderline_pairs(sample),
            self._audited_pairs(sample, nodes),
        )
        return index, max(
            index.cells_for_recall(*pairs, self.target_recall)
            for pairs in calibration_sets
        )

    def _borderline_pairs(self, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair sampled vectors with copies rotated by the threshold angle towards other samples."""
        rng = np.random.default_rng(0)
        left, targets = sample[rng.integers(len(sample), size=(2, BORDERLINE_PAIRS))]
        orthogonal = _l2_normalize(
            targets - left * (left * targets).sum(axis=1, keepdims=True)
        )
        return left, _l2_normalize(
            self.threshold * left + math.sqrt(1 - self.threshold**2) * orthogonal
        )

    def _audited_pairs(
        self, sample: np.ndarray, nodes: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the audit queries that have a match, and the least similar match for each."""
        queries = sample[: self.audit_queries]
        scan = partial(
            _find_least_similar_matches, queries=queries, threshold=self.threshold
        )
        least_similar = (
            nodes.select("vector")
            .mapInArrow(scan, "query long, cosine double, vector array<double>")
            .groupBy("query")
            .agg(F.min(struct("cosine", "vector")).alias("link"))
            .filter(col("link.cosine") < 1 - 1e-12)
            .select("query", "link.vector")
            .collect()
        )
        match_vectors = np.array([row.vector for row in least_similar]).reshape(
            -1, sample.shape[1]
        )
        return queries[[row.query for row in least_similar]], match_vectors


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)


def _locate(
    vectors: pa.Array, index: MultiIndex, visits: int, crowds: DenseClusters
) -> pa.Array:
    """Assign each vector a `home` cell and `cells` to probe. Cluster cell ids follow the grid's."""
    normalized = _l2_normalize(to_scaled_matrix(vectors))
    nearest, (is_member, is_candidate) = index.nearest_cells(
        normalized, visits
    ), crowds.locate(normalized)
    cluster_cells = np.arange(len(crowds.centres), dtype=np.int32) + index.size**2
    is_unclustered = ~is_member.any(axis=1)
    home = np.where(is_unclustered, nearest[:, 0], is_member @ cluster_cells)
    cells = np.hstack([nearest, np.broadcast_to(cluster_cells, is_member.shape)])
    probe_mask = np.hstack(
        [np.broadcast_to(is_unclustered[:, None], nearest.shape), is_candidate]
    )
    probed_cells = unflatten_lists(cells[probe_mask], probe_mask.sum(axis=1))
    return pa.StructArray.from_arrays([home, probed_cells], ["home", "cells"])


def _count_intra_cluster_links(members: DataFrame) -> DataFrame:
    """Count each member's `links` to the rest of its dense cluster.

    The cluster table is small enough to broadcast, with at most one row per candidate centroid.
    """
    clusters = members.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(clusters), "home").selectExpr(
        "node", "root", "size - copies"
    )


def _find_least_similar_matches(
    batches: Iterator[pa.RecordBatch], queries: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    block_size = COSINES_PER_BLOCK // max(1, len(queries))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = _l2_normalize(
                to_scaled_matrix(batch["vector"][start : start + block_size])
            )
            similarity = pairwise_cosine_similarity(queries, block)
            similarity[similarity < threshold] = np.inf
            query_idx = np.flatnonzero(np.isfinite(similarity).any(axis=1))
            match_idx = similarity[query_idx].argmin(axis=1)
            vectors = unflatten_lists(
                block[match_idx].ravel(), np.full(len(query_idx), block.shape[1])
            )
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "cosine": similarity[query_idx, match_idx],
                    "vector": vectors,
                }
            )

"""Near-duplicate detection with SimHash: cluster fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are assigned to
buckets of bounded size such that every near-duplicate pair shares a bucket, and each bucket gets a
Gray-order index. The search is exact, and a bucket yields at most one edge per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from wardflow.llm.batches import split_by_size, flatten_lists, map_chunks
from wardflow.llm.components import DisjointSets, label_connected_components
from wardflow.llm.gray_index import GrayIndex
from wardflow.llm.text import encode_utf8
from wardflow.operators.skew import deduplicate_and_join, skew_join
from wardflow.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
)

HASH_SEED = 42
MAX_DISTANCE = 16

# Batch sizes that bound memory use when counting shingle hash bits and indexing fingerprints.
SHINGLES_PER_COUNT = 65_535
FINGERPRINTS_PER_INDEX = 1 << 17


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the space-joined shingles, including duplicates, so a tie gives 0. Text with
    fewer than `shingle_words` words forms one shingle, and null or blank text has fingerprint 0.
    """
    return map_chunks(
        encode_utf8(text),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    group_size: int = 1 << 14,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows
    get the same result. Null and blank texts have fingerprint 0 and are matched normally. Rows with
    a null id are matched too, but never supply the component id. Other columns are ignored, and
    empty input gives empty output. `group_size` limits the fingerprints per index tree and does not
    affect the result.
    """
    fingerprints = docs.select(id_col, simhash(col(text_col), shingle_words)).toDF(
        "id", "node"
    )
    fingerprints, num_rows = materialize_and_count(fingerprints)
    components = materialize_result(
        _cluster_fingerprints, fingerprints, max_distance, group_size
    )
    return skew_join(fingerprints, components, ["node"], total=num_rows).select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per group from `find_simhash_groups`, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ids may be null or duplicated.
    """
    row_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("content"),
    )
    keyed_docs = docs.select(row_key, text_col, struct("*")).toDF("key", "text", "row")
    groups = find_simhash_groups(keyed_docs, "key", "text", shingle_words, max_distance)
    duplicate_keys = groups.filter(col("key") != col("component_id")).select("key")
    return deduplicate_and_join(
        keyed_docs.drop("text"), duplicate_keys, "key", "left_anti"
    ).select("row.*")


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, group_size: int
) -> DataFrame:
    """Return edges (`source`, `target`) between the distinct fingerprints in `node`.

    The edges give the same connected components as all pairs within `max_distance` would.

    Bits are split into `max_distance + 1` bands, so by the pigeonhole principle each such pair
    matches on at least one band. Fingerprints are bucketed by their value under each band mask.
    Buckets larger than `group_size` are split again on the bits that still vary within them, until
    no oversized buckets remain.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    num_bands = max_distance + 1
    # Any larger bucket varies in at least `num_bands` bits, so each split fixes at least one more.
    group_size = max(group_size, 1 << max_distance)
    masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    bucketed = _place(nodes, lit(np.array(masks, np.uint64).view(np.int64)))
    finalized_dfs = []
    while True:
        oversized_buckets, num_oversized = materialize_and_count(
            bucketed.groupBy("mask", "pattern")
            .agg(
                count("*").alias("size"),
                expr("bit_or(node) ^ bit_and(node) AS varying"),
            )
            .filter(col("size") > group_size)
            .select(
                "mask",
                "pattern",
                _build_band_masks(col("varying"), num_bands).alias("finer"),
            )
        )
        if not num_oversized:
            break
        with_split_masks = materialize(
            skew_join(bucketed, oversized_buckets, ["mask", "pattern"], "left")
        )
        finalized_dfs.append(
            with_split_masks.filter(col("finer").isNull()).drop("finer")
        )
        bucketed = materialize(_place(with_split_masks, col("finer")).distinct())

    members = reduce(lambda acc, df: acc.unionByName(df), finalized_dfs, bucketed)
    buckets = members.groupBy("mask", "pattern").agg(
        collect_list("node").alias("nodes")
    )
    search = partial(_search_groups, max_distance=max_distance)
    return (
        buckets.filter(size("nodes") > 1)
        .select("nodes")
        .mapInArrow(search, "source long, target long")
    )


def _cluster_fingerprints(
    rows: DataFrame, max_distance: int, group_size: int
) -> DataFrame:
    """Return the `component_id` of each distinct fingerprint (`node`)."""
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("id")))
    edges = find_hamming_edges(nodes.select("node"), max_distance, group_size)
    return nodes.join(label_connected_components(nodes, edges), "node", "left").select(
        "node", coalesce("component_id", "id").alias("component_id")
    )


def _place(nodes: DataFrame, masks: Column) -> DataFrame:
    masked = nodes.select("node", explode(masks).alias("mask"))
    return masked.withColumn("pattern", col("node").bitwiseAND(col("mask")))


def _build_band_masks(varying_mask: Column, num_bands: int) -> Column:
    """Build one mask per band, covering all fixed bits and an equal share of the varying bits."""
    single_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    varying_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)
    return transform(
        sequence(lit(0), lit(num_bands - 1)),
        lambda band: aggregate(
            F.filter(varying_bits, lambda _, index: index % num_bands == band),
            bitwise_not(varying_mask),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _search_groups(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["nodes"]
        for start, stop in split_by_size(
            buckets.value_lengths().to_numpy(), FINGERPRINTS_PER_INDEX
        ):
            codes, sizes = flatten_lists(buckets[start:stop])
            index = GrayIndex(codes.view(np.uint64), sizes)
            union_find = DisjointSets(len(codes))
            for left, right in index.near_pairs(max_distance):
                union_find.unite(left, right)
            source = index.codes.view(np.int64)
            is_non_root = source != source[union_find.root]
            yield pa.record_batch(
                {
                    "source": source[is_non_root],
                    "target": source[union_find.root[is_non_root]],
                }
            )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()

"""Tests for external shuffling and sharding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tests.llm.samples import (
    create_test_df,
    make_edge_case_documents,
    prose,
    count_full_row_shuffles,
)
from wardflow.llm import queries
from wardflow.llm.corpus import read_table
from wardflow.llm.sharding import (
    BUCKETS_PER_TASK,
    RECORD_OVERHEAD_BYTES,
    ShardWriter,
    fisher_yates,
)
from wardflow.session import session_settings


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def collect_ordered_ids(df):
    return [
        row.doc_id
        for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(counts) == 6 and all(1_850 < count < 2_150 for count in counts.values())


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = create_test_df(spark, [(n, "a copy", None, None) for n in range(600)])
    order = collect_ordered_ids(ShardWriter(7, bucket_bytes=2_000).assign(docs))
    assert abs(np.corrcoef(order, range(600))[0, 1]) < 0.15
    assert order == collect_ordered_ids(
        ShardWriter(7, bucket_bytes=2_000).assign(docs.repartition(5))
    )
    assert order != collect_ordered_ids(
        ShardWriter(7, seed=1, bucket_bytes=2_000).assign(docs)
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = make_edge_case_documents()
    written = (
        ShardWriter(4)
        .write(create_test_df(spark, rows), str(tmp_path / "shards"))
        .collect()
    )
    assert Counter(tuple(row)[:4] for row in written) == Counter(rows)
    assert {row.bucket for row in written} == {"extra"}
    assert_balanced_and_contiguous(written, 4)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_heavily_duplicated_row_is_distributed_across_tasks(spark):
    rows = [(1, prose(1, 20), None, None)] * 500 + [
        (n, "text", None, None) for n in range(50)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = ShardWriter(3, bucket_bytes=3_000).assign(
            create_test_df(spark, rows)
        )
        actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 3)
    assert max(Counter(row.task for row in actual).values()) < 350


def test_task_count_scales_with_corpus_size_without_skew(spark):
    n_tasks, rows_per_bucket = 9, 20
    rows_per_task = BUCKETS_PER_TASK * rows_per_bucket
    docs = create_test_df(
        spark, [(n, "", None, None) for n in range(n_tasks * rows_per_task)]
    )
    sharded_df = ShardWriter(
        2, bucket_bytes=rows_per_bucket * RECORD_OVERHEAD_BYTES
    ).assign(docs)
    assert count_full_row_shuffles(sharded_df) == 1
    actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_balanced_and_contiguous(actual, 2)
    task_row_counts = Counter(row.task for row in actual)
    assert (
        len(task_row_counts) == n_tasks
        and max(task_row_counts.values()) < 1.25 * rows_per_task
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        ShardWriter(3)
        .write(create_test_df(spark, []), str(tmp_path / "shards"))
        .count()
        == 0
    )


def test_query_returns_manifest_of_written_records(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    actual = queries.shuffled_shards(spark, small_dir).collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 8, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert_balanced_and_contiguous(actual, 24)

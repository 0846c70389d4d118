"""Shuffle a corpus into shards with equal row counts using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly
random permutation of the corpus, and each shard is a contiguous range of it. No task has to hold a
whole shard in memory, and neither large sources nor heavily duplicated rows cause bucket skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from wardflow.llm.text import encode_utf8
from wardflow.operators.numbering import add_running_totals
from wardflow.sources.scratch import materialize, materialize_and_count, release

# Estimated memory overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 128

# Maximum buckets per task, even if the session is configured with few shuffle partitions.
BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class ShardWriter:
    """Writes `shards` Parquet partitions (`shard=0`, ...) whose row counts differ by at most one.

    `bucket_bytes` is the target bucket size. Row order depends on it, on `seed` and on the records'
    ids and texts, but not on how the input is partitioned.
    """

    shards: int
    seed: int = 0
    bucket_bytes: int = 16 << 20
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.shards < 1 or self.bucket_bytes < 1:
            raise ValueError("Need at least one shard and a positive bucket size")

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write `assign(docs)` to the new directory `path` and read it back as a DataFrame."""
        sharded_docs = self.assign(docs)
        sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
        sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
        return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Assign each row a `shard` and a `slot`, its contiguous zero-based index in that shard.

        Nulls, empty or very long texts and duplicate rows are all preserved. Rows with the same id
        and text may swap positions between runs. Some shards are empty if there are fewer rows than
        shards. Existing `shard` and `slot` columns are overwritten.
        """
        records, record_sizes = self._draw_lots(docs)
        num_rows, total_bytes = record_sizes.agg(
            count("*"), zeroifnull(F.sum("bytes"))
        ).first()
        num_buckets = max(self.shards, -(-total_bytes // self.bucket_bytes))
        bucket = pmod("lot", lit(num_buckets)).alias("bucket")

        bucket_counts = record_sizes.groupBy(bucket).count()
        bucket_offsets = add_running_totals(
            bucket_counts, ["bucket"], {"end": col("count")}
        ).select("bucket", (col("end") - col("count")).alias("start"))
        release(record_sizes)
        bucketed = records.select(bucket, "lot", "row")
        schema = bucketed.select("row", col("lot").alias("position")).schema
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(
            -(-num_buckets // BUCKETS_PER_TASK), min(num_buckets, num_partitions)
        )
        shuffled = (
            _group_by_bucket(bucketed, num_buckets, num_tasks)
            .cogroup(_group_by_bucket(bucket_offsets, num_buckets, num_tasks))
            .applyInArrow(_shuffle_bucket, schema)
        )
        shard = _integer_divide(col("position") * self.shards, max(num_rows, 1))
        slot = col("position") - _integer_divide(
            shard * num_rows + (self.shards - 1), self.shards
        )
        output_row = (
            col("row").withField("slot", slot).withField("shard", shard.cast("int"))
        )
        return shuffled.select(output_row.alias("row")).select("row.*")

    def _draw_lots(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the records with a seeded hash key (`lot`), and a `lot`/`bytes` projection."""
        records = docs.select(
            xxhash64(lit(self.seed), self.id_col, self.text_col).alias("lot"),
            (length(encode_utf8(col(self.text_col))) + RECORD_OVERHEAD_BYTES).alias(
                "bytes"
            ),
            struct("*").alias("row"),
        )
        record_sizes = materialize(records.drop("row"))
        is_hot_key = F.sum("bytes") - F.max("bytes") > self.bucket_bytes
        flagged_keys = record_sizes.groupBy("lot").agg(is_hot_key.alias("overfull"))
        hot_keys, num_hot_keys = materialize_and_count(
            flagged_keys.filter("overfull").select("lot")
        )
        if not num_hot_keys:
            return records, record_sizes
        # Salt the keys of rows with enough duplicates to overflow a bucket. Materialize the salted
        # keys so that both passes and any retries see the same values.
        salted_key = xxhash64("lot", monotonically_increasing_id())
        salted = materialize(
            records.join(hot_keys, "lot", "left_semi").withColumn("lot", salted_key)
        )
        release(record_sizes)
        records = records.join(hot_keys, "lot", "left_anti").unionByName(salted)
        return records, materialize(records.drop("row"))


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _group_by_bucket(df: DataFrame, num_buckets: int, num_tasks: int) -> GroupedData:
    """Group by bucket, assigning each task an evenly sized, contiguous range of buckets.

    Hash partitioning would skew the tasks and write a small file for nearly every bucket.
    """
    task_id = _integer_divide(col("bucket") * num_tasks, num_buckets).cast("int")
    return (
        df.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
    )


def _shuffle_bucket(records: pa.Table, start: pa.Table) -> pa.Table:
    # Input order is not guaranteed, so sort by hash key first to keep retries deterministic.
    sorted_indices = pc.sort_indices(records["lot"])
    rng = np.random.default_rng(pc.min(records["lot"]).as_py() % 2**64)
    permutation = sorted_indices.take(fisher_yates(len(records), rng))
    positions = start["start"][0].as_py() + np.arange(len(records))
    return pa.table({"row": records["row"].take(permutation), "position": positions})


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))

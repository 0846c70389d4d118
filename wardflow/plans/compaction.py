"""Compact the small files that appends create in a partitioned table.

Spark overwrites a partition in two steps, so a failure between them would lose the partition. To
prevent this, partitions are copied to a backup table and rewritten from there. If a run finds rows
in the backup table, it first restores any that are missing from the target table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, struct

from wardflow.functions.names import quoted
from wardflow.session import create_small_dataframe
from wardflow.sources.scratch import materialize_and_count, release
from wardflow.sources.warehouse import Table

ROWS_PER_FILE = 1_000_000

log = logging.getLogger(__name__)


def file_counts(table: Table) -> DataFrame:
    """Count each partition's `rows`, its data `files` and the rows in its `largest` file."""
    partition_columns = list(map(quoted, table.partition_columns()))
    file_row_counts = (
        table.read().groupBy(*partition_columns, "_metadata.file_name").count()
    )
    return file_row_counts.groupBy(*partition_columns).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.max("count").alias("largest"),
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrite partitions that have too many files or a file exceeding `rows_per_file`.

    Too many means more than twice the minimum needed. Other partitions are left untouched, so
    compaction is idempotent. Returns the number of partitions rewritten.
    """
    partition_columns = table.partition_columns()
    if not partition_columns or rows_per_file < 1:
        raise ValueError(
            f"Need a partitioned {table.name} and a positive number of rows per file"
        )
    backup_table = table.beside("compacting")
    if backup_table.is_written():
        _restore(table, backup_table)

    counts = file_counts(table).withColumn("fewest", ceil(col("rows") / rows_per_file))
    needs_compaction = (col("largest") > rows_per_file) | (
        col("files") > 2 * col("fewest")
    )
    to_compact = counts.filter(needs_compaction).select(
        _partition(partition_columns).alias("_partition"), "fewest"
    )
    plan = to_compact.collect()
    if plan:
        backup_table.replace(
            _read_partitions(table, [entry["_partition"] for entry in plan])
        )
        # The plan has one row per partition. Capping a partition's tasks at its minimum file count
        # produces at most twice that many files, regardless of skew.
        bucket_counts = create_small_dataframe(
            table.spark, plan, to_compact.toDF("_partition", "_lanes").schema.toDDL()
        )
        row_hash = F.hash("_metadata.file_name", "_metadata.row_index").alias("_place")
        repartitioned = (
            backup_table.read()
            .select("*", row_hash)
            .join(
                broadcast(bucket_counts),
                _partition(partition_columns) == col("_partition"),
            )
            .repartition("_partition", pmod("_place", "_lanes"))
            .drop("_place", *bucket_counts.columns)
        )
        table.replace_partitions(repartitioned, partition_columns, rows_per_file)
        backup_table.replace(table.read().limit(0))
    log.info("Compacted %d partitions of %s", len(plan), table.name)
    return len(plan)


def _restore(table: Table, backup_table: Table) -> None:
    """Restore from the backup any rows that `table` lost in an interrupted compaction."""
    backup_rows = backup_table.read()
    keys = (
        backup_rows.select(_partition(table.partition_columns())).distinct().collect()
    )
    if not keys:
        return
    table.rediscover()
    missing_rows, missing_count = materialize_and_count(
        backup_rows.exceptAll(_read_partitions(table, [key for (key,) in keys]))
    )
    if missing_count:
        log.warning(
            "Restoring %d rows of %s after a stopped compaction",
            missing_count,
            table.name,
        )
        table.append(missing_rows)
    release(missing_rows)
    backup_table.replace(table.read().limit(0))


def _partition(columns: Sequence[str]) -> Column:
    return struct(*map(quoted, columns))


def _read_partitions(table: Table, keys: Sequence[Row]) -> DataFrame:
    """Read the partitions identified by `keys`, pruning all others."""
    df = table.read()
    key = _partition(table.partition_columns())
    key_type = df.select(key).schema[0].dataType
    return df.filter(
        key.isin([struct(*map(lit, values)).cast(key_type) for values in keys])
    )

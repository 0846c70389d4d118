"""Compute global running totals and row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from wardflow.sources.scratch import materialize


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each of `amounts`, which must not be null.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. The sorted rows are materialized, so ties keep their assigned order.
    `df` is also read to sample the range boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = materialize(
        partitioned.withColumns(
            {name: F.sum(value).over(window) for name, value in amounts.items()}
        )
    )
    # This window has one row per range, so it is bounded by the number of shuffle partitions.
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
        for name in amounts
    ]
    offsets = (
        partial_sums.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in amounts.items()))
        .select("_range", struct(*offset_cols).alias("_before"))
    )
    return partial_sums.join(broadcast(materialize(offsets)), "_range").select(
        *df.columns,
        *((col(name) + col("_before")[name]).alias(name) for name in amounts),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by `order_by`."""
    return add_running_totals(df, order_by, {name: lit(1)}).withColumn(
        name, col(name) - 1
    )

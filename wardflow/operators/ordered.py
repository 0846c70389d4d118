"""Skew-aware window functions that split hot keys across tasks.

`Window.partitionBy(patient)` sorts all walk-ins on one core. `scan_in_order` splits each hot key
into consecutive slices, evaluates the window within each slice, and merges in the carry from the
other slices. All other keys use a regular window, so the table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from wardflow.operators.skew import MAX_SLICES, HotKeys, find_hot_keys, min_slice_rows


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    `summarise` aggregates a slice's values and positions into the single value other slices need.
    Applying `over` to those aggregates gives each slice its carry, and `complete` merges that
    carry with each row's partial result within the slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    complete: Callable[[Column, Column], Column] = coalesce


def previous(column: str) -> Scan:
    """Build a `lag` scan over `column`, which must not be null. A key's first row gets null."""
    return Scan(col(column), lambda value, window: lag(value).over(window), max_by)


def next_value(column: str) -> Scan:
    """Build a `lead` scan over `column`, which must not be null. A key's last row gets null."""
    return Scan(col(column), lambda value, window: lead(value).over(window), min_by)


def last_non_null_before(column: str) -> Scan:
    """Build a scan that returns the last non-null value in the preceding rows."""
    return Scan(
        col(column),
        lambda value, window: last(value, ignorenulls=True).over(_before(window)),
        lambda value, position: max_by(value, when(value.isNotNull(), position)),
    )


def sum_before(column: str) -> Scan:
    """Build a scan that sums the preceding rows. A key's first row gets zero."""
    return Scan(
        col(column),
        lambda value, window: F.sum(value).over(_before(window)),
        lambda value, _: F.sum(value),
        lambda partial_sum, carry: coalesce(partial_sum, lit(0))
        + coalesce(carry, lit(0)),
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    weight: str | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add a column for each of `scans`, partitioned by `keys` and sorted ascending by `order_by`.

    Identical rows cannot be split across slices. If there may be many duplicates, pass a `weight`
    column and sum only that column. Where needed, a hot key's rows that match on all other columns
    are then deduplicated into one row with their weights summed.

    `df` is also read for sampling, so it should be a plain table scan. Pass its row count, or a
    close upper bound, as `total` to avoid another read.
    """
    hot_keys = find_hot_keys(df, keys, order_by, total)
    if hot_keys.table is None:
        return scan_unskewed(df, keys, order_by, scans)

    sliced = _with_slice(df, hot_keys, order_by)
    is_hot = col("_is_hot")
    if weight and hot_keys.has_ties:
        hot_groups = sliced.filter(is_hot).groupBy(sliced.drop(weight).columns)
        sliced = sliced.filter(~is_hot).unionByName(
            hot_groups.agg(F.sum(weight).alias(weight))
        )
    partitioned = _repartition_by_slice(sliced, keys)
    slice_window = Window.partitionBy("_key_hash", "_slice", *keys).orderBy(*order_by)
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_id = struct(*keys, "_slice")
    # One row per hot-key slice, bounded by MAX_SLICES regardless of table size.
    carries = (
        partitioned.filter(is_hot)
        .groupBy("_key_hash", "_slice", *keys)
        .agg(
            *(
                s.summarise(s.value, struct(*order_by)).alias(name)
                for name, s in scans.items()
            )
        )
        .withColumns(
            {name: s.over(col(name), carry_window) for name, s in scans.items()}
        )
        .select(slice_id.alias("_slice_id"), struct(*scans).alias("_carry"))
    )
    return (
        partitioned.withColumns(
            {name: s.over(s.value, slice_window) for name, s in scans.items()}
        )
        .join(broadcast(carries), slice_id == col("_slice_id"), "left")
        .select(
            *df.columns,
            *(s.complete(col(n), col("_carry")[n]).alias(n) for n, s in scans.items()),
        )
    )


def scan_unskewed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Apply `scans` like `scan_in_order`, for data known to have no hot keys."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: s.complete(s.over(s.value, window), lit(None))
            for name, s in scans.items()
        }
    )


def expand_copies(df: DataFrame, weight: str, index: str) -> DataFrame:
    """Repeat each row `weight` times, numbering the copies from 0 in `index`.

    Rows with very large weights are first split into blocks and repartitioned. `df` is read twice.
    """
    count = col(weight)
    block_size = greatest(
        ceil(count / MAX_SLICES), lit(min_slice_rows(df.sparkSession))
    )
    single_block = df.filter(count <= block_size).withColumn("_first", lit(0))
    multi_block = (
        df.filter(count > block_size)
        .withColumn("_first", explode(sequence(lit(0), count - 1, lit(block_size))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    indices = sequence("_first", least(col("_first") + block_size, count) - 1)
    return single_block.unionByName(multi_block).select(
        *df.columns, explode(indices).alias(index)
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _repartition_by_slice(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `_key_hash` and `_slice` in one shuffle reused by all downstream consumers.

    Spark reuses an exchange only when its consumers have the same filters and columns. Packing
    each row into an array prevents predicate pushdown and column pruning through the shuffle.
    """
    row = array(struct(*sliced.drop("_slice").columns)).alias("_row")
    packed = sliced.select(F.hash(*keys).alias("_key_hash"), "_slice", row)
    partition_cols = ["_key_hash", "_slice"]
    return packed.repartition(*partition_cols).select(
        *partition_cols, inline_outer("_row")
    )


def _with_slice(df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]) -> DataFrame:
    """Add `_is_hot` and `_slice`, the number of the key's slice boundaries at or before the row."""
    initial_cols = {"_is_hot": col("_cuts").isNotNull(), "_slice": lit(0)}
    sliced = hot_keys.attach(df, "_cuts").withColumns(initial_cols)
    # Binary search over the slice boundaries, with one projection per step.
    for bit in reversed(range(hot_keys.most_slices.bit_length())):
        probe = col("_slice") + (1 << bit)
        reached = try_element_at("_cuts", probe) <= struct(*order_by)
        sliced = sliced.withColumn(
            "_slice", when(reached, probe).otherwise(col("_slice"))
        )
    # The generator is a barrier to optimizer rules that trace a join key back to its source,
    # whose cost would otherwise triple with each search step.
    slice_index = explode_outer(array("_slice")).alias("_slice")
    return sliced.select(*df.columns, "_is_hot", slice_index)

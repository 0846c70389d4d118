"""Compute exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from wardflow.operators.ordered import scan_in_order, sum_before
from wardflow.operators.skew import skew_join
from wardflow.sources.scratch import materialize, materialize_and_count


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count`, `mean` and linearly interpolated `quantiles` for each key.

    Spark's `percentile` collects all of a group's values in one buffer, so this ranks the distinct
    values across tasks instead. Keys and values must not be null.
    """
    value_counts, num_rows = materialize_and_count(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    group_sizes = materialize(
        value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    )
    joined = skew_join(value_counts, group_sizes, keys, total=num_rows)
    ranked = scan_in_order(
        joined, keys, [value_col], {"_rank": sum_before("_copies")}, total=num_rows
    )

    def get_value_at(rank: Column) -> Column:
        contains_rank = (col("_rank") <= rank) & (rank < col("_rank") + col("_copies"))
        return F.max(when(contains_rank, col(value_col)))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("_size") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        F.sum("_copies").alias("count"),
        (F.sum(col(value_col) * col("_copies")) / F.sum("_copies")).alias("mean"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )

"""Backoff model that predicts from the outcomes of the most similar historical cases.

With only a few categorical features, a lookup table of estimates per combination fits as well as a
tree model. It trains in one aggregation, scores with joins at any scale, and is interpretable by
staff. A combination with too few cases backs off to a shorter feature prefix, and finally to the
global estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    struct,
    when,
)

from wardflow.operators.skew import skew_join
from wardflow.sources.warehouse import Snapshot


@dataclass(frozen=True)
class BackoffModel:
    """Estimates for each prefix of `features`. The `depth` column holds the prefix length."""

    features: tuple[str, ...]
    table: DataFrame
    overall: Any

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        agg_expr: Column,
        snapshot: Snapshot,
    ) -> BackoffModel:
        """Compute `agg_expr` at every rollup depth and publish the table to `snapshot`."""
        depth = len(features) - bit_count(grouping_id())
        aggs = [
            depth.alias("depth"),
            count("*").alias("cases"),
            agg_expr.alias("estimate"),
        ]
        snapshot.publish(train_df.rollup(*features).agg(*aggs))
        table = snapshot.read()
        overall_row = table.filter(col("depth") == 0).first()
        return cls(tuple(features), table, overall_row and overall_row["estimate"])

    def look_up(self, df: DataFrame) -> DataFrame:
        """Join the per-depth estimates required by `best` and `by_first_feature` onto `df`.

        Null is treated as its own category.
        """
        for depth in range(1, len(self.features) + 1):
            join_key = struct(*self.features[:depth]).alias("_context")
            estimates = self.table.filter(col("depth") == depth).select(
                join_key, struct("cases", "estimate").alias(f"_depth_{depth}")
            )
            df = skew_join(
                df.withColumn("_context", join_key), estimates, ["_context"], "left"
            )
        return df.drop("_context")

    def best(self, min_cases: Sequence[int]) -> Column:
        """Return the deepest estimate that meets its depth's `min_cases`, or the global one."""
        candidates = [
            when(
                col(f"_depth_{depth}.cases") >= threshold,
                col(f"_depth_{depth}.estimate"),
            )
            for depth, threshold in enumerate(min_cases, start=1)
        ]
        return coalesce(*reversed(candidates), lit(self.overall))

    def by_first_feature(self, unseen: Any) -> Column:
        """Return the baseline estimate from the first feature alone, defaulting to `unseen`."""
        return coalesce("_depth_1.estimate", lit(unseen))

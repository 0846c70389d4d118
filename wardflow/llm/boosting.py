"""Gradient-boosted trees for binary classification, trained and scored with Spark SQL.

Features are binned by quantile. Each tree level takes one Spark aggregation, which sums the
gradients and Hessians of the logistic loss per node, feature and bin. Only these histograms are
collected to the driver. The trained model is a single expression built from `CASE` clauses, so
scoring runs in generated code within the scan stage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    percentile,
)

from wardflow.sources.scratch import materialize_and_count, release

EXAMPLES_PER_TASK = 100_000

# Gradients are quantized to multiples of this before summing, so trees don't depend on row order.
GRADIENT_UNIT = 2.0**-24


class Split(NamedTuple):
    """A node split. Examples go to the left child if `feature` is at most `threshold`."""

    gain: float
    feature: str
    threshold: float
    left_value: float
    right_value: float


@dataclass
class Tree:
    """A decision tree stored as splits by node ID. The root is 1; n has children 2n and 2n + 1."""

    splits: dict[int, Split] = field(default_factory=dict)

    def leaf_sql(self, node: int = 1) -> str:
        """Build a SQL expression for the ID of the leaf that a row reaches."""
        if node not in self.splits:
            return str(node)
        return self._choice(node, self.leaf_sql(2 * node), self.leaf_sql(2 * node + 1))

    def value_sql(self, node: int = 1, value: float = 0.0) -> str:
        """Build a SQL expression for the tree's contribution to a row's log odds."""
        if (split := self.splits.get(node)) is None:
            return f"{value!r}D"
        left_sql = self.value_sql(2 * node, split.left_value)
        return self._choice(
            node, left_sql, self.value_sql(2 * node + 1, split.right_value)
        )

    def _choice(self, node: int, left_sql: str, right_sql: str) -> str:
        split = self.splits[node]
        return f"CASE WHEN {split.feature} <= {split.threshold!r}D THEN {left_sql} ELSE {right_sql} END"


@dataclass
class Ensemble:
    """An additive tree ensemble. `base` plus the tree outputs is the log odds of label 1."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the probability of label 1, predicted from the feature columns."""
        log_odds = " + ".join(
            [f"{self.base!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class Booster:
    """Second-order boosting with an L2 `penalty` on leaf values (Chen and Guestrin, 2016)."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 1.0
    bins: int = 32

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Ensemble:
        """Train an ensemble to predict `label` (0 or 1) from non-null double feature columns.

        Training stops early when no split's gain exceeds `min_gain`. If there are no examples,
        the model always predicts 0.5.
        """
        quantile_levels = lit([i / self.bins for i in range(self.bins)])
        positive_count = count_if(col("label") == 1)
        base_log_odds, *bin_edges = examples.agg(
            log((positive_count + 1) / (count("*") - positive_count + 1)),
            *(array_distinct(percentile(name, quantile_levels)) for name in features),
        ).first()
        ensemble = Ensemble(base_log_odds)
        if bin_edges[0] is None:
            return ensemble
        upper_bounds = array(
            *(_bin_upper_bound(name, edges) for name, edges in zip(features, bin_edges))
        )
        materialized, row_count = materialize_and_count(
            examples.withColumn("edges", upper_bounds)
        )
        binned = materialized.coalesce(row_count // EXAMPLES_PER_TASK + 1)
        for _ in range(self.trees):
            tree = self._grow(
                binned.withColumn("fitted", ensemble.probability()), features
            )
            if not tree.splits:
                break
            ensemble.trees.append(tree)
        release(materialized)
        return ensemble

    def _grow(self, examples: DataFrame, features: Sequence[str]) -> Tree:
        tree = Tree()
        for level in range(self.depth):
            bin_stats = (
                examples.selectExpr(
                    f"{tree.leaf_sql()} AS node",
                    f"rint((label - fitted) / {GRADIENT_UNIT!r}D) AS gradient",
                    f"rint(fitted * (1 - fitted) / {GRADIENT_UNIT!r}D) AS curvature",
                    "edges",
                )
                .filter(f"node >= {1 << level}")
                .selectExpr("*", "posexplode(edges) AS (feature, edge)")
                .groupBy("node", "feature", "edge")
                .sum("gradient", "curvature")
            )
            histograms = defaultdict(list)
            for node, feature, edge, gradient, hessian in sorted(bin_stats.collect()):
                entry = (edge, gradient * GRADIENT_UNIT, hessian * GRADIENT_UNIT)
                histograms[node, features[feature]].append(entry)
            best_splits: dict[int, Split] = {}
            for (node, feature), histogram in histograms.items():
                for split in self._splits(feature, histogram):
                    if split.gain > (
                        best_splits[node].gain if node in best_splits else self.min_gain
                    ):
                        best_splits[node] = split
            if not best_splits:
                break
            tree.splits |= best_splits
        return tree

    def _splits(
        self, feature: str, histogram: list[tuple[float, float, float]]
    ) -> Iterator[Split]:
        total_gradient = sum(gradient for _, gradient, _ in histogram)
        total_hessian = sum(hessian for _, _, hessian in histogram)
        parent_score = total_gradient**2 / (total_hessian + self.penalty)
        left_gradient = left_hessian = 0.0
        for edge, bin_gradient, bin_hessian in histogram[:-1]:
            left_gradient = left_gradient + bin_gradient
            left_hessian = left_hessian + bin_hessian
            left_value = left_gradient / (left_hessian + self.penalty)
            right_value = (total_gradient - left_gradient) / (
                total_hessian - left_hessian + self.penalty
            )
            gain = (
                left_value * left_gradient
                + right_value * (total_gradient - left_gradient)
                - parent_score
            )
            yield Split(
                gain,
                feature,
                edge,
                self.learning_rate * left_value,
                self.learning_rate * right_value,
            )


def _bin_upper_bound(feature: str, bin_edges: Sequence[float]) -> Column:
    """Return the first of the ascending `bin_edges` that is >= the feature value, or infinity."""
    cases = " ".join(
        f"WHEN {feature} <= {edge!r}D THEN {edge!r}D" for edge in bin_edges
    )
    return expr(f"CASE {cases} ELSE double('Infinity') END")

"""Action transitions, wait times and anomaly scores for patient paths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, log, percentile_approx, when

from wardflow.operators.skew import skew_join
from wardflow.operators.timelines import VISIT_GAP, summarise_transitions, transitions
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

TRANSITION_PROBABILITIES_TABLE = "mart_transition_chances"
WAIT_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

_QUANTILE_GRID = 1_000
_TRANSITION_COLUMN_RENAMES = {
    "source": "from_action",
    "target": "to_action",
    "times": "transitions",
}


def action_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct patients, share and mean wait per pair of consecutive actions."""
    pairs = summarise_transitions(transitions(events, "event_name"))
    return _with_share(pairs.withColumnsRenamed(_TRANSITION_COLUMN_RENAMES)).select(
        "from_action",
        "to_action",
        "transitions",
        "patients",
        "share",
        "mean_wait_seconds",
    )


def wait_percentiles(
    events: DataFrame, quantiles: Mapping[str, float] = WAIT_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of the wait before each action within a visit.

    Each result is an observed wait with a rank error of at most about 0.1%. The sketch doesn't
    support weights, but only zero-wait rows can represent multiple transitions. Zero waits are
    counted exactly, and each rank is offset by that count and looked up in a quantile grid of the
    positive waits.
    """
    wait = col("wait_seconds")
    grid = expr(
        f"array({', '.join(str(i / _QUANTILE_GRID) for i in range(_QUANTILE_GRID + 1))})"
    )
    wait_stats = (
        transitions(events, "event_name")
        .filter(wait <= VISIT_GAP.total_seconds())
        .groupBy(col("target").alias("action"))
        .agg(
            F.sum("times").alias("waits"),
            F.sum(when(wait == 0, col("times")).otherwise(0)).alias("zeros"),
            percentile_approx(when(wait > 0, wait), grid, 2 * _QUANTILE_GRID).alias(
                "grid"
            ),
        )
    )

    def estimate_quantile(fraction: float) -> Column:
        rank = col("waits") * fraction - col("zeros")
        grid_index = F.round(
            rank / (col("waits") - col("zeros")) * _QUANTILE_GRID
        ).cast("int")
        return when(rank > 0, get("grid", grid_index)).otherwise(0.0)

    return wait_stats.select(
        "action",
        "waits",
        *(estimate_quantile(q).alias(n) for n, q in quantiles.items()),
    )


def path_surprise(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Estimate and publish transition probabilities, then use them to score each patient's path.

    `surprise` is the mean negative log probability of the transitions in the path.
    """
    pair_keys = ["from_action", "to_action"]
    transition_count = F.sum("transitions").alias("transitions")
    moves = transitions(events, "event_name").withColumnsRenamed(
        _TRANSITION_COLUMN_RENAMES
    )
    patient_transitions = materialize(
        moves.groupBy("patient_id", *pair_keys).agg(transition_count)
    )
    probability_mart = warehouse.mart(TRANSITION_PROBABILITIES_TABLE)
    probability_mart.publish(
        _with_share(
            patient_transitions.groupBy(pair_keys).agg(transition_count), "chance"
        )
    )

    scored_df = skew_join(
        patient_transitions, probability_mart.read().drop("transitions"), pair_keys
    )
    neg_log_likelihood = F.sum(col("transitions") * log(1 / col("chance")))
    return scored_df.groupBy("patient_id").agg(
        transition_count,
        (neg_log_likelihood / F.sum("transitions")).alias("surprise"),
        F.min("chance").alias("lowest_chance"),
    )


def _with_share(pairs: DataFrame, output_column: str = "share") -> DataFrame:
    """Add each pair's share of all outgoing transitions from its `from_action`."""
    pairs = materialize(pairs)
    outgoing_totals = pairs.groupBy("from_action").agg(
        F.sum("transitions").alias("leaving")
    )
    share = col("transitions") / col("leaving")
    return (
        skew_join(pairs, outgoing_totals, ["from_action"])
        .withColumn(output_column, share)
        .drop("leaving")
    )

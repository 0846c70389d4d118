"""Evaluate predictions on held-out rows and report model and baseline metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from wardflow.operators.ordered import scan_in_order, sum_before
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def get_score_table(warehouse: Warehouse, model_name: str) -> Snapshot:
    """Return the mart table that stores the model's latest held-out score."""
    return warehouse.mart(f"mart_{model_name}_score")


def report_score(warehouse: Warehouse, model_name: str, score: DataFrame) -> None:
    """Publish and log `score`, a single row of `metric`, `rows`, `model` and `baseline`."""
    table = get_score_table(warehouse, model_name)
    table.publish(score)
    log.info("Held-out score of %s: %s", model_name, table.read().first().asDict())


def accuracy(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute model and baseline accuracy. A null prediction is wrong unless the label is null."""
    correct_flags = [
        col(c).eqNullSafe(col(label_col)).cast("int")
        for c in (prediction_col, "baseline")
    ]
    return _score("accuracy", scored.agg(count("*"), *map(avg, correct_flags)))


def mean_absolute_error(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline."""
    errors = [F.abs(col(c) - col(label_col)) for c in (prediction_col, "baseline")]
    return _score("mean_absolute_error", scored.agg(count("*"), *map(avg, errors)))


def area_under_curve(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the exact ROC AUC of the model and the baseline; null if there is only one class.

    AUC is the probability that a positive row scores above a negative one, with ties counting half.
    """
    is_positive = col(label_col)
    count_aggs = [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]
    predictions = scored.unpivot(
        label_col, [prediction_col, "baseline"], "guess", "chance"
    )
    counts_by_score = materialize(
        predictions.groupBy("guess", "chance").agg(*count_aggs)
    )
    ranked = scan_in_order(
        counts_by_score, ["guess"], ["chance"], {"lower": sum_before("negatives")}
    )
    u_statistic = F.sum(col("positives") * (col("lower") + col("negatives") / 2))
    auc_df = ranked.groupBy("guess").agg(
        F.sum(col("positives") + col("negatives")).alias("rows"),
        try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("area"),
    )
    auc_cols = [
        F.max(when(col("guess") == c, col("area")))
        for c in (prediction_col, "baseline")
    ]
    return _score(
        "area_under_curve", auc_df.agg(coalesce(F.max("rows"), lit(0)), *auc_cols)
    )


def _score(metric: str, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select(lit(metric), "*").toDF(
        "metric", "rows", "model", "baseline"
    )

"""Predict each patient's next action from the current and previous actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, mode, when

from wardflow.functions.clock import (
    truncate_to_day,
    from_epoch_micros,
    duration_to_micros,
)
from wardflow.models.backoff import BackoffModel
from wardflow.models.evaluation import accuracy, report_score
from wardflow.operators.ordered import expand_copies, next_value, previous, sum_before
from wardflow.operators.timelines import VISIT_GAP, build_timeline_steps
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

MODEL = "next_action"
# Minimum training samples per backoff level, with the most informative feature first.
MIN_CASES = {"action": 1, "previous_action": 20}


def build_step_features(events: DataFrame) -> DataFrame:
    """Return each step with its number, day, previous action within the visit and next step."""
    scans = {
        "steps_before": sum_before("copies"),
        "before": previous("label"),
        "micros_before": previous("micros"),
        "after": next_value("label"),
        "micros_after": next_value("micros"),
    }
    steps = expand_copies(
        materialize(build_timeline_steps(events, "event_name", scans)), "copies", "copy"
    )
    is_first = col("copy") == 0
    is_last = col("copy") == col("copies") - 1
    is_same_visit = col("micros") - col("micros_before") <= duration_to_micros(
        VISIT_GAP
    )
    previous_action = when(~is_first, col("label")).when(is_same_visit, col("before"))
    next_micros = when(is_last, col("micros_after")).otherwise(col("micros"))
    return steps.select(
        "patient_id",
        (col("steps_before") + col("copy") + 1).alias("step_no"),
        truncate_to_day(from_epoch_micros("micros")).alias("day"),
        col("label").alias("action"),
        previous_action.alias("previous_action"),
        when(is_last, col("after")).otherwise(col("label")).alias("actual_next"),
        truncate_to_day(from_epoch_micros(next_micros)).alias("next_day"),
    )


def predict_next_action(
    warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Train on steps before `cutoff` and predict for each later step that has a successor."""
    features = build_step_features(events)
    model = BackoffModel.fit(
        features.filter(col("next_day") < cutoff),
        list(MIN_CASES),
        mode("actual_next", deterministic=True),
        warehouse.mart(f"mart_{MODEL}_model"),
    )
    prediction = model.best(list(MIN_CASES.values()))
    if model.overall is None:
        # No training action had a successor, so fall back to the most frequent action.
        mode_df = features.filter(col("day") < cutoff).agg(
            mode("action", deterministic=True)
        )
        prediction = coalesce(prediction, lit(mode_df.first()[0]))

    holdout = features.filter((col("day") >= cutoff) & col("actual_next").isNotNull())
    scored = model.look_up(holdout).withColumns(
        {"predicted_next": prediction, "baseline": model.by_first_feature(unseen=None)}
    )
    report_score(warehouse, MODEL, accuracy(scored, "actual_next", "predicted_next"))
    return scored.select(
        "patient_id", "step_no", "action", "actual_next", "predicted_next"
    )

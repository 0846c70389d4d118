"""Predict visit length and the probability of a return visit."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    floor,
    lag,
    lead,
    least,
    lit,
    log2,
    median,
    when,
)

from wardflow.functions.clock import truncate_to_day, hours_between
from wardflow.models.backoff import BackoffModel
from wardflow.models.evaluation import (
    area_under_curve,
    mean_absolute_error,
    report_score,
)
from wardflow.operators.timelines import visits_with_first_action
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

LENGTH_MODEL = "visit_length"
RETURN_MODEL = "return_visit"
RETURN_WINDOW = timedelta(days=30)

# Minimum training samples per backoff level, with the most informative feature first.
LENGTH_MIN_CASES = {"first_action": 1, "absence_band": 100}
RETURN_MIN_CASES = {"first_action": 5, "absence_band": 15, "earlier_visits": 30}

_MAX_ABSENCE_BAND = 6
_MAX_EARLIER_VISITS = 3


def build_visit_features(events: DataFrame) -> DataFrame:
    """Return each visit with the features known at its start and both target columns.

    `absence_band` buckets the days since the previous visit on a log2 scale. Visits are more than
    a day apart, so the log's date range bounds the size of each patient's window partition.
    """
    window = Window.partitionBy("patient_id").orderBy("visit_no")
    gap_days = hours_between(lag("visit_end").over(window), "visit_start") / 24
    absence_band = least(floor(log2(gap_days)), lit(_MAX_ABSENCE_BAND))
    time_to_return = lead("visit_start").over(window) - col("visit_end")
    return visits_with_first_action(events).select(
        "patient_id",
        "visit_start",
        "visit_end",
        "first_action",
        when(col("visit_no") > 1, absence_band).alias("absence_band"),
        least(col("visit_no") - 1, lit(_MAX_EARLIER_VISITS)).alias("earlier_visits"),
        hours_between("visit_start", "visit_end").alias("actual_hours"),
        coalesce(time_to_return <= lit(RETURN_WINDOW), lit(False)).alias("returned"),
    )


def predict_visit_length(
    warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Predict, as of arrival, the length in hours of each visit starting on or after `cutoff`.

    Trains on visits known to be complete by the cutoff; completion is known a day after a visit
    ends. The estimate is the median, which minimises absolute error. Rounding to whole minutes
    allows an exact median with only one counter per distinct length.
    """
    features = materialize(build_visit_features(events))
    model = BackoffModel.fit(
        features.filter(truncate_to_day("visit_end") < cutoff - timedelta(days=1)),
        list(LENGTH_MIN_CASES),
        median(bround(col("actual_hours") * 60)) / 60,
        warehouse.mart(f"mart_{LENGTH_MODEL}_model"),
    )
    scored = model.look_up(
        features.filter(truncate_to_day("visit_start") >= cutoff)
    ).withColumns(
        {
            "predicted_hours": coalesce(
                model.best(list(LENGTH_MIN_CASES.values())), lit(0.0)
            ),
            "baseline": model.by_first_feature(unseen=model.overall),
        }
    )
    mae = mean_absolute_error(scored, "actual_hours", "predicted_hours")
    report_score(warehouse, LENGTH_MODEL, mae)
    columns = [
        "patient_id",
        "visit_start",
        "first_action",
        "actual_hours",
        "predicted_hours",
    ]
    return scored.select(columns)


def predict_return(
    warehouse: Warehouse,
    events: DataFrame,
    first_day: date,
    last_day: date | None = None,
) -> DataFrame:
    """Predict the return probability for each visit ending from `first_day` to `last_day`.

    Trains on visits whose outcome was known before `first_day`. If `last_day` is omitted, the
    latest visits are also scored, even though their follow-up window is incomplete.
    """
    features = materialize(build_visit_features(events))
    end_day = truncate_to_day("visit_end")
    model = BackoffModel.fit(
        features.filter(end_day < first_day - RETURN_WINDOW - timedelta(days=1)),
        list(RETURN_MIN_CASES),
        avg(col("returned").cast("int")),
        warehouse.mart(f"mart_{RETURN_MODEL}_model"),
    )
    is_holdout = (
        end_day.between(first_day, last_day) if last_day else end_day >= first_day
    )
    scored = model.look_up(features.filter(is_holdout)).withColumns(
        {
            "return_chance": coalesce(
                model.best(list(RETURN_MIN_CASES.values())), lit(0.5)
            ),
            "baseline": model.by_first_feature(unseen=model.overall),
        }
    )
    report_score(
        warehouse, RETURN_MODEL, area_under_curve(scored, "returned", "return_chance")
    )
    return scored.select(
        "patient_id",
        "visit_start",
        "visit_end",
        "first_action",
        "returned",
        "return_chance",
    )

"""Forecast the daily demand for each action."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    when,
)

from wardflow.functions.clock import truncate_to_day
from wardflow.functions.labels import fill_missing
from wardflow.models.evaluation import mean_absolute_error, report_score
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

MODEL_NAME = "daily_events"
HORIZON_DAYS = 14
LEVEL_WEEKS = 8
PROFILE_WEEKS = 52


def forecast_daily_events(
    warehouse: Warehouse, events: DataFrame, first_day: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily event counts for `days` days from `first_day`, per previously seen action.

    The level is the recent mean weekly count. It is distributed using day-of-week seasonality from
    a full year, which is more stable than a few observations per weekday. The forecast is the
    approximate median of a Poisson distribution with that mean, so rare actions are forecast as 0.
    """
    event_day = truncate_to_day("event_datetime")
    daily_counts = (
        events.filter(event_day < first_day + timedelta(days=days))
        .groupBy(
            fill_missing("event_name").alias("action"),
            datediff(event_day, lit(first_day)).alias("offset"),
        )
        .count()
    )
    offset = col("offset")
    is_recent, in_past_year = (
        offset.between(-7 * weeks, -1) for weeks in (LEVEL_WEEKS, PROFILE_WEEKS)
    )
    history = daily_counts.groupBy("action").agg(
        F.min(offset).alias("first_seen"),
        _sum_events(is_recent).alias("recent"),
        _sum_events(in_past_year).alias("past_year"),
        _sum_events_by_weekday(is_recent).alias("recent_by_weekday"),
        _sum_events_by_weekday(in_past_year).alias("past_year_by_weekday"),
        array(*(_sum_events(offset == days_ahead) for days_ahead in range(days))).alias(
            "actual"
        ),
    )

    # Apply add-one smoothing so that a sparse history gives a near-uniform weekday profile.
    weekday_share = (get("past_year_by_weekday", offset % 7) + 1) / (
        col("past_year") + 7
    )
    expected_count = col("recent") / LEVEL_WEEKS * weekday_share
    scored = materialize(
        history.filter(col("first_seen") < 0)
        .select("*", posexplode("actual").alias("offset", "actual_events"))
        .select(
            "action",
            date_add(lit(first_day), offset).alias("forecast_day"),
            "actual_events",
            floor(expected_count + 1 / 3).cast("double").alias("predicted_events"),
            (get("recent_by_weekday", offset % 7) / LEVEL_WEEKS).alias("baseline"),
        )
    )
    report_score(
        warehouse,
        MODEL_NAME,
        mean_absolute_error(scored, "actual_events", "predicted_events"),
    )
    return scored.drop("baseline")


def _sum_events(days: Column) -> Column:
    return F.sum(when(days, col("count")).otherwise(0))


def _sum_events_by_weekday(days: Column) -> Column:
    """Return an array of event totals per weekday, starting on the first forecast day's weekday."""
    return array(*(_sum_events(days & (pmod("offset", lit(7)) == n)) for n in range(7)))

"""Run the models on a data directory, backtesting on the last months of the 2024 log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.models import forecast, next_action, segments, visits
from wardflow.sources.dataset import Dataset
from wardflow.sources.warehouse import Warehouse

HOLDOUT_START_DATE = date(2024, 10, 1)
# Exclude the log's last month because its visits lack a full 30-day follow-up window.
RETURN_HOLDOUT_PERIOD = (date(2024, 9, 1), date(2024, 11, 30))
FORECAST_START_DATE = date(2024, 12, 1)


def predict_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next action for each holdout step."""
    events = Dataset(spark, data_dir).events()
    return next_action.predict_next_action(
        Warehouse.scratch(spark), events, HOLDOUT_START_DATE
    )


def predict_visit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual length of each holdout visit."""
    events = Dataset(spark, data_dir).events()
    return visits.predict_visit_length(
        Warehouse.scratch(spark), events, HOLDOUT_START_DATE
    )


def predict_return_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day return probability and actual outcome for each holdout visit."""
    events = Dataset(spark, data_dir).events()
    return visits.predict_return(
        Warehouse.scratch(spark), events, *RETURN_HOLDOUT_PERIOD
    )


def forecast_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual daily demand per action."""
    events = Dataset(spark, data_dir).events()
    return forecast.forecast_daily_events(
        Warehouse.scratch(spark), events, FORECAST_START_DATE
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of six care segments by clustering action profiles."""
    return segments.segment_patients(
        Warehouse.scratch(spark), Dataset(spark, data_dir).events()
    )

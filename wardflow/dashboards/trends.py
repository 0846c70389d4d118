"""Patient and event trends over time.

The exact metrics first aggregate to one row per patient and day or month. The date range bounds
that row count, so even a hot key with billions of events sends only a few hundred rows to a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from wardflow.functions.clock import truncate_to_day, truncate_to_month
from wardflow.functions.labels import fill_missing
from wardflow.functions.sketches import build_hll_sketch
from wardflow.operators.staging import filter_not_null
from wardflow.sources.warehouse import Warehouse

DAILY_SKETCHES_TABLE = "mart_daily_patient_sketches"
ROLLING_WINDOW_DAYS = (7, 30)


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events, distinct patients and first-time patients per day."""
    patient_days = (
        filter_not_null(events, "event_datetime")
        .groupBy("patient_id", truncate_to_day("event_datetime").alias("event_day"))
        .agg(count("*").alias("events"))
        .withColumn(
            "first_day", F.min("event_day").over(Window.partitionBy("patient_id"))
        )
    )
    new_patient_id = when(col("event_day") == col("first_day"), col("patient_id"))
    return patient_days.groupBy("event_day").agg(
        F.sum("events").alias("events"),
        count("patient_id").alias("patients"),
        count(new_patient_id).alias("new_patients"),
    )


def rolling_patients(
    events: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Return exact distinct patient counts over each trailing window, for every day with events.

    Each patient is attributed only to their most recent active day. That makes the counts
    additive, so they can be aggregated by day and gap to the next active day before being
    exploded over the days they cover.
    """
    max_window_days = max(window_days)
    valid_events = filter_not_null(events, "patient_id", "event_datetime")
    patient_days = valid_events.select(
        "patient_id", truncate_to_day("event_datetime").alias("day")
    ).distinct()
    next_day = lead("day").over(Window.partitionBy("patient_id").orderBy("day"))
    exploded_counts = (
        patient_days.withColumn(
            "reach", least(datediff(next_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "reach")
        .agg(count("*").alias("patients"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    )
    window_aggs = [
        F.sum(when(col("age") < days, col("patients"))).alias(f"patients_{days}d")
        for days in window_days
    ]
    return (
        exploded_counts.groupBy(date_add("day", "age").alias("event_day"))
        .agg(bool_or(col("age") == 0).alias("has_events"), *window_aggs)
        .filter("has_events")
        .drop("has_events")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, assigning patients to cohorts by the month of their first event."""
    valid_events = filter_not_null(events, "patient_id", "event_datetime")
    patient_months = valid_events.select(
        "patient_id", truncate_to_month("event_datetime").alias("month")
    ).distinct()
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        patient_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("patients"))
        .withColumn(
            "cohort_size", F.max("patients").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retained_share", col("patients") / col("cohort_size"))
    )


def write_daily_sketches(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write event counts and patient HLL sketches per day and action, and return the table."""
    day = truncate_to_day("event_datetime")
    action = fill_missing("event_name")
    sketches = (
        filter_not_null(events, "patient_id", "event_datetime")
        .groupBy(day.alias("event_day"), action.alias("action"))
        .agg(
            count("*").alias("events"), build_hll_sketch("patient_id").alias("patients")
        )
    )
    table = warehouse.mart(DAILY_SKETCHES_TABLE)
    table.publish(sketches)
    return table.read()


def estimate_patients_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Sum events and estimate distinct patients per `period` and action.

    `period` can be any expression over `event_day`.
    """
    return sketches.groupBy(period, "action").agg(
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )

"""Patient population metrics. Functions that take a `mart` do not scan the events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    make_date,
    row_number,
    sequence,
    struct,
    transform,
)

from wardflow.functions.clock import truncate_to_day, hours_between, truncate_to_month
from wardflow.operators.quantiles import exact_quantiles
from wardflow.operators.staging import filter_not_null

TOP_N = 10


def visit_overview(mart: DataFrame) -> DataFrame:
    """Return the patient count and event time range, grouped by total events per patient."""
    return mart.groupBy("total_events").agg(
        count("*").alias("patients"),
        F.min("first_event_datetime").alias("earliest_event"),
        F.max("last_event_datetime").alias("latest_event"),
    )


def census(mart: DataFrame) -> DataFrame:
    """Count patients in care on each date with a patient's first or last event.

    A patient is in care from their first through their last event date. The count is a running
    total of starts and ends. Patients get a carry-over row on January 1 of each subsequent year
    in care, so the window can be partitioned by year.
    """

    def build_change(day: Column, change_type: str) -> Column:
        return struct(day.alias("census_day"), lit(change_type).alias("kind"))

    first_day = col("first_day")
    last_day = col("last_day")
    carryover_years = array_remove(
        sequence(F.year(first_day), F.year(last_day)), F.year(first_day)
    )
    carryover_dates = transform(
        carryover_years, lambda year: make_date(year, lit(1), lit(1))
    )
    changes = concat(
        array(build_change(first_day, "started"), build_change(last_day, "ended")),
        transform(carryover_dates, lambda day: build_change(day, "carried")),
    )
    daily_changes_df = (
        filter_not_null(mart, "patient_id", "first_event_datetime")
        .groupBy(
            truncate_to_day("first_event_datetime").alias("first_day"),
            truncate_to_day("last_event_datetime").alias("last_day"),
        )
        .count()
        .select("count", inline(changes))
        .groupBy("census_day")
        .pivot("kind", ["carried", "started", "ended"])
        .sum("count")
        .fillna(0)
    )
    ytd_window = Window.partitionBy(F.year("census_day")).orderBy("census_day")
    end_of_day_count = F.sum(col("carried") + col("started") - col("ended")).over(
        ytd_window
    )
    return (
        daily_changes_df.withColumn("in_care", end_of_day_count + col("ended"))
        .filter(col("started") + col("ended") > 0)
        .drop("carried")
    )


def treatment_spans(mart: DataFrame) -> DataFrame:
    """Return the mean, median and p90 hours from first to last event, by month of first event."""
    durations_df = filter_not_null(mart, "patient_id", "first_event_datetime").select(
        truncate_to_month("first_event_datetime").alias("first_month"),
        hours_between("first_event_datetime", "last_event_datetime").alias("hours"),
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    summary_df = exact_quantiles(durations_df, ["first_month"], "hours", quantiles)
    return summary_df.withColumnsRenamed({"count": "patients", "mean": "mean_hours"})


def latest_status(events: DataFrame) -> DataFrame:
    """Return each patient's latest event, breaking ties by action, then resource, descending."""
    event_struct = struct(
        col("event_datetime").alias("last_event_datetime"),
        col("event_name").alias("last_action"),
        col("resource").alias("last_resource"),
    )
    latest_df = events.groupBy("patient_id").agg(F.max(event_struct).alias("event"))
    return latest_df.select("patient_id", "event.*")


def top_patients(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each month's top N patients by event count, with their share of monthly events."""
    counts_df = (
        filter_not_null(events, "patient_id", "event_datetime")
        .groupBy(truncate_to_month("event_datetime").alias("event_month"), "patient_id")
        .agg(count("*").alias("events"))
    )
    monthly_totals_df = counts_df.groupBy("event_month").agg(
        F.sum("events").alias("month_events")
    )
    # Spark applies the rank limit per task before the shuffle, avoiding a full sort of each month.
    rank_window = Window.partitionBy("event_month").orderBy(
        desc("events"), "patient_id"
    )
    top_df = counts_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    share = (col("events") / col("month_events")).alias("share")
    joined_df = top_df.join(monthly_totals_df, "event_month")
    return joined_df.select("event_month", "place", "patient_id", "events", share)

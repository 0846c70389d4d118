"""Order each patient's events into steps, transitions between steps, and visits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from wardflow.functions.clock import to_epoch_micros, period_start_micros
from wardflow.operators.ordered import Scan, previous, scan_in_order
from wardflow.operators.skew import skew_join, split_hot_keys
from wardflow.operators.staging import filter_not_null
from wardflow.sources.scratch import materialize, materialize_and_count

VISIT_GAP = timedelta(hours=24)
MICROS_PER_SECOND = 1_000_000


def build_timeline_steps(
    events: DataFrame, label: str, scans: Mapping[str, Scan]
) -> DataFrame:
    """Apply `scans` to each patient's events, ordered by timestamp and then label.

    Events with a null patient, timestamp or `label` are dropped. The output has `patient_id`,
    `micros`, `label`, `copies` and one column per scan. Each row represents `copies` consecutive
    identical steps. Labels are not normalized.
    """
    steps = filter_not_null(events, "patient_id", "event_datetime", label).select(
        "patient_id",
        to_epoch_micros("event_datetime").alias("micros"),
        col(label).alias("label"),
        lit(1).cast("long").alias("copies"),
    )
    # Counting the unfiltered events reads only Parquet footers.
    return scan_in_order(
        steps, ["patient_id"], ["micros", "label"], scans, "copies", events.count()
    )


def transitions(events: DataFrame, label: str) -> DataFrame:
    """Pair consecutive steps as `patient_id`, `source`, `target`, `wait_seconds` and `times`."""
    scans = {"source": previous("label"), "source_micros": previous("micros")}
    wait = (col("micros") - col("source_micros")) / MICROS_PER_SECOND
    incoming = struct(
        "source", wait.alias("wait_seconds"), lit(1).cast("long").alias("times")
    )
    self_loops = struct(
        col("label").alias("source"),
        lit(0.0).alias("wait_seconds"),
        (col("copies") - 1).alias("times"),
    )
    moves = when(col("copies") > 1, array(incoming, self_loops)).otherwise(
        array(incoming)
    )
    return (
        build_timeline_steps(events, label, scans)
        .select("patient_id", col("label").alias("target"), inline(moves))
        .filter(col("source").isNotNull())
    )


def summarise_transitions(moves: DataFrame) -> DataFrame:
    """Compute the transition count, distinct patients and mean wait per `source` and `target`."""
    total_wait = F.sum(col("wait_seconds") * col("times"))
    return moves.groupBy("source", "target").agg(
        F.sum("times").alias("times"),
        count_distinct("patient_id").alias("patients"),
        (total_wait / F.sum("times")).alias("mean_wait_seconds"),
    )


def visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each patient's timestamped events into visits, split on inactivity over `gap`."""
    event_count = F.sum("events").alias("events")
    final_aggs = [event_count, count_distinct("event_name").alias("distinct_actions")]
    return _aggregate_visits(
        events, gap, lit(1).alias("events"), event_count, final_aggs, "event_name"
    )


def visits_with_first_action(
    events: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return each visit with its `first_action`, breaking ties by action name with nulls last."""
    sort_key = struct("event_datetime", col("event_name").isNull(), "event_name")
    first_event = F.min("opening")
    final_aggs = [first_event["event_name"].alias("first_action")]
    return _aggregate_visits(
        events, gap, sort_key.alias("opening"), first_event.alias("opening"), final_aggs
    )


def number_visits(segments: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Add a 1-based `visit_no` per patient to visit segments with `start` and `end` columns."""
    window = Window.partitionBy("patient_id").orderBy("start")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_visit = when(col("start") - previous_end <= lit(gap), 0).otherwise(1)
    flagged_df = segments.withColumn("opens", is_new_visit)
    return flagged_df.withColumn("visit_no", F.sum("opens").over(window)).drop("opens")


def number_visits_by_period(
    segments: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Number visits like `number_visits`, for hot keys with too many segments for one task.

    Each segment falls in a `period` of length `gap`, which can't contain a break between visits.
    The window runs over one row per period, and the visit numbers are joined back to the segments.
    """
    segments, segment_count = materialize_and_count(segments)
    periods = segments.groupBy("patient_id", "period").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    visit_numbers = materialize(number_visits(periods, gap).drop("start", "end"))
    return skew_join(
        segments, visit_numbers, ["patient_id", "period"], total=segment_count
    )


def _aggregate_visits(
    events: DataFrame,
    gap: timedelta,
    value: Column,
    partial_agg: Column,
    final_aggs: Sequence[Column],
    *extra_keys: str,
) -> DataFrame:
    """Return each visit's number, time bounds and `final_aggs` over `value` and `extra_keys`.

    Non-hot keys are shuffled once. Hot keys are pre-aggregated with `partial_agg` by period and
    `extra_keys`, so a task receives at most its share of a hot key's rows, or one row per period.
    """
    time = col("event_datetime")
    bounds = [F.min("start").alias("visit_start"), F.max("end").alias("visit_end")]

    def summarise(numbered_df: DataFrame) -> DataFrame:
        return numbered_df.groupBy("patient_id", "visit_no").agg(*bounds, *final_aggs)

    valid_df = filter_not_null(events, "patient_id", "event_datetime")
    unskewed_df, hot_df = split_hot_keys(valid_df, ["patient_id"], events.count())
    event_segments = unskewed_df.select(
        "patient_id", *extra_keys, time.alias("start"), time.alias("end"), value
    )
    unskewed_visits = summarise(number_visits(event_segments, gap))
    if hot_df is None:
        return unskewed_visits
    hot_segments = (
        hot_df.select("patient_id", *extra_keys, time, value)
        .groupBy(
            "patient_id", period_start_micros(time, gap).alias("period"), *extra_keys
        )
        .agg(F.min(time).alias("start"), F.max(time).alias("end"), partial_agg)
    )
    return unskewed_visits.unionByName(
        summarise(number_visits_by_period(hot_segments, gap))
    )

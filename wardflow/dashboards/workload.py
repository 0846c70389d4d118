"""Workload metrics by time, action and resource."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    inline,
    lag,
    lit,
    min_by,
    struct,
    weekday,
    when,
)

from wardflow.functions.clock import (
    truncate_to_day,
    to_epoch_micros,
    duration_to_micros,
    truncate_to_month,
)
from wardflow.functions.labels import fill_missing
from wardflow.operators.ordered import scan_in_order, sum_before
from wardflow.operators.skew import split_hot_keys
from wardflow.operators.staging import filter_not_null

ACTIVITY_CUBE_TABLE = "mart_activity_cube"

# Cube dimensions and the bit each one sets in `rolled_up` (the grouping ID) when rolled up.
_DIMENSION_BITS = {"event_month": 4, "action": 2, "resource": 1}
_GRAND_TOTAL_GROUPING_ID = sum(_DIMENSION_BITS.values())
_FIRST_EVENT_FLAGS = {
    grouping_id: f"first_{grouping_id}"
    for grouping_id in range(_GRAND_TOTAL_GROUPING_ID + 1)
}
# Every grouping set of the cube is a prefix of one of these sort orders.
_SORT_ORDERS = (
    ("event_month", "action", "resource"),
    ("action", "resource"),
    ("resource", "event_month"),
)


def weekday_hour_load(events: DataFrame) -> DataFrame:
    """Count events and distinct patients per hour of the week, with the peak load and its date."""
    group_keys = ["weekday", "hour_of_day"]
    day = truncate_to_day("event_datetime")
    keyed_events = filter_not_null(events, "event_datetime").select(
        (weekday(day) + 1).alias("weekday"),
        hour("event_datetime").alias("hour_of_day"),
        day.alias("day"),
        "patient_id",
    )
    patient_counts = keyed_events.groupBy(group_keys).agg(
        count_distinct("patient_id").alias("patients")
    )
    hourly_counts = keyed_events.groupBy(*group_keys, "day").count()
    load_stats = hourly_counts.groupBy(group_keys).agg(
        F.sum("count").alias("events"),
        F.max("count").alias("peak_events"),
        min_by("day", struct(-col("count"), "day")).alias("peak_day"),
    )
    joined = load_stats.join(patient_counts, group_keys)
    return joined.select(*group_keys, "events", "patients", "peak_events", "peak_day")


def compute_peak_load(events: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return each resource's maximum event count in any half-open sliding window, as `peak`.

    Uses a sweep line: each event emits +1 at its timestamp and -1 one `window_duration` later.
    The peak is the maximum running sum, which needs one ordered scan and no self-join.
    """
    start = col("start")
    increment = struct(
        start.alias("tick"), lit(True).alias("rises"), lit(1).alias("change")
    )
    decrement = struct(
        (start + duration_to_micros(window_duration)).alias("tick"),
        lit(False).alias("rises"),
        lit(-1).alias("change"),
    )
    deltas = (
        filter_not_null(events, "resource", "event_datetime")
        .select("resource", to_epoch_micros("event_datetime").alias("start"))
        .select("resource", inline(array(increment, decrement)))
    )
    running_sums = scan_in_order(
        deltas,
        ["resource"],
        ["tick", "rises"],
        {"level": sum_before("change")},
        weight="change",
        total=2 * events.count(),
    )
    return running_sums.groupBy("resource").agg(F.max("level").alias("peak"))


def resource_workload(events: DataFrame) -> DataFrame:
    """Count events, patients, active days and peak 60-minute events per staff member or device."""
    resource_events = filter_not_null(events, "resource")
    totals = resource_events.groupBy("resource").agg(
        count("*").alias("events"), count_distinct("patient_id").alias("patients")
    )
    # Two distinct counts in one aggregation would make Spark expand every row into three.
    active_days = resource_events.groupBy("resource").agg(
        count_distinct(truncate_to_day("event_datetime")).alias("active_days")
    )
    return (
        totals.join(active_days, "resource")
        .join(compute_peak_load(events, timedelta(hours=1)), "resource", "left")
        .withColumnRenamed("peak", "peak_hour_events")
        .fillna(0, "peak_hour_events")
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Count events and distinct patients over a cube of month, action and resource.

    `rolled_up` is the grouping ID, which distinguishes subtotals from real nulls. Its bit values
    4, 2 and 1 are set when month, action and resource, respectively, are rolled up.

    A distinct count over the cube would hold up to eight entries per event. Instead, one event
    per patient and group is flagged, and the flags are summed. Only hot keys, whose events don't
    fit in one task, fall back to the distinct count.
    """
    keyed_events = events.select(
        truncate_to_month("event_datetime").alias("event_month"),
        fill_missing("event_name").alias("action"),
        "resource",
        "patient_id",
    )
    regular_events, hot_events = split_hot_keys(
        keyed_events, ["patient_id"], events.count()
    )
    event_count = count("*").alias("events")
    flag_counts = (count_if(flag).alias(flag) for flag in _FIRST_EVENT_FLAGS.values())
    base_counts = (
        _flag_first_events(regular_events)
        .groupBy(*_DIMENSION_BITS)
        .agg(event_count, *flag_counts)
    )
    grouping_set_counts = (
        when(F.grouping_id() == grouping_id, col(flag))
        for grouping_id, flag in _FIRST_EVENT_FLAGS.items()
    )
    patient_count = F.sum(coalesce(*grouping_set_counts, lit(0)))
    if hot_events is not None:
        hot_counts = hot_events.groupBy(*_DIMENSION_BITS, "patient_id").agg(event_count)
        base_counts = base_counts.unionByName(hot_counts, allowMissingColumns=True)
        patient_count += count_distinct("patient_id")
    cube = base_counts.cube(*_DIMENSION_BITS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("events"),
        patient_count.alias("patients"),
    )
    return cube.select(
        "rolled_up", "event_month", "action", "resource", "events", "patients"
    )


def _flag_first_events(df: DataFrame) -> DataFrame:
    """Add a flag column per grouping set that is true for one row per patient and group."""
    has_patient = col("patient_id").isNotNull()
    for sort_order in _SORT_ORDERS:
        window = Window.partitionBy("patient_id").orderBy(*sort_order)
        grouping_id = _GRAND_TOTAL_GROUPING_ID
        is_first = lag("patient_id").over(window).isNull()
        flags = {grouping_id: is_first}
        for dimension in sort_order:
            grouping_id -= _DIMENSION_BITS[dimension]
            is_first |= ~lag(dimension).over(window).eqNullSafe(col(dimension))
            flags[grouping_id] = is_first
        df = df.withColumns(
            {_FIRST_EVENT_FLAGS[gid]: has_patient & flag for gid, flag in flags.items()}
        )
    return df

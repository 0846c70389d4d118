"""Data quality profiles of the ingested loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    length,
    lit,
    struct,
    when,
)

from wardflow.functions.clock import truncate_to_day
from wardflow.functions.names import quoted
from wardflow.operators.skew import prefilter
from wardflow.operators.staging import EVENT_COLUMNS, stage_events
from wardflow.session import create_small_dataframe

LATE_AFTER_DAYS = 7


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty, padded and distinct counts, max length and mode.

    Value counts for all columns are computed in a single pass, and all metrics are exact.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot(
        [], [quoted(name) for name in string_columns], "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Zero-count placeholder rows ensure every column is profiled even if the input is empty.
    placeholders = create_small_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in string_columns],
        value_counts.schema.toDDL(),
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    most_frequent = F.min(when(value.isNotNull(), struct(-col("rows"), value)))
    by_column = value_counts.unionByName(placeholders).groupBy("column_name")
    return by_column.agg(
        F.sum("rows").alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == "").alias("empty_rows"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).cast("long").alias("max_length"),
        most_frequent["value"].alias("top_value"),
    )


def compute_load_quality(
    loads: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute data quality metrics for each load.

    Counts missing keys, missing or unparseable timestamps, and late or future-dated rows. Also
    reports the latest event time, excluding future-dated rows.
    """
    events = stage_events(loads, "loaded_on", "date_time_text")
    event_time = col("event_datetime")
    time_text = col("date_time_text")
    age_days = datediff("loaded_on", truncate_to_day(event_time))

    def count_missing(column: str) -> Column:
        return count_if(col(column).isNull() | (col(column) == ""))

    return events.groupBy("loaded_on").agg(
        F.count("*").alias("rows_loaded"),
        count_missing("patient_id").alias("no_patient"),
        count_missing("event_name").alias("no_action"),
        count_if(time_text.isNull()).alias("no_time"),
        count_if(time_text.isNotNull() & event_time.isNull()).alias("unreadable_times"),
        count_if(age_days < 0).alias("future_rows"),
        count_if(age_days > late_after_days).alias("late_rows"),
        F.max(when(age_days >= 0, event_time)).alias("newest_event"),
    )


def compute_load_overlap(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Count each load's new events and duplicates, splitting duplicates by where first seen.

    An incrementally merged mart includes the duplicates, so this shows how much it overcounts.
    """
    loaded_events = stage_events(loads, "loaded_on")
    history_events = prefilter(history, loaded_events, EVENT_COLUMNS, loads.count())
    # After aggregation, an event has one row per load containing it, plus one if it is in history.
    event_window = Window.partitionBy(*EVENT_COLUMNS)
    row_count = col("count")
    source = (
        when(bool_or(col("loaded_on").isNull()).over(event_window), "history")
        .when(F.min("loaded_on").over(event_window) < col("loaded_on"), "earlier_load")
        .otherwise("this_load")
    )

    def sum_for_source(source_name: str, count: Column) -> Column:
        return F.sum(when(col("source") == source_name, count).otherwise(0))

    return (
        loaded_events.unionByName(history_events, allowMissingColumns=True)
        .groupBy(*EVENT_COLUMNS, "loaded_on")
        .count()
        .withColumn("source", source)
        .filter(col("loaded_on").isNotNull())
        .groupBy("loaded_on")
        .agg(
            F.sum(row_count).alias("rows_loaded"),
            sum_for_source("this_load", lit(1)).alias("new_events"),
            sum_for_source("this_load", row_count - 1).alias("repeated_in_load"),
            sum_for_source("earlier_load", row_count).alias("in_earlier_load"),
            sum_for_source("history", row_count).alias("in_history"),
        )
    )

"""Patient summaries and action counts shared by the batch and streaming jobs.

Both use partial aggregation before the shuffle, so even a hot key shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardflow.functions.labels import fill_missing

# Aggregate expressions for merging partial summaries of the same patient.
SUMMARY_MERGE_EXPRS = {
    "total_events": "sum(total_events)",
    "first_event_datetime": "min(first_event_datetime)",
    "last_event_datetime": "max(last_event_datetime)",
}


def patient_summary(
    events: DataFrame, key: str = "patient_id", time_column: str = "event_datetime"
) -> DataFrame:
    """Return the event count and first and last timestamps per raw id, including the null id."""
    return events.groupBy(key).agg(
        count("*").alias("total_events"),
        F.min(time_column).alias("first_event_datetime"),
        F.max(time_column).alias("last_event_datetime"),
    )


def merge_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge summaries of disjoint event sets per patient, also computing any `extra_aggs`."""
    merge_aggs = [
        F.expr(expr).alias(name) for name, expr in SUMMARY_MERGE_EXPRS.items()
    ]
    return summaries.groupBy("patient_id").agg(*merge_aggs, *extra_aggs)


def action_counts(df: DataFrame, action_column: str = "action") -> DataFrame:
    """Count rows per raw action in a batch or streaming DataFrame. Nulls count as `Unknown`."""
    return df.groupBy(fill_missing(action_column).alias("action")).count()

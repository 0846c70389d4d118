"""Entry points that run the load plans on a data directory, each in its own scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from wardflow.plans.event_history import EventHistory, store_distinct_events
from wardflow.plans.incremental_mart import MartHistory, merge_loads
from wardflow.plans.loads import append_loads, run_strict_refreshes
from wardflow.plans.uploads import land_uploads
from wardflow.sources.dataset import Dataset
from wardflow.sources.warehouse import Warehouse


def strict_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loads pass a strict full refresh and the active mart version after each."""
    return run_strict_refreshes(
        Warehouse.scratch(spark), Dataset(spark, data_dir).loads()
    )


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loads and return the SCD2 history of each patient's mart row."""
    history = MartHistory(Warehouse.scratch(spark))
    history.apply(Dataset(spark, data_dir).loads())
    return history.read()


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping loads into the history and return the newly inserted events."""
    dataset = Dataset(spark, data_dir)
    history = EventHistory(Warehouse.scratch(spark))
    history.start(dataset.events())
    history.merge(dataset.loads())
    return history.added_events()


def backfill_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the loads and return each month's row counts before and after."""
    dataset = Dataset(spark, data_dir)
    history = EventHistory(Warehouse.scratch(spark))
    history.start(dataset.events())
    history.backfill(dataset.loads())
    return history.month_sizes()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deduplicated event log and return the events that had duplicates."""
    distinct_events = store_distinct_events(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw_events()
    )
    return distinct_events.filter(col("copies") > 1)


def union_uploads_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all valid uploads into one raw table and return its rows."""
    return land_uploads(Warehouse.scratch(spark), Dataset(spark, data_dir).uploads())

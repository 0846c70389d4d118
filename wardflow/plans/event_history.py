"""Long-term storage for staged events, partitioned by event month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, count, count_if, lit

from wardflow.functions.clock import truncate_to_month
from wardflow.functions.names import quoted
from wardflow.operators.skew import prefilter
from wardflow.operators.staging import EVENT_COLUMNS, stage_events
from wardflow.sources.warehouse import Warehouse

HISTORY_TABLE = "event_history"
DISTINCT_EVENTS_TABLE = "distinct_patient_events"
_PARTITION_COLUMNS = ("event_month", "loaded_on")

log = logging.getLogger(__name__)


class EventHistory:
    """Event history table, partitioned by event month and then by load date.

    Each load writes only its own partitions, so existing rows are never rewritten, months without
    new rows are untouched, and reprocessing a load is idempotent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.raw(HISTORY_TABLE)

    def start(self, events: DataFrame) -> None:
        """Seed the table with the staged events that predate all loads, unless already written."""
        if not self.table.is_written():
            seed = events.withColumn("loaded_on", lit(None).cast("date"))
            self.table.replace(_select_history_columns(seed), _PARTITION_COLUMNS)

    def backfill(self, loads: DataFrame) -> int:
        """Write `loads` to their month partitions, keeping duplicates, and return the row count."""
        added_count = self.table.replace_partitions(
            _select_history_columns(stage_events(loads, "loaded_on")),
            _PARTITION_COLUMNS,
        )
        log.info("Filed %d rows into %s", added_count, self.table.name)
        return added_count

    def merge(self, loads: DataFrame) -> None:
        """Deduplicate each load in date order and insert the events not already in the history.

        Each load is compared only against the month partitions in which it has events.
        """
        staged = _select_history_columns(stage_events(loads, "loaded_on"))
        load_stats = staged.groupBy("loaded_on").agg(
            count("*"), collect_set("event_month")
        )
        for loaded_on, row_count, months in sorted(load_stats.collect()):
            is_current_load = col("loaded_on").eqNullSafe(lit(loaded_on))
            month = col("event_month")
            existing_events = self.table.read().filter(
                ~is_current_load & (month.isin(months) | month.isNull())
            )
            load = staged.filter(is_current_load)
            new_events = _find_new_events(
                load, prefilter(existing_events, load, EVENT_COLUMNS, row_count)
            )
            history_rows = _select_history_columns(
                new_events.withColumn("loaded_on", lit(loaded_on))
            )
            added_count = self.table.replace_partitions(
                history_rows, _PARTITION_COLUMNS
            )
            log.info("The load of %s brought %d new events", loaded_on, added_count)

    def added_events(self) -> DataFrame:
        """Return the events added by loads, each with its `loaded_on` date."""
        added = self.table.read().filter(col("loaded_on").isNotNull())
        return added.select(*EVENT_COLUMNS, "loaded_on")

    def month_sizes(self) -> DataFrame:
        """Return the initial, added and total row counts for each event month."""
        by_month = self.table.read().groupBy("event_month")
        return by_month.agg(
            count_if(col("loaded_on").isNull()).alias("rows_before"),
            count("loaded_on").alias("rows_added"),
            count("*").alias("rows_after"),
        )


def store_distinct_events(warehouse: Warehouse, raw_events: DataFrame) -> DataFrame:
    """Write the deduplicated events with a `copies` count, and return the stored table."""
    table = warehouse.raw(DISTINCT_EVENTS_TABLE)
    columns = [quoted(name) for name in raw_events.columns]
    distinct_count = table.replace(
        raw_events.groupBy(columns).agg(count("*").alias("copies"))
    )
    log.info("Stored %d distinct events in %s", distinct_count, table.name)
    return table.read()


def _select_history_columns(events: DataFrame) -> DataFrame:
    month = truncate_to_month("event_datetime").alias("event_month")
    return events.select(*EVENT_COLUMNS, month, "loaded_on")


def _find_new_events(events: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the distinct `events` that are not in `existing_events`.

    Unlike an anti-join, aggregation collapses duplicate events before the shuffle.
    """
    return (
        existing_events.select(*EVENT_COLUMNS, lit(True).alias("known"))
        .union(events.select(*EVENT_COLUMNS, lit(False)))
        .groupBy(*EVENT_COLUMNS)
        .agg(bool_or("known").alias("known"))
        .filter(~col("known"))
    )

"""Process successive loads of the event log, one `loaded_on` date at a time."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.functions.names import quoted
from wardflow.plans.elt import MART_TABLE, UnreadableTimes, land_raw, transform
from wardflow.session import create_small_dataframe
from wardflow.sources.database import DatabaseTable
from wardflow.sources.scratch import materialize, release
from wardflow.sources.warehouse import Table, Warehouse

APPEND_REPORT_DDL = "loaded_on date, rows_loaded long, rows_in_table long"
REFRESH_REPORT_DDL = (
    "loaded_on date, rows_loaded long, unreadable_times long, published boolean,"
    " mart_loaded_on date, mart_patients long"
)

log = logging.getLogger(__name__)


def iter_loads(
    loads: DataFrame, skip: Iterable[str] = ()
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each load's date and rows in date order, excluding the ISO dates in `skip`.

    `loads` is scanned once and materialized by date partition to avoid work that is quadratic in
    the number of loads. The files are released when iteration ends. Only the dates are collected.
    """
    load_date = col("loaded_on")
    partitioned = materialize(
        loads.filter(~load_date.isin(list(map(date.fromisoformat, skip)))),
        ["loaded_on"],
    )
    for (loaded_on,) in sorted(partitioned.select(load_date).distinct().collect()):
        yield loaded_on, partitioned.filter(load_date == loaded_on).select(
            *map(quoted, loads.columns)
        )
    release(partitioned)


def append_loads(loads: DataFrame, target: Table | DatabaseTable) -> DataFrame:
    """Append each load unchanged, and report the rows written and the resulting table row count."""
    report, total_rows = [], None
    for loaded_on, load in iter_loads(loads):
        rows_written = target.append(load)
        # Count the table once to include existing rows, then keep a running total.
        total_rows = target.count() if total_rows is None else total_rows + rows_written
        log.info("Appended %d rows of %s to %s", rows_written, loaded_on, target.name)
        report.append((loaded_on, rows_written, total_rows))
    return create_small_dataframe(loads.sparkSession, report, APPEND_REPORT_DDL)


def run_strict_refreshes(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Run one strict full refresh per load, and report the active mart version after each.

    A load with an unparseable timestamp overwrites the raw table, where it can be inspected, but
    leaves the mart unchanged.
    """
    report = []
    for loaded_on, load in iter_loads(loads):
        load_stats = land_raw(warehouse, load)
        try:
            transform(
                warehouse,
                strict=True,
                landed=load_stats,
                loaded_on=loaded_on.isoformat(),
            )
            published = True
        except UnreadableTimes as error:
            log.warning("Load of %s is not published: %s", loaded_on, error)
            published = False
        metadata = warehouse.mart(MART_TABLE).notes()
        mart_loaded_on = (
            date.fromisoformat(metadata["loaded_on"])
            if "loaded_on" in metadata
            else None
        )
        counts = (load_stats.rows_loaded, load_stats.unreadable_times)
        report.append(
            (loaded_on, *counts, published, mart_loaded_on, metadata.get("rows"))
        )
    return create_small_dataframe(warehouse.spark, report, REFRESH_REPORT_DDL)

"""Update the patient mart incrementally, without rereading earlier events.

Each published version lists its loads in its metadata. Rows and metadata are committed together, so
already applied loads are skipped and an interrupted run resumes from the first unapplied load.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardflow.operators.skew import prefilter, split_by_prefilter
from wardflow.operators.staging import stage_events
from wardflow.operators.summaries import (
    SUMMARY_MERGE_EXPRS,
    merge_summaries,
    patient_summary,
)
from wardflow.plans.elt import MART_TABLE
from wardflow.plans.loads import iter_loads
from wardflow.sources.scratch import cached
from wardflow.sources.warehouse import Warehouse

CURRENT_VERSIONS_TABLE = "mart_patient_versions_current"
CLOSED_VERSIONS_TABLE = "mart_patient_versions_closed"

log = logging.getLogger(__name__)


def merge_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Upsert each new load's patients into the stored mart, and return the mart."""
    mart = warehouse.mart(MART_TABLE)
    mart.declare(patient_summary(stage_events(loads)).schema)
    metadata = {"loads": [], "formats": [], **mart.notes()}
    for loaded_on, load in iter_loads(loads, skip=metadata["loads"]):
        metadata["loads"].append(loaded_on.isoformat())
        with cached(
            patient_summary(stage_events(load, formats=metadata["formats"]))
        ) as changes:
            patient_count = mart.publish(
                upsert_summaries(mart.read(), changes), **metadata
            )
        log.info(
            "Merged the load of %s into %s: %d patients",
            loaded_on,
            mart.name,
            patient_count,
        )
    return mart.read()


def upsert_summaries(
    summaries: DataFrame, changes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Upsert the cached `changes` into `summaries`, shuffling only the changed patients."""
    affected, unaffected = split_by_prefilter(
        summaries, changes, ["patient_id"], changes.count()
    )
    return merge_summaries(affected.unionByName(changes), *extra_aggs).unionByName(
        unaffected
    )


class MartHistory:
    """Type 2 slowly changing dimension (SCD2) that versions each patient's mart row.

    Closed versions are immutable and stored separately, partitioned by the load that closed them,
    so a load rewrites only the current versions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.current = warehouse.mart(CURRENT_VERSIONS_TABLE)
        self.closed = warehouse.table(CLOSED_VERSIONS_TABLE, warehouse.mart_schema)

    def apply(self, loads: DataFrame) -> None:
        """Add a version for each patient in each new load and close the previous version."""
        self.current.declare(_changes(loads, None).schema)
        applied_dates = self._applied()
        for loaded_on, load in iter_loads(loads, skip=applied_dates):
            load_date = loaded_on.isoformat()
            if applied_dates and load_date < applied_dates[-1]:
                raise ValueError(
                    f"The load of {load_date} is older than that of {applied_dates[-1]}"
                )
            applied_dates = [*applied_dates, load_date]
            versions = self.current.read()
            latest_valid_from = F.max("valid_from").alias("valid_from")
            with cached(_changes(load, loaded_on)) as changes:
                candidates = prefilter(
                    versions, changes, ["patient_id"], changes.count()
                )
                join_condition = versions["patient_id"].eqNullSafe(col("changed_id"))
                changed_ids = changes.select(col("patient_id").alias("changed_id"))
                superseded = candidates.join(changed_ids, join_condition, "left_semi")
                closed_count = self.closed.replace_partition(
                    superseded, "valid_to", loaded_on
                )
                self.current.publish(
                    upsert_summaries(versions, changes, latest_valid_from),
                    loads=applied_dates,
                )
            log.info("The load of %s closed %d versions", load_date, closed_count)

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is the next version's `valid_from`, or null if current."""
        versions = self.current.read().withColumn("valid_to", lit(None).cast("date"))
        if applied_dates := self._applied():
            # An interrupted run may have closed versions for a load that it never published.
            is_published = col("valid_to").isin(
                [date.fromisoformat(day) for day in applied_dates]
            )
            versions = versions.unionByName(self.closed.read().filter(is_published))
        return versions.select(
            "patient_id", "valid_from", "valid_to", *SUMMARY_MERGE_EXPRS
        )

    def as_of(self, day: date) -> DataFrame:
        """Return a snapshot of the mart as of the end of `day`."""
        still_valid = col("valid_to").isNull() | (col("valid_to") > day)
        snapshot = self.read().filter((col("valid_from") <= day) & still_valid)
        return snapshot.drop("valid_from", "valid_to")

    def _applied(self) -> list[str]:
        return self.current.notes().get("loads", [])


def _changes(load: DataFrame, loaded_on: date | None) -> DataFrame:
    valid_from = lit(loaded_on).cast("date")
    return patient_summary(stage_events(load)).withColumn("valid_from", valid_from)

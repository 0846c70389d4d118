"""Contact tracing between patients who shared a resource in the same clock hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.functions.clock import period_start_micros
from wardflow.operators.graph import compute_hop_distances
from wardflow.operators.staging import filter_not_null

INDEX_ACTION = "Isolation"
CONTACT_PERIOD = timedelta(hours=1)


def contact_hops(events: DataFrame, index_action: str = INDEX_ACTION) -> DataFrame:
    """Return each reachable patient's hop distance to the nearest patient with `index_action`."""
    index_patients = filter_not_null(events, "patient_id").filter(
        col("event_name") == index_action
    )
    encounters = filter_not_null(
        events, "patient_id", "resource", "event_datetime"
    ).withColumn("period", period_start_micros("event_datetime", CONTACT_PERIOD))
    return compute_hop_distances(
        index_patients, encounters, "patient_id", ["resource", "period"]
    )

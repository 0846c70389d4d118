"""Scheduled report jobs, each of which reads the warehouse and publishes a mart table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from wardflow.dashboards import patients, trends, workload
from wardflow.models import forecast, next_action, segments, visits
from wardflow.network import contacts, handovers
from wardflow.operators import timelines
from wardflow.pathways import flow, milestones, process_model, sequences, variants
from wardflow.plans.elt import MART_TABLE, read_staging
from wardflow.quality import labels, topic
from wardflow.sources.warehouse import Snapshot, Warehouse

MART_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "visit_overview": patients.visit_overview,
    "patients_in_care": patients.census,
    "treatment_span_percentiles": patients.treatment_spans,
}

EVENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "action_spelling_variants": labels.spelling_variants,
    "action_transitions": flow.action_transitions,
    "activity_cube": workload.activity_cube,
    "approx_wait_percentiles": flow.wait_percentiles,
    "care_teams": handovers.care_teams,
    "cohort_retention": trends.cohort_retention,
    "contact_hops": contacts.contact_hops,
    "daily_activity": trends.daily_activity,
    "frequent_action_sequences": sequences.frequent_sequences,
    "inpatient_stays": milestones.inpatient_stays,
    "last_test_before_surgery": milestones.last_test_before_surgery,
    "patient_latest_status": patients.latest_status,
    "patient_visits": timelines.visits,
    "readmission_rate": milestones.readmission_rate,
    "resource_handovers": handovers.handover_network,
    "resource_rank": handovers.rank_resources,
    "resource_workload": workload.resource_workload,
    "rolling_active_patients": trends.rolling_patients,
    "top_patients_by_month": patients.top_patients,
    "treatment_funnel": milestones.funnel,
    "treatment_path_variants": variants.path_variants,
    "weekday_hour_load": workload.weekday_hour_load,
}

# These reports also persist their fitted models.
MODEL_REPORTS: dict[str, Callable[[Warehouse, DataFrame], DataFrame]] = {
    "discover_process_model": process_model.mine_process,
    "patient_segments": segments.segment_patients,
    "unusual_patient_paths": flow.path_surprise,
}

# These jobs train on data known before a cutoff date and predict from that date onward.
PREDICTIONS: dict[str, Callable[[Warehouse, DataFrame, date], DataFrame]] = {
    "forecast_daily_events": forecast.forecast_daily_events,
    "predict_next_action": next_action.predict_next_action,
    "predict_return_visit": visits.predict_return,
    "predict_visit_length": visits.predict_visit_length,
}

TOPIC_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dead_letter_report": topic.dead_letter_report,
    "message_key_drift": topic.key_drift,
    "topic_delay_report": topic.delay_report,
    "topic_offset_gaps": topic.offset_gaps,
}

REPORTS = sorted([*MART_REPORTS, *EVENT_REPORTS, *MODEL_REPORTS])

log = logging.getLogger(__name__)


def store_report(warehouse: Warehouse, name: str) -> Snapshot:
    """Compute one of `REPORTS` and publish it as `mart_<name>`."""
    if name in MART_REPORTS:
        result = MART_REPORTS[name](warehouse.mart(MART_TABLE).read())
    elif name in EVENT_REPORTS:
        result = EVENT_REPORTS[name](read_staging(warehouse))
    else:
        result = MODEL_REPORTS[name](warehouse, read_staging(warehouse))
    return _publish(warehouse, name, result)


def store_prediction(warehouse: Warehouse, name: str, cutoff_date: date) -> Snapshot:
    """Train and apply one of `PREDICTIONS`, and publish the result as `mart_<name>`."""
    predictions = PREDICTIONS[name](warehouse, read_staging(warehouse), cutoff_date)
    return _publish(warehouse, name, predictions)


def store_topic_audit(warehouse: Warehouse, name: str, messages: DataFrame) -> Snapshot:
    """Run one of `TOPIC_AUDITS` on a topic's retained messages and publish it as `mart_<name>`."""
    return _publish(warehouse, name, TOPIC_AUDITS[name](messages))


def _publish(warehouse: Warehouse, name: str, result: DataFrame) -> Snapshot:
    table = warehouse.mart(f"mart_{name}")
    row_count = table.publish(result)
    log.info("Stored %d rows in %s", row_count, table.name)
    return table

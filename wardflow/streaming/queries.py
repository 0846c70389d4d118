"""Queries that run the streaming jobs on a data directory by replaying its topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.payloads import decode_payload, parse_payloads
from wardflow.operators import messages
from wardflow.sources.csv_files import EXPORT_COLUMNS, LOAD_COLUMNS
from wardflow.sources.dataset import Dataset
from wardflow.sources.topic import POSITION_COLUMNS
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming import alerts, counts, landing, windows
from wardflow.streaming.consumer import StreamJob
from wardflow.streaming.producer import (
    monthly_periods,
    publish_csv,
    publish_csv_in_parts,
    replay,
    create_scratch_consumer,
)


def publish_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export, then read back and decode the messages."""
    topic, _ = create_scratch_consumer(spark)
    publish_csv(Dataset(spark, data_dir).export_files(), topic)
    json_keys = {
        column: name.strip()
        for column, name in zip(LOAD_COLUMNS, EXPORT_COLUMNS, strict=True)
    }
    decoded_payload = decode_payload("payload").alias("payload")
    return parse_payloads(topic.read(), json_keys).select(decoded_payload, *json_keys)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived message into one column per field of the message schema."""
    parsed = messages.parse_messages(Dataset(spark, data_dir).messages())
    return parsed.select(*POSITION_COLUMNS, *messages.MESSAGE_FIELDS)


def first_present_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived message's patient and action from any key variant, or Unknown."""
    labelled = messages.label_messages(Dataset(spark, data_dir).messages())
    return labelled.select(*POSITION_COLUMNS, "patient_label", "action_label")


def csv_to_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and consume the CSV export, then return the running counts per action.

    The export is published in two halves, and the consumer stops and resumes between them.
    """
    topic, consumer = create_scratch_consumer(spark)
    job = counts.ActionCounts(Warehouse.scratch(spark))
    for _ in publish_csv_in_parts(
        Dataset(spark, data_dir).export_files(), topic, parts=2
    ):
        job.run(consumer)
    return job.read()


def stream_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running message count per action."""
    return _replay_and_read(
        spark, data_dir, counts.ActionCounts(Warehouse.scratch(spark))
    )


def stream_approx_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running message count and approximate distinct patient count per action."""
    return _replay_and_read(
        spark, data_dir, counts.ActionPatients(Warehouse.scratch(spark))
    )


def stream_dedupe_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per action after deduplicating resent messages."""
    return _replay_and_read(
        spark, data_dir, counts.DistinctActionCounts(Warehouse.scratch(spark))
    )


def stream_running_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts per action at the end of each arrival month."""
    job = counts.MonthlySnapshots(Warehouse.scratch(spark))
    replay(Dataset(spark, data_dir).messages(), job.run, monthly_periods())
    return job.read()


def stream_land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events ingested from the topic, excluding dead letters."""
    return _replay_and_read(
        spark, data_dir, landing.EventLanding(Warehouse.scratch(spark))
    )


def stream_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient mart built incrementally from the topic."""
    return _replay_and_read(
        spark, data_dir, landing.LivePatientSummary(Warehouse.scratch(spark))
    )


def stream_hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per action and event-time hour, allowing up to one day of lateness."""
    return _replay_and_read(
        spark, data_dir, windows.HourlyActionCounts(Warehouse.scratch(spark))
    )


def stream_resource_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding one-hour windows in which a staff member or device was busy."""
    return _replay_and_read(
        spark, data_dir, windows.ResourceLoad(Warehouse.scratch(spark))
    )


def stream_patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed visits and those still open at the end of the stream."""
    job = windows.LiveVisits(Warehouse.scratch(spark))
    replay(Dataset(spark, data_dir).messages(), job.run)
    return job.read_with_open()


def stream_overdue_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blood tests with no lab result within four hours."""
    return _replay_and_read(
        spark, data_dir, alerts.OverdueLabResults(Warehouse.scratch(spark))
    )


def _replay_and_read(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    replay(Dataset(spark, data_dir).messages(), job.run)
    return job.read()

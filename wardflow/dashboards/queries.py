"""Dashboard queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from wardflow.dashboards import patients, trends, workload
from wardflow.operators import summaries
from wardflow.sources.dataset import Dataset
from wardflow.sources.warehouse import Warehouse


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and the first and last event time for each patient."""
    return summaries.patient_summary(Dataset(spark, data_dir).events())


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical events per action, using the same logic as the streaming job."""
    return summaries.action_counts(Dataset(spark, data_dir).events(), "event_name")


def patients_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily census of patients who are between their first and last event."""
    return patients.census(patient_summary(spark, data_dir))


def treatment_span_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment duration statistics by month of first contact."""
    return patients.treatment_spans(patient_summary(spark, data_dir))


def patient_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, action and resource of each patient's latest event."""
    return patients.latest_status(Dataset(spark, data_dir).events())


def top_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by event count for each month."""
    return patients.top_patients(Dataset(spark, data_dir).events())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, active patients and new patients per day."""
    return trends.daily_activity(Dataset(spark, data_dir).events())


def rolling_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients over trailing 7-day and 30-day windows."""
    return trends.rolling_patients(Dataset(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new patients active in each later month."""
    return trends.cohort_retention(Dataset(spark, data_dir).events())


def approx_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct patients per month and action."""
    events = Dataset(spark, data_dir).events()
    sketches = trends.write_daily_sketches(Warehouse.scratch(spark), events)
    return trends.estimate_patients_by_period(
        sketches, trunc("event_day", "month").alias("event_month")
    )


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and peak load for each hour of the week."""
    return workload.weekday_hour_load(Dataset(spark, data_dir).events())


def resource_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, patients, active days and peak-hour events per staff member or device."""
    return workload.resource_workload(Dataset(spark, data_dir).events())


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the drill-down cube over month, action and resource, and return the stored table."""
    cube_table = Warehouse.scratch(spark).mart(workload.ACTIVITY_CUBE_TABLE)
    cube_table.publish(workload.activity_cube(Dataset(spark, data_dir).events()))
    return cube_table.read()

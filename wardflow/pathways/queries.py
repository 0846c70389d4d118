"""Entry points that run the pathway analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import timelines
from wardflow.pathways import flow, milestones, process_model, sequences, variants
from wardflow.sources.dataset import Dataset
from wardflow.sources.warehouse import Warehouse


def patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's events into visits, splitting on gaps longer than a day."""
    return timelines.visits(Dataset(spark, data_dir).events())


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and wait time of each transition between consecutive actions."""
    return flow.action_transitions(Dataset(spark, data_dir).events())


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the wait before each action to identify bottlenecks."""
    return flow.wait_percentiles(Dataset(spark, data_dir).events())


def unusual_patient_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each patient's path is, based on action transition probabilities."""
    return flow.path_surprise(
        Warehouse.scratch(spark), Dataset(spark, data_dir).events()
    )


def treatment_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients for each distinct end-to-end action sequence."""
    return variants.path_variants(Dataset(spark, data_dir).events())


def frequent_action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequential action patterns shared by at least 10% of patients."""
    return sequences.frequent_sequences(Dataset(spark, data_dir).events())


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with its outcome, plus discharge time and length of stay if any."""
    return milestones.inpatient_stays(Dataset(spark, data_dir).events())


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate for each discharge month."""
    return milestones.readmission_rate(Dataset(spark, data_dir).events())


def treatment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients at each funnel stage: consultation, admission, surgery and discharge."""
    return milestones.funnel(Dataset(spark, data_dir).events())


def last_test_before_surgery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each surgery to the patient's most recent blood test to find stale or missing tests."""
    return milestones.last_test_before_surgery(Dataset(spark, data_dir).events())


def discover_process_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store the process model, then score how well each patient's path fits it."""
    return process_model.mine_process(
        Warehouse.scratch(spark), Dataset(spark, data_dir).events()
    )


def pathway_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store each care pathway's protocol, then score each patient's conformance."""
    events = Dataset(spark, data_dir).pathway_events()
    return process_model.mine_pathways(Warehouse.scratch(spark), events)

"""Entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.quality import export, labels, loads, topic, uploads
from wardflow.sources.dataset import Dataset
from wardflow.sources.warehouse import Warehouse


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's header with the four required event log columns."""
    return uploads.detect_schema_drift(Dataset(spark, data_dir).uploads())


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each upload."""
    return uploads.infer_column_types(Dataset(spark, data_dir).uploads())


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid export records and return the quarantined ones with their rejection reason."""
    warehouse = Warehouse.scratch(spark)
    export.quarantine_records(warehouse, Dataset(spark, data_dir).export_records())
    return warehouse.raw(export.QUARANTINE_TABLE).read()


def compare_csv_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients whose event counts differ between the two CSV loaders."""
    return export.compare_loaders(spark, Dataset(spark, data_dir).export_files())


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, distinct values and lengths in the loads' string columns."""
    return loads.profile_columns(Dataset(spark, data_dir).loads())


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, invalid timestamps, late rows and freshness for each load."""
    return loads.compute_load_quality(Dataset(spark, data_dir).loads())


def load_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and duplicate rows in each load."""
    dataset = Dataset(spark, data_dir)
    return loads.compute_load_overlap(dataset.events(), dataset.loads())


def action_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each action name to its canonical (most frequent) spelling."""
    return labels.spelling_variants(Dataset(spark, data_dir).events())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patients, actions and resources that account for at least 1% of the event log."""
    return labels.find_heavy_hitters(Dataset(spark, data_dir).raw_events())


def reconcile_topic_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day found in both the topic and the raw table, or in only one."""
    dataset = Dataset(spark, data_dir)
    return topic.reconcile(dataset.events(), dataset.messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing topic offsets, which a consumer that tolerates data loss silently skips."""
    return topic.offset_gaps(Dataset(spark, data_dir).messages())


def topic_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between event time and message arrival for each day."""
    return topic.delay_report(Dataset(spark, data_dir).messages())


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed payloads by day and failure reason."""
    return topic.dead_letter_report(Dataset(spark, data_dir).messages())


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys that producers send, including those outside the message schema."""
    return topic.key_drift(Dataset(spark, data_dir).messages())

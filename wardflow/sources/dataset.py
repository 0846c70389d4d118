"""Readers for the hospital's six Parquet source tables, for ad-hoc runs of any job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow.operators.staging import stage_events
from wardflow.sources.csv_files import unpack_export
from wardflow.sources.scratch import create_working_folder


@dataclass(frozen=True)
class Dataset:
    """The source tables under `folder`, each a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def raw_events(self) -> DataFrame:
        """Read the raw event history: `patient`, `action_name`, `org_resource` and `date_time`."""
        return self._table("raw_patient_events")

    def events(self) -> DataFrame:
        """Read the event history with the staging column names used by all analyses."""
        return stage_events(self.raw_events())

    def pathway_events(self) -> DataFrame:
        """Read the separate planned-treatment log, with staging column names and `pathway_id`."""
        raw_df = self._table("pathway_events").withColumn("org_resource", lit(None))
        return stage_events(raw_df, "pathway_id").drop("resource")

    def loads(self) -> DataFrame:
        """Read incremental loads, identified by `loaded_on`, with times in `date_time_text`."""
        return self._table("raw_event_loads")

    def export_records(self) -> DataFrame:
        """Read the archived CSV export: `file_id`, `record_no` (0 = header) and `record_text`."""
        return self._table("treatment_csv")

    def export_files(self) -> str:
        """Unpack the archived export into the shared folder and return the output path."""
        return unpack_export(
            self.export_records(), f"{create_working_folder(self.spark)}/export"
        )

    def uploads(self) -> DataFrame:
        """Read the small per-site CSV uploads: `upload_id`, `file_name` and `file_text`."""
        return self._table("treatment_uploads")

    def messages(self) -> DataFrame:
        """Read the archived topic: `topic_partition`, `topic_offset`, `broker_time`, `payload`."""
        return self._table("patient_topic")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

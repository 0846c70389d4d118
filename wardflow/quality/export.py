"""Validate the CSV export before it is loaded."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode_outer,
    get,
    lit,
    size,
    when,
)

from wardflow.functions.csv_text import is_blank, null_if_missing, split_fields, unquote
from wardflow.functions.time_text import is_invalid_timestamp
from wardflow.operators.staging import select_raw_columns
from wardflow.plans.elt import land_raw
from wardflow.sources.csv_files import EXPORT_COLUMNS, read_csv_lines, read_csv_records
from wardflow.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_records"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Counts of loaded and quarantined records."""

    landed: int
    quarantined: int


def check_records(records: DataFrame) -> DataFrame:
    """Validate the export's data records, adding `fields` and a failure `reason` (null if valid)."""
    is_data = (col("record_no") != 0) & ~is_blank(col("record_text"))
    # The generator blocks pushdown of filters on `reason`, which would re-split the record per check.
    fields = explode_outer(array(split_fields(col("record_text"))))
    parsed = records.filter(is_data).withColumn("fields", fields)
    reason = (
        when(size("fields") < len(EXPORT_COLUMNS), "too_few_fields")
        .when(size("fields") > len(EXPORT_COLUMNS), "too_many_fields")
        .when(is_invalid_timestamp("time_text"), "unreadable_time")
    )
    with_time_text = parsed.withColumn("time_text", _parse_field(" DateTime"))
    return with_time_text.select(*parsed.columns, reason.alias("reason"))


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> QuarantineReport:
    """Load valid records into the raw table and quarantine invalid records verbatim."""
    checked = check_records(records)
    valid_records = checked.filter(col("reason").isNull()).select(
        [_parse_field(name) for name in EXPORT_COLUMNS]
    )
    invalid_records = checked.filter(col("reason").isNotNull()).drop("fields")
    report = QuarantineReport(
        land_raw(warehouse, valid_records).rows_loaded,
        warehouse.raw(QUARANTINE_TABLE).replace(invalid_records),
    )
    log.info("Checked the export: %s", report)
    return report


def compare_loaders(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return the patients whose event counts differ between the two CSV loaders."""

    def select_patient_ids(df: DataFrame, by_record: bool) -> DataFrame:
        patient_id = col("patient").alias("patient_id")
        return select_raw_columns(df).select(
            patient_id, lit(by_record).alias("by_record")
        )

    return (
        select_patient_ids(read_csv_records(spark, csv_path), by_record=True)
        .unionByName(
            select_patient_ids(read_csv_lines(spark, csv_path), by_record=False)
        )
        .groupBy("patient_id")
        .agg(
            count_if("by_record").alias("record_events"),
            count_if(~col("by_record")).alias("line_events"),
        )
        .filter(col("record_events") != col("line_events"))
    )


def _parse_field(column: str) -> Column:
    return null_if_missing(unquote(get("fields", EXPORT_COLUMNS.index(column)))).alias(
        column
    )

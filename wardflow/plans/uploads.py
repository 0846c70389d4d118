"""Ingest site uploads into one raw table, handling differences in header order and formatting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    size,
    struct,
    when,
)

from wardflow.functions.csv_text import split_fields, unquote
from wardflow.operators.uploads import (
    REQUIRED_COLUMNS,
    check_headers,
    header_position,
    parse_uploads,
)
from wardflow.sources.warehouse import Warehouse

UPLOADED_EVENTS_TABLE = "uploaded_events"
REFUSED_UPLOADS_TABLE = "refused_uploads"

log = logging.getLogger(__name__)


def uploaded_events(uploads: DataFrame) -> DataFrame:
    """Extract the four event log columns from all valid uploads. Empty fields become null."""
    valid_uploads = check_headers(parse_uploads(uploads)).filter("loadable")
    positions = [
        header_position(name).alias(column) for name, column in REQUIRED_COLUMNS.items()
    ]
    records = (
        valid_uploads.select(
            "upload_id", struct(*positions).alias("position"), "records"
        )
        .select("upload_id", "position", explode("records").alias("record"))
        .withColumn("fields", split_fields(col("record")))
    )
    values = [
        nullif(unquote(get("fields", col("position")[column])), lit("")).alias(column)
        for column in REQUIRED_COLUMNS.values()
    ]
    return records.select("upload_id", *values)


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that fail header validation, with a `reason` to report to the site."""

    def format_error(error_type: str) -> Column:
        names = col(f"{error_type}_columns")
        return when(
            size(names) > 0, concat(lit(f"{error_type}: "), array_join(names, ", "))
        )

    reason = concat_ws("; ", format_error("missing"), format_error("repeated")).alias(
        "reason"
    )
    rejected_uploads = check_headers(parse_uploads(uploads)).filter(~col("loadable"))
    return rejected_uploads.select("upload_id", "file_name", reason)


def land_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Write the accepted rows and the list of rejected files, and return the accepted rows."""
    events_table = warehouse.raw(UPLOADED_EVENTS_TABLE)
    rows_written = events_table.replace(uploaded_events(uploads))
    rejected_count = warehouse.raw(REFUSED_UPLOADS_TABLE).replace(
        refused_uploads(uploads)
    )
    log.info(
        "Landed %d uploaded rows and refused %d files", rows_written, rejected_count
    )
    return events_table.read()

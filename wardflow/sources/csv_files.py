"""The treatment log's CSV export and its two loaders. Both fail on mismatched headers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.csv_text import MISSING_TOKENS, is_blank, null_if_missing
from wardflow.functions.names import quoted
from wardflow.session import estimated_bytes, create_small_dataframe
from wardflow.sources.csv_blocks import read_in_blocks

# The export's header. The leading spaces are part of the column names.
EXPORT_COLUMNS = ("patient", " action", " org:resource", " DateTime", " note")
# The corresponding column names in the warehouse loads.
LOAD_COLUMNS = ("patient", "action_name", "org_resource", "date_time_text", "note")

MIN_RECORDS_PER_FILE = 5_000
MAX_RECORDS_PER_FILE = 2_000_000

_CORRUPT_RECORD_COLUMN = "_uneven_record"
# Without `enforceSchema=False`, a file with reordered columns would load into the wrong columns.
_EXPORT_OPTIONS = {"header": True, "recursiveFileLookup": True, "enforceSchema": False}
# Without `charToEscapeQuoteEscaping`, Spark drops a NUL in a quoted field as an escape character.
_STANDARD_QUOTING = {"multiLine": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv_lines(
    spark: SparkSession, path: str, infer_schema: bool = False, **options: Any
) -> DataFrame:
    """Read CSV files with one row per non-blank physical line. Intended for large files.

    Spark can split a file of any size across tasks, but a quoted line break starts a new row.
    Only empty fields are null. `infer_schema` requires a second pass and reads `007` as 7.
    """
    return spark.read.options(**{**_EXPORT_OPTIONS, **options}).csv(
        path, inferSchema=infer_schema
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = MISSING_TOKENS,
    **options: Any,
) -> DataFrame:
    """Read multiline CSV, where quoted fields may contain commas, doubled quotes and line breaks.

    Values remain untrimmed strings, and `missing` tokens become null. Blank records are skipped,
    short ones padded and long ones truncated. Files larger than `spark.sql.files.maxPartitionBytes`
    are split across tasks, with the same result. Reader `options` may change the CSV dialect, so
    passing any disables splitting and each file is read by a single task.
    """
    reader = spark.read.options(**{**_EXPORT_OPTIONS, **_STANDARD_QUOTING, **options})
    names = reader.csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, _CORRUPT_RECORD_COLUMN]]
    )
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    columns = [col(quoted(name)) for name in names]
    # Spark only captures a record with the wrong field count as corrupt when it parses every
    # column, so the blank-record check references them all to prevent column pruning.
    is_blank_record = is_blank(col(_CORRUPT_RECORD_COLUMN)) & is_blank(
        concat_ws("", *columns)
    )
    records = raw_df.filter(~is_blank_record.eqNullSafe(True))
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    if not options and estimated_bytes(raw_df) > max_partition_bytes:
        is_large_file = col("_metadata.file_size") > max_partition_bytes
        small_file_records = records.filter(~is_large_file).select(columns)
        records = small_file_records.union(
            read_in_blocks(spark, path, names, is_large_file)
        )
    return records.select(
        [null_if_missing(column, missing) for column in columns]
    ).toDF(*names)


def unpack_export(records: DataFrame, path: str) -> str:
    """Write an archived export (`file_id`, `record_no`, `record_text`) out as CSV files.

    Large files are split into parts, each with a copy of the header, so that neither this write
    nor later reads are bottlenecked on a single task. Returns `path`, which must not exist yet.
    """
    spark = records.sparkSession
    record_count = records.count()
    default_header = ",".join(EXPORT_COLUMNS)
    if not record_count:
        create_small_dataframe(spark, [(default_header,)], "header string").write.text(
            path
        )
        return path

    records_per_task = record_count // (2 * spark.sparkContext.defaultParallelism)
    records_per_file = min(
        max(records_per_task, MIN_RECORDS_PER_FILE), MAX_RECORDS_PER_FILE
    )
    max_parts = record_count // records_per_file + 1
    part = pmod(floor(col("record_no") / records_per_file), lit(max_parts))
    is_header = col("record_no") == 0
    text = col("record_text")
    header = coalesce(
        F.max(when(is_header & ~is_blank(text), text)), lit(default_header)
    )
    headers = (
        records.groupBy("file_id")
        .agg(header.alias("record_text"), collect_set(part).alias("part"))
        .withColumn("part", explode("part"))
    )
    (
        records.filter(~is_header)
        .withColumn("part", part)
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("file", concat_ws("-", "file_id", "part"))
        .repartition(max_parts, "file")
        .sortWithinPartitions("file", asc_nulls_first("record_no"))
        .select("file", "record_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file")
        .text(path)
    )
    return path

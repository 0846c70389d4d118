"""Schema drift detection and column type inference for uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    length,
    lit,
    nullif,
    posexplode,
    size,
    substring,
    trim,
    when,
)

from wardflow.functions.csv_text import split_fields, unquote
from wardflow.operators.uploads import check_headers, parse_uploads

# Ordered from narrowest to widest. A column gets the first type compatible with all its values.
COLUMN_TYPES = ("bigint", "double", "boolean", "date", "timestamp", "string")

_INTEGER = r"\A[+-]?\d{1,18}\z"
_NUMBER = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"
_DATETIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_DATE_LENGTH = len("yyyy-MM-dd")


def detect_schema_drift(uploads: DataFrame) -> DataFrame:
    """Report each upload's missing or duplicate log columns, extra columns and record count."""
    return check_headers(parse_uploads(uploads)).select(
        "upload_id",
        "missing_columns",
        "repeated_columns",
        "extra_columns",
        size("records").cast("long").alias("records"),
        "loadable",
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the name, non-empty value count and inferred type per upload and column position.

    Each value maps to a bitmask of compatible types. A bitwise AND over the column leaves the
    types compatible with all of its values.
    """
    records = parse_uploads(uploads).select(
        "upload_id", "header", explode_outer("records").alias("record")
    )
    cells = records.withColumn("fields", split_fields(col("record"))).select(
        "upload_id", "fields", posexplode("header").alias("position", "column_name")
    )
    value = nullif(unquote(get("fields", "position")), lit(""))
    stats = (
        cells.withColumn("value", trim(value))
        .groupBy("upload_id", (col("position") + 1).alias("column_no"), "column_name")
        .agg(
            count("value").alias("filled_values"),
            bit_and(_compatible_types_mask(col("value"))).alias("fits"),
        )
    )
    candidates = [
        when(col("fits").bitwiseAND(_bits(name)) > 0, name) for name in COLUMN_TYPES
    ]
    return stats.withColumn("inferred_type", coalesce(*candidates, lit("string"))).drop(
        "fits"
    )


def _bits(*type_names: str) -> int:
    return sum(1 << COLUMN_TYPES.index(name) for name in type_names)


def _compatible_types_mask(value: Column) -> Column:
    has_valid_date = substring(value, 1, _DATE_LENGTH).try_cast("date").isNotNull()
    date_bit = when(length(value) == _DATE_LENGTH, _bits("date")).otherwise(0)
    return (
        when(value.rlike(_INTEGER), _bits("bigint", "double", "string"))
        .when(value.rlike(_NUMBER), _bits("double", "string"))
        .when(value.rlike(_BOOLEAN), _bits("boolean", "string"))
        .when(
            value.rlike(_DATETIME) & has_valid_date,
            _bits("timestamp", "string") + date_bit,
        )
        .when(value.isNotNull(), _bits("string"))
    )

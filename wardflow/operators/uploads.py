"""Parse the small CSV files uploaded by individual sites, each with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    lit,
    size,
    transform,
    trim,
)

from wardflow.functions.csv_text import split_fields, split_records, unquote
from wardflow.functions.labels import ascii_lower

# Maps each required header name to its raw column.
REQUIRED_COLUMNS = {
    "patient": "patient",
    "action": "action_name",
    "org:resource": "org_resource",
    "DateTime": "date_time_text",
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into `upload_id`, `file_name`, raw `header` names and data `records`."""
    # The generator keeps later filters from being pushed down, which would split each file again.
    records_df = uploads.select(
        "upload_id",
        "file_name",
        explode_outer(array(split_records(col("file_text")))).alias("all_records"),
    )
    header = transform(split_fields(get("all_records", 0)), unquote)
    return records_df.select(
        "upload_id",
        "file_name",
        coalesce(header, array()).alias("header"),
        F.slice("all_records", 2, size("all_records")).alias("records"),
    )


def check_headers(parsed_df: DataFrame) -> DataFrame:
    """Add `missing_columns`, `repeated_columns`, `extra_columns` and `loadable`."""
    required = lit(list(REQUIRED_COLUMNS))
    known_names = [name.lower() for name in REQUIRED_COLUMNS]

    def count_matches(name: Column) -> Column:
        return size(
            F.filter(
                "header",
                lambda field: _normalise_header(field) == _normalise_header(name),
            )
        )

    return parsed_df.withColumns(
        {
            "missing_columns": F.filter(
                required, lambda name: count_matches(name) == 0
            ),
            "repeated_columns": F.filter(
                required, lambda name: count_matches(name) > 1
            ),
            "extra_columns": F.filter(
                "header", lambda name: ~_normalise_header(name).isin(known_names)
            ),
        }
    ).withColumn("loadable", size(concat("missing_columns", "repeated_columns")) == 0)


def header_position(name: str) -> Column:
    """Return the 0-based index of a required column in `header`."""
    return (
        array_position(transform("header", _normalise_header), name.lower()) - 1
    ).cast("int")


def _normalise_header(name: Column) -> Column:
    return ascii_lower(trim(name))

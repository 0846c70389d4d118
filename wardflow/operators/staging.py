"""Map raw event log columns to the four staged columns used by every analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from wardflow.functions.names import find_column, quoted
from wardflow.functions.time_text import event_time_sql, is_invalid_timestamp

# Accepted raw names for each staged column. The first is the name used in the export.
RAW_COLUMN_ALIASES = {
    "patient_id": ("patient",),
    "event_name": (" action", "action_name"),
    "resource": (" org:resource", "org_resource"),
    "event_datetime": (" DateTime", "date_time", "date_time_text"),
}
EVENT_COLUMNS = tuple(RAW_COLUMN_ALIASES)

ColumnAliases = Mapping[str, Sequence[str]]


def select_raw_columns(df: DataFrame) -> DataFrame:
    """Select the four event log columns, renamed to match the export."""
    return df.select(
        [
            col(quoted(find_column(df.columns, aliases))).alias(aliases[0])
            for aliases in RAW_COLUMN_ALIASES.values()
        ]
    )


def build_staging_exprs(
    raw_df: DataFrame,
    formats: Sequence[str] = (),
    strict: bool = False,
    aliases: ColumnAliases = RAW_COLUMN_ALIASES,
) -> list[str]:
    """Build SQL expressions that rename the raw columns and convert the time to a timestamp."""
    sources = {
        staged: find_column(raw_df.columns, names) for staged, names in aliases.items()
    }
    exprs = {staged: quoted(source) for staged, source in sources.items()}
    time_column = sources["event_datetime"]
    if _is_string_column(raw_df, time_column):
        exprs["event_datetime"] = event_time_sql(time_column, formats, strict)
    else:
        exprs["event_datetime"] = f"CAST({quoted(time_column)} AS TIMESTAMP_NTZ)"
    return [f"{expr} AS {quoted(staged)}" for staged, expr in exprs.items()]


def stage_events(
    raw_df: DataFrame,
    *extra_columns: str,
    formats: Sequence[str] = (),
    strict: bool = False,
    aliases: ColumnAliases = RAW_COLUMN_ALIASES,
) -> DataFrame:
    """Map each raw row to the staged schema without cleaning values, retaining `extra_columns`."""
    return raw_df.selectExpr(
        *build_staging_exprs(raw_df, formats, strict, aliases),
        *map(quoted, extra_columns),
    )


def has_unparseable_time(raw_df: DataFrame, formats: Sequence[str] = ()) -> Column:
    """Return a predicate for rows whose timestamp can't be parsed during staging."""
    time_column = find_column(raw_df.columns, RAW_COLUMN_ALIASES["event_datetime"])
    return (
        is_invalid_timestamp(time_column, formats)
        if _is_string_column(raw_df, time_column)
        else lit(False)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)

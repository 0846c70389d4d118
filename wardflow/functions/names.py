"""SQL quoting and helpers for source column names with padding, mixed case or punctuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_column(columns: Sequence[str], aliases: Sequence[str]) -> str:
    """Return the single column matching any of `aliases`, ignoring padding and case."""
    normalized_aliases = {alias.strip().lower() for alias in aliases}
    matches = [name for name in columns if name.strip().lower() in normalized_aliases]
    if len(matches) != 1:
        raise ValueError(
            f"Need exactly one column named {aliases[0]!r} among {list(columns)}"
        )
    return matches[0]


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names, leaving values unchanged."""
    trimmed_names = [name.strip() for name in df.columns]
    if len(set(trimmed_names)) < len(trimmed_names):
        raise ValueError(f"Column names collide once trimmed: {df.columns}")
    return df.toDF(*trimmed_names)

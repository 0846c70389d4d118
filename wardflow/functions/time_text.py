"""Parsing of event timestamps from strings.

After trimming spaces, a valid value is a date (`yyyy-MM-dd`, `yyyy/MM/dd` or `M/d/yyyy`),
optionally followed by a space or `T` and `H:mm[:ss[.ffffff]]`. A trailing `Z` or `+HH:mm` is
ignored because all sites log in the same time zone. Any other string is invalid, as are
out-of-range dates and times.

The logic is written in SQL so that the staging view, which the catalog stores as SQL text, and the
DataFrame jobs share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wardflow.functions.clock import EPOCH_SQL, MICROSECOND_SQL
from wardflow.functions.names import quoted, quote_sql_string

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ISO_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d{_TIME_OF_DAY_PATTERN}\z"
_SUPPORTED_TIMESTAMP_PATTERN = (
    rf"\A *(?:({_YEAR_PATTERN})-(\d\d)-(\d\d)|({_YEAR_PATTERN})/(\d\d)/(\d\d)|(\d\d?)/(\d\d?)/({_YEAR_PATTERN}))"
    rf"(?:({_TIME_OF_DAY_PATTERN})(?:Z|[+-]\d\d:\d\d)?)? *\z"
)
# The year, month, day and time capture groups of _SUPPORTED_TIMESTAMP_PATTERN. The groups of the
# two unmatched date formats are empty.
_ISO_REPLACEMENT = "$1$4$9-$2$5$7-$3$6$8$10"


def _parse_timestamp_sql(column_sql: str, pattern: str) -> str:
    instant_sql = f"try_to_timestamp(concat(trim({column_sql}), ' Z'), {quote_sql_string(pattern + ' X')})"
    return f"{EPOCH_SQL} + {MICROSECOND_SQL} * unix_micros({instant_sql})"


def event_time_sql(
    column: str, formats: Sequence[str] = (), strict: bool = False
) -> str:
    """Build a SQL expression that parses the string `column` as `TIMESTAMP_NTZ`.

    `formats` lists additional Spark datetime patterns to try. Unparseable values become null, or
    fail the query if `strict` is set. Null input always returns null.
    """
    column_sql = quoted(column)
    pattern_sql = quote_sql_string(_SUPPORTED_TIMESTAMP_PATTERN)
    parse_exprs = [
        f"try_cast(CASE WHEN {column_sql} RLIKE {quote_sql_string(_ISO_TIMESTAMP_PATTERN)} THEN {column_sql}"
        f" WHEN {column_sql} RLIKE {pattern_sql} THEN regexp_replace({column_sql}, {pattern_sql}, '{_ISO_REPLACEMENT}')"
        " END AS TIMESTAMP_NTZ)",
        *(_parse_timestamp_sql(column_sql, pattern) for pattern in formats),
    ]
    if strict:
        error_sql = f"raise_error(concat('Unreadable event time: ', {column_sql}))"
        parse_exprs.append(f"CASE WHEN {column_sql} IS NOT NULL THEN {error_sql} END")
    return f"coalesce({', '.join(parse_exprs)})"


def to_event_time(
    column: str, formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse `column` as `TIMESTAMP_NTZ` using `event_time_sql`."""
    return expr(event_time_sql(column, formats, strict))


def is_invalid_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Return whether `column` is non-null but unparseable. Empty strings count as invalid."""
    return col(quoted(column)).isNotNull() & to_event_time(column, formats).isNull()

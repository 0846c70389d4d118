"""Date and time arithmetic on `TIMESTAMP_NTZ` columns.

`date_trunc`, `timestampdiff` and `unix_timestamp` interpret these values in the session time zone,
which shifts them around DST transitions. The expressions here don't depend on that time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
)

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND_SQL = "INTERVAL 1 MICROSECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def duration_to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return call_function(
        "div", _to_column(end) - _to_column(start), expr(MICROSECOND_SQL)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / duration_to_micros(timedelta(hours=1))


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert `timestamp` to microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(expr(EPOCH_SQL), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to `TIMESTAMP_NTZ`. The inverse of `to_epoch_micros`."""
    return expr(EPOCH_SQL) + expr(MICROSECOND_SQL) * _to_column(micros)


def period_start_micros(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor `timestamp` to a multiple of `duration`, in epoch microseconds."""
    micros = to_epoch_micros(timestamp)
    return micros - pmod(micros, lit(duration_to_micros(duration)))


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date of `timestamp`."""
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return trunc(truncate_to_day(timestamp), "month")


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert `instant` to a `TIMESTAMP_NTZ` in UTC."""
    return from_epoch_micros(unix_micros(instant))

"""The wire format of the event topic: one UTF-8 JSON object per message."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    encode,
    endswith,
    explode_outer,
    from_json,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.names import quoted

_SENTINEL_KEY = "wardflow:end"
_CORRUPT_RECORD_KEY = "wardflow:flaw"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_KEY,
}

# The sentinel is random so that producers can't spoof it in a payload.
_SENTINEL = f"~{secrets.token_hex(8)}"
_SENTINEL_SUFFIX = f'"{_SENTINEL_KEY}":"{_SENTINEL}"}}'

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*+[,}\]])"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'
_UNQUOTED_INFINITY_PATTERN = rf'\A(?:[^"I]++|{_STRING_PATTERN})*+I'
_CLOSING_BRACE_PATTERN = rf"\}}{_WHITESPACE_PATTERN}\z"
_EMPTY_OBJECT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}{_CLOSING_BRACE_PATTERN}"
)


def encode_payload(columns: Sequence[str]) -> Column:
    """Serialize `columns` as a UTF-8 JSON object, writing missing values as explicit nulls."""
    row = struct(*(col(quoted(name)) for name in columns))
    return encode(to_json(row, {"ignoreNullFields": "false"}), "UTF-8")


def decode_payload(payload: Column | str) -> Column:
    """Decode a payload to a string, or return null if it isn't valid UTF-8."""
    return try_validate_utf8(payload)


def might_contain(payload: Column | str, *values: str) -> Column:
    """Check whether a payload might contain any of `values` as a JSON string, without parsing it.

    A match could be written with escape sequences, so any payload with a backslash also passes.
    """
    return reduce(
        or_, (contains(payload, lit(value.encode())) for value in (*values, "\\"))
    )


def parse_payloads(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse each `payload` into the `fields` columns and add a `well_formed` flag.

    A payload is well formed if it is exactly one complete JSON object. An unquoted `NaN` is
    accepted and returned as `"NaN"`, but every form of unquoted infinity is rejected. Malformed
    payloads yield null fields.

    `fields` maps each output column to its JSON key, which is matched exactly. Non-string values
    are returned as JSON text, with numbers in their original format.
    """
    json_text = _add_sentinels(col("payload"))
    parse_expr = from_json(
        json_text, _build_payload_schema(fields.values()), _PARSER_OPTIONS
    ).cast(_build_payload_schema(fields))
    parsed = col("_object")
    is_well_formed = parsed[_CORRUPT_RECORD_KEY].isNull() & parsed[
        _SENTINEL_KEY
    ].eqNullSafe(_SENTINEL)
    field_columns = (
        when(is_well_formed, _strip_sentinels(parsed[name])).alias(name)
        for name in fields
    )
    # The generator blocks predicate pushdown on the fields, so each payload is parsed exactly once.
    return messages.withColumn("_object", explode_outer(array(parse_expr))).select(
        *messages.columns, *field_columns, is_well_formed.alias("well_formed")
    )


def _add_sentinels(payload: Column) -> Column:
    """Decode and rewrite a payload to work around three leniencies in Spark's JSON parser.

    - It ignores content after the first value, so a sentinel field is appended, which is parsed
      only if the object extends to the end of the payload.
    - It reformats numbers, so they are converted to sentinel-prefixed strings.
    - It accepts infinities along with `NaN`, so payloads containing an infinity become null.
    """
    # Fast path: if a quote precedes every comma and the closing brace, all values are strings.
    # This lets most payloads skip the regexes.
    has_only_strings = endswith(payload, lit(b'"}')) & ~replace(
        payload, lit('",')
    ).contains(",")
    unclosed_text = decode_payload(substring(payload, 1, length(payload) - 1))
    text = decode_payload(payload)
    with_quoted_numbers = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    return (
        when(has_only_strings, concat(unclosed_text, lit(f",{_SENTINEL_SUFFIX}")))
        .when(text.rlike(_EMPTY_OBJECT_PATTERN), f"{{{_SENTINEL_SUFFIX}")
        .when(
            ~text.rlike(_UNQUOTED_INFINITY_PATTERN),
            regexp_replace(
                with_quoted_numbers, _CLOSING_BRACE_PATTERN, f",{_SENTINEL_SUFFIX}"
            ),
        )
    )


def _strip_sentinels(value: Column) -> Column:
    restored = regexp_replace(value, rf'\A{_SENTINEL}|"{_SENTINEL}([^"]*+)"', "$1")
    return when(value.contains(_SENTINEL), restored).otherwise(value)


def _build_payload_schema(field_names: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _SENTINEL_KEY, _CORRUPT_RECORD_KEY)
        ]
    )

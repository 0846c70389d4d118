"""Parsing of CSV text stored in a column.

`from_csv` needs the field count up front and doesn't expose a record's actual field count, so it
can't handle per-upload headers or detect records with missing fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Field values that spreadsheets and data tools write for a missing value.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?'
_FILE_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_DELIMITED_FIELD_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_UNTERMINATED_RECORD_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def is_blank(record: Column) -> Column:
    """Return whether a record is empty or contains only whitespace."""
    return btrim(record, lit(" \t\r\n")) == ""


def has_unclosed_quote(record_prefix: Column) -> Column:
    """Return whether the text ends inside a quoted field.

    A field counts as quoted only if its first character is a quote.
    """
    return record_prefix.rlike(_UNTERMINATED_RECORD_PATTERN)


def split_records(file_text: Column) -> Column:
    """Split a file into non-blank records, stripping the byte-order mark and line terminators."""
    return F.filter(
        regexp_extract_all(file_text, lit(_RECORD_PATTERN), 1), lambda r: ~is_blank(r)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. A trailing comma yields an empty field."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_DELIMITED_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def null_if_missing(value: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace empty strings and exact matches of `tokens` with null. Padded tokens are kept."""
    return when(~value.isin("", *tokens), value)

"""Column expressions for word tokenization and shingling. They all run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern` from `text`. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`. Null text gives 0."""
    return size(words(text)).cast("long")


def encode_utf8(text: Column) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def shingle_hash(tokens: Column, start: Column, length: int) -> Column:
    """Compute a 64-bit hash of up to `length` tokens starting at index `start`."""
    return xxhash64(
        *(get(tokens, start + offset if offset else start) for offset in range(length))
    )


def shingle_hashes(tokens: Column, length: int) -> Column:
    """Hash every shingle of `length` consecutive tokens, in order.

    An array shorter than `length` yields one shingle, and an empty array yields none.
    """

    def hash_shingles(bound_tokens: Column) -> Column:
        num_shingles = greatest(
            size(bound_tokens) - (length - 1), least(size(bound_tokens), lit(1))
        )
        placeholders = array_repeat(lit(0), num_shingles)
        return transform(
            placeholders, lambda _, start: shingle_hash(bound_tokens, start, length)
        )

    return evaluate_once(tokens, hash_shingles)


def to_hex64(value: Column) -> Column:
    """Format a long as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(value), 16, "0"))

"""Default values and normalization for labels such as actions and patient IDs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, translate, trim

UNKNOWN = "Unknown"


def fill_missing(label: Column | str, value: str = UNKNOWN) -> Column:
    """Replace nulls in `label` with `value`. Empty strings are preserved."""
    return coalesce(label, lit(value))


def coalesce_non_empty(*labels: Column | str, default: str | None = UNKNOWN) -> Column:
    """Return the first of `labels` that is neither null nor empty, falling back to `default`."""
    return coalesce(*(nullif(label, lit("")) for label in labels), lit(default))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: Column | str) -> Column:
    """Trim `label`, collapse repeated spaces and lowercase ASCII letters."""
    return ascii_lower(regexp_replace(trim(label), " {2,}", " "))

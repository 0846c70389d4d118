"""Convert between rows and topic messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardflow.functions.labels import coalesce_non_empty
from wardflow.functions.names import trim_column_names
from wardflow.functions.payloads import encode_payload, parse_payloads
from wardflow.functions.time_text import to_event_time

# Message schema, mapping each column name to its exact JSON key. All values are strings.
MESSAGE_FIELDS = {
    "patient": "patient",
    "action": "action",
    "resource": "org:resource",
    "date_time_text": "DateTime",
    "patient_alt": "Patient",
}
# Producers that don't trim the export's header send the action key with a leading space.
_KNOWN_FIELDS = {**MESSAGE_FIELDS, "action_alt": " action"}


def to_payloads(df: DataFrame) -> DataFrame:
    """Serialise each row into a `payload` keyed by the trimmed column names."""
    trimmed = trim_column_names(df)
    return trimmed.select(encode_payload(trimmed.columns).alias("payload"))


def parse_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse `fields` (by default the full schema) from each payload and add a `well_formed` flag.

    No messages are dropped: a payload that is not a single JSON object yields null fields.
    """
    json_keys = {name: _KNOWN_FIELDS[name] for name in fields or MESSAGE_FIELDS}
    return parse_payloads(messages, json_keys)


def message_patient_id() -> Column:
    """Return the `patient_id` of a parsed message, accepting either spelling of its JSON key."""
    return coalesce_non_empty("patient", "patient_alt", default=None).alias(
        "patient_id"
    )


def add_event_columns(messages: DataFrame) -> DataFrame:
    """Add the four staged event columns and `well_formed` to every message."""
    return parse_messages(messages).select(
        *messages.columns,
        message_patient_id(),
        col("action").alias("event_name"),
        "resource",
        to_event_time("date_time_text").alias("event_datetime"),
        "well_formed",
    )


def label_messages(messages: DataFrame) -> DataFrame:
    """Add `patient_label` and `action_label`, which are never null or empty."""
    return parse_messages(
        messages, "patient", "patient_alt", "action", "action_alt"
    ).select(
        *messages.columns,
        coalesce_non_empty("patient", "patient_alt").alias("patient_label"),
        coalesce_non_empty("action", "action_alt").alias("action_label"),
    )

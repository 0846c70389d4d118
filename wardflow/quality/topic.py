"""Audits of the event topic: data loss, malformed payloads, latency and schema drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    from_json,
    least,
    lit,
    map_keys,
    struct,
    when,
)

from wardflow.functions.clock import truncate_to_day
from wardflow.functions.payloads import decode_payload
from wardflow.functions.time_text import to_event_time
from wardflow.operators.messages import (
    MESSAGE_FIELDS,
    add_event_columns,
    parse_messages,
)
from wardflow.operators.ordered import previous, scan_in_order
from wardflow.operators.staging import EVENT_COLUMNS
from wardflow.sources.topic import POSITION_COLUMNS

# Inclusive upper bound of each delay band.
DELAY_BANDS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def reconcile(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Count matched, raw-only and topic-only events per event day, including duplicates."""
    from_raw = events.select(*EVENT_COLUMNS, lit(True).alias("is_raw"))
    from_topic = add_event_columns(messages).select(
        *EVENT_COLUMNS, lit(False).alias("is_raw")
    )
    by_event = from_raw.unionByName(from_topic).groupBy(*EVENT_COLUMNS)
    event_counts = by_event.agg(
        count_if("is_raw").alias("in_raw"), count_if(~col("is_raw")).alias("in_topic")
    )
    matched_count = least("in_raw", "in_topic")
    return event_counts.groupBy(
        truncate_to_day("event_datetime").alias("event_day")
    ).agg(
        F.sum(matched_count).alias("matched"),
        F.sum(col("in_raw") - matched_count).alias("only_raw"),
        F.sum(col("in_topic") - matched_count).alias("only_topic"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive retained messages in each partition."""
    with_previous = scan_in_order(
        messages.select("topic_partition", "topic_offset", "broker_time"),
        ["topic_partition"],
        ["topic_offset"],
        {
            "offset_before": previous("topic_offset"),
            "time_before": previous("broker_time"),
        },
    )
    gap_size = col("topic_offset") - col("offset_before") - 1
    return with_previous.filter(gap_size > 0).select(
        "topic_partition",
        (col("offset_before") + 1).alias("first_missing"),
        (col("topic_offset") - 1).alias("last_missing"),
        gap_size.alias("missing_messages"),
        "time_before",
        col("broker_time").alias("time_after"),
    )


def delay_report(messages: DataFrame) -> DataFrame:
    """Count messages by arrival day and delay band (broker time minus event time)."""
    delays = parse_messages(messages, "date_time_text").select(
        truncate_to_day("broker_time").alias("arrival_day"),
        (col("broker_time") - to_event_time("date_time_text")).alias("delay"),
    )
    delay = col("delay")
    band = when(delay.isNull(), "untimed").when(delay < lit(timedelta(0)), "early")
    for name, max_delay in DELAY_BANDS.items():
        band = band.when(delay <= lit(max_delay), name)
    by_band = delays.groupBy("arrival_day", band.otherwise("later").alias("delay_band"))
    return by_band.agg(count("*").alias("messages"))


def dead_letter_report(messages: DataFrame) -> DataFrame:
    """Count malformed payloads by arrival day and reason, with an example partition and offset."""
    payload_text = decode_payload("payload")
    failure_reason = (
        when(col("payload").isNull(), "null")
        .when(payload_text.isNull(), "not_utf8")
        .when(payload_text == "", "empty")
        .when(payload_text.rlike(r"\A\s*\{"), "broken_object")
        .otherwise("not_an_object")
    )
    example = F.min(struct(*POSITION_COLUMNS))
    return (
        parse_messages(messages, "action")
        .filter(~col("well_formed"))
        .groupBy(
            truncate_to_day("broker_time").alias("arrival_day"),
            failure_reason.alias("fault"),
        )
        .agg(
            count("*").alias("messages"),
            example["topic_partition"].alias("example_partition"),
            example["topic_offset"].alias("example_offset"),
        )
    )


def key_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level JSON key's message count, first/last seen times and schema membership.

    The fixed schema silently drops unknown keys, so a renamed field is only visible here.
    """
    keys = map_keys(from_json(decode_payload("payload"), "map<string, string>"))
    return (
        parse_messages(messages, "action")
        .filter("well_formed")
        .select("broker_time", explode(array_distinct(keys)).alias("message_key"))
        .groupBy("message_key")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("message_key").isin(*MESSAGE_FIELDS.values()))
    )

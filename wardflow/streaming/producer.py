"""Publish events to the topic from the CSV export, or replay them from a topic archive."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    month,
    percentile_approx,
    year,
)

from wardflow.functions.clock import to_epoch_micros
from wardflow.operators.messages import to_payloads
from wardflow.sources.csv_files import read_csv_records
from wardflow.sources.scratch import create_working_folder
from wardflow.sources.topic import FolderTopic, Topic
from wardflow.streaming.consumer import Consumer

MIN_PERIODS = 3
MESSAGES_PER_PERIOD = 500_000_000


def publish_csv(csv_path: str, topic: Topic) -> None:
    """Publish every record of the export as one JSON message with trimmed field names."""
    topic.publish(to_payloads(read_csv_records(topic.spark, csv_path)))


def publish_csv_in_parts(
    csv_path: str, topic: FolderTopic, parts: int
) -> Iterator[str]:
    """Like `publish_csv`, but publish the export in `parts` equal chunks, one per iteration."""
    messages = topic.address(
        to_payloads(read_csv_records(topic.spark, csv_path)), parts
    )
    return topic.deliver_in_order(messages, col("topic_partition") % parts)


def create_scratch_consumer(spark: SparkSession) -> tuple[FolderTopic, Consumer]:
    """Create an empty topic in the shared folder and a consumer that drains it."""
    folder = create_working_folder(spark)
    topic = FolderTopic(spark, f"{folder}/topic")
    return topic, Consumer(topic, f"{folder}/checkpoint", drain=True)


def replay(
    archive: DataFrame, job: Callable[[Consumer], None], period: Column | None = None
) -> None:
    """Backfill a streaming job from archived messages.

    The job drains one `period` before the next is published, resuming from its checkpoint each
    time. This processes messages in arrival order, which the archive files don't guarantee.
    """
    topic, consumer = create_scratch_consumer(archive.sparkSession)
    for _ in topic.deliver_in_order(
        archive, even_periods(archive) if period is None else period
    ):
        job(replace(consumer, in_order=True))


def even_periods(archive: DataFrame, min_periods: int = MIN_PERIODS) -> Column:
    """Bucket arrival times into enough equal-length periods to keep micro-batches manageable."""
    arrival = to_epoch_micros("broker_time")
    # Use percentiles so that outlier arrival times don't stretch the periods.
    stats = archive.agg(count("*"), percentile_approx(arrival, [0.02, 0.98], 200))
    message_count, bounds = stats.first()
    num_periods = max(min_periods, math.ceil(message_count / MESSAGES_PER_PERIOD))
    start, end = bounds or (0, 0)
    period = floor((arrival - start) / (end - start + 1) * num_periods)
    return least(greatest(period, lit(0)), lit(num_periods - 1))


def monthly_periods() -> Column:
    """Return a sequential index for the calendar month of arrival."""
    return year("broker_time") * 12 + month("broker_time")

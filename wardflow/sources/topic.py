"""Kafka-backed and file-backed implementations of the event topic.

Both expose the same four-column schema, so jobs are independent of the backend.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    floor,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)

from wardflow.functions.clock import to_utc_ntz
from wardflow.sources.files import Folder

MESSAGE_DDL = (
    "topic_partition long, topic_offset long, broker_time timestamp_ntz, payload binary"
)
MESSAGE_COLUMNS = ("topic_partition", "topic_offset", "broker_time", "payload")
POSITION_COLUMNS = ("topic_partition", "topic_offset")

StartingOffsets = Literal["earliest", "latest"]

_SEGMENT_DDL = f"{MESSAGE_DDL}, segment long"
_START_MARKER = "start.json"
_HEAD_MARKER = "_head.json"
_SOURCE_LOG_GLOB = "*/sources/*/[0-9]*"
_PARTITIONS_PER_SEND = 1 << 20
_IDS_PER_TASK = 1 << 33

log = logging.getLogger(__name__)


class DataLossError(RuntimeError):
    """Raised when messages expire before a consumer reads them."""


class Topic(Protocol):
    """A log of keyless messages."""

    spark: SparkSession

    def publish(self, payloads: DataFrame) -> None:
        """Publish the `payload` of every row, with no ordering guarantee."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        fail_on_data_loss: bool,
    ) -> DataFrame:
        """Read messages as a stream. `starting_offsets` applies only to a new `checkpoint`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `clock_zone` is the hospital's local time zone, used for arrival times. `options` are passed
    to the connector, for example `maxOffsetsPerTrigger` or `kafka.security.protocol`.
    """

    spark: SparkSession
    servers: str
    name: str = "patient_events"
    clock_zone: str = "UTC"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame) -> None:
        """Publish payloads with at-least-once delivery: a retried task resends its rows."""
        writer = payloads.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        """Read all retained messages."""
        reader = self.spark.read.format("kafka").options(
            **self._options(subscribe=self.name)
        )
        return self.to_messages(reader.load())

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        fail_on_data_loss: bool,
    ) -> DataFrame:
        """Read messages as a stream. The connector ignores `starting_offsets` when resuming."""
        options = self.stream_options(starting_offsets, fail_on_data_loss)
        return self.to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def stream_options(
        self, starting_offsets: StartingOffsets, fail_on_data_loss: bool
    ) -> dict[str, str]:
        """Build the connector options for a streaming subscription."""
        fail_option = str(fail_on_data_loss).lower()
        return self._options(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            failOnDataLoss=fail_option,
        )

    def to_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the message schema."""
        broker_time = convert_timezone(
            lit("UTC"), lit(self.clock_zone), to_utc_ntz("timestamp")
        )
        columns = [col("partition").cast("long"), "offset", broker_time, "value"]
        return records.select(columns).toDF(*MESSAGE_COLUMNS)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic for sites without a broker, stored as numbered Parquet directories.

    Each write creates one such segment and commits it by rename, so consumers never see partial
    writes. Segment IDs are consecutive, even across expiry, so a gap indicates data loss. `options`
    are passed to Spark's file stream source, for example `maxBytesPerTrigger`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, payloads: DataFrame) -> None:
        """Publish each payload exactly once."""
        self.deliver(self.address(payloads))

    def address(self, payloads: DataFrame, partitions_per_task: int = 1) -> DataFrame:
        """Assign each payload a topic partition, an offset and the current time as its broker time.

        Each task distributes its rows across `partitions_per_task` new topic partitions.
        """
        first_partition = time.time_ns() // 1_000_000 * _PARTITIONS_PER_SEND
        row_index = col("number")
        indexed_df = payloads.withColumn(
            "number", monotonically_increasing_id() % _IDS_PER_TASK
        )
        return indexed_df.select(
            lit(first_partition)
            + spark_partition_id() * partitions_per_task
            + row_index % partitions_per_task,
            floor(row_index / partitions_per_task),
            localtimestamp(),
            "payload",
        ).toDF(*MESSAGE_COLUMNS)

    def deliver(self, messages: DataFrame) -> str:
        """Append a segment and return its path, preserving partitions, offsets and broker times."""
        staging_dir = _new_incoming_folder_name()
        messages.select(*MESSAGE_COLUMNS).write.parquet(f"{self.path}/{staging_dir}")
        return self._reveal(staging_dir)

    def deliver_in_order(self, messages: DataFrame, period: Column) -> Iterator[str]:
        """Like `deliver`, but commit one segment per iteration, by ascending integer `period`.

        All periods are staged up front in a single pass and stay hidden from consumers until committed.
        """
        staging_dir = _new_incoming_folder_name()
        by_period = messages.select(*MESSAGE_COLUMNS, period.alias("period"))
        by_period.write.partitionBy("period").parquet(f"{self.path}/{staging_dir}")
        periods = _list_partition_values(
            Folder(self.spark, f"{self.path}/{staging_dir}"), "period"
        )
        if not periods:
            yield self.deliver(messages)
        for period_value in sorted(periods):
            yield self._reveal(f"{staging_dir}/period={period_value}")

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self.spark.read.schema(_SEGMENT_DDL).parquet(self.path).drop("segment")

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        fail_on_data_loss: bool,
    ) -> DataFrame:
        """Read messages as a stream.

        File streams have no starting offset, so the first run records the last segment to skip
        alongside the checkpoint. Partition pruning avoids reading skipped segments. Each restart
        checks for segments that expired unread and logs a warning, or raises `DataLossError` if
        `fail_on_data_loss` is set.
        """
        Folder(self.spark, self.path).create()
        checkpoint_dir = Folder(self.spark, checkpoint)
        retained, last_segment = self._segments()
        marker = checkpoint_dir.read_json(_START_MARKER)
        if marker is None:
            skip_all = starting_offsets == "latest" or not retained
            marker = {"skip_through": last_segment if skip_all else min(retained) - 1}
            checkpoint_dir.write_json(_START_MARKER, marker)
        expired = set(range(marker["skip_through"] + 1, last_segment + 1)) - retained
        if expired and (lost := self._unread(expired, checkpoint_dir)):
            error_message = f"{len(lost)} segments of {self.path} expired unread, from number {min(lost)}"
            if fail_on_data_loss:
                raise DataLossError(error_message)
            log.warning(error_message)
        reader = self.spark.readStream.schema(_SEGMENT_DDL).options(**self.options)
        messages = reader.option("ignoreMissingFiles", not fail_on_data_loss).parquet(
            self.path
        )
        return messages.filter(col("segment") > marker["skip_through"]).drop("segment")

    def _segments(self) -> tuple[set[int], int]:
        """Return the retained segment IDs and the highest ID ever committed."""
        folder = Folder(self.spark, self.path)
        head = folder.read_json(_HEAD_MARKER) or {"segment": -1}
        retained = set(_list_partition_values(folder, "segment"))
        return retained, max({head["segment"], *retained})

    def _unread(self, segments: set[int], checkpoint_dir: Folder) -> set[int]:
        """Return the `segments` after the last one recorded in the checkpoint's file source log."""
        if not checkpoint_dir.names(_SOURCE_LOG_GLOB):
            return segments
        segment_id = regexp_extract("value", r'/segment=(\d+)/[^/"]*"', 1).try_cast(
            "long"
        )
        entries = self.spark.read.text(f"{checkpoint_dir.path}/{_SOURCE_LOG_GLOB}")
        (last_read,) = entries.agg(coalesce(F.max(segment_id), lit(-1))).first()
        return {segment for segment in segments if segment > last_read}

    def _reveal(self, staging_dir: str) -> str:
        folder = Folder(self.spark, self.path)
        segment = self._segments()[1] + 1
        folder.rename(staging_dir, f"segment={segment}")
        folder.write_json(_HEAD_MARKER, {"segment": segment})
        return f"{self.path}/segment={segment}"


def _new_incoming_folder_name() -> str:
    # Spark's readers skip names that start with an underscore.
    return f"_incoming-{uuid.uuid4().hex}"


def _list_partition_values(folder: Folder, column: str) -> list[int]:
    return [
        int(name.removeprefix(f"{column}=")) for name in folder.names(f"{column}=*")
    ]

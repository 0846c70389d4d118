"""Topic subscription and streaming query execution."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.session import is_local, session_settings, filter_unset_settings
from wardflow.sources.topic import StartingOffsets, Topic

# Use RocksDB to keep state on disk when it grows with the number of patients or messages.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CHANGELOG_CONF_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

DEFAULT_LAG = timedelta(minutes=10)

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 5

log = logging.getLogger(__name__)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as a string for SQL intervals and streaming triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class Consumer:
    """A job's checkpointed subscription to the topic.

    `checkpoint` stores the job's offsets and state. It is tied to the job's output tables: keep
    or replace them together. `start` applies only to a new checkpoint. With `drain`, the job stops
    once it has caught up; otherwise it runs until stopped, with `every` as the trigger interval
    (zero means as fast as possible).

    Jobs that close visits or raise alerts wait for the slowest partition, plus a watermark delay
    of `lag`. Set `in_order` to skip the wait if the topic delivers all messages in arrival order.
    """

    topic: Topic
    checkpoint: str
    start: StartingOffsets = "earliest"
    fail_on_data_loss: bool = False
    drain: bool = False
    every: timedelta = timedelta(0)
    lag: timedelta = DEFAULT_LAG
    in_order: bool = False

    def messages(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return self.topic.stream(self.checkpoint, self.start, self.fail_on_data_loss)

    def query_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.checkpoint}/{name}"

    def large_state(self) -> dict[str, str]:
        """Return the Spark settings for a job whose state grows with patients or messages.

        Long-running jobs use changelog checkpointing, which makes commits cheap. However, each
        restart replays the changelog since the last snapshot, and `drain` jobs restart often, so
        they checkpoint the state store's new files instead. Either mode can resume from the other.
        """
        return {
            **LARGE_STATE_CONF,
            CHANGELOG_CONF_KEY: "false" if self.drain else "true",
        }

    def run(
        self,
        writers: Mapping[str, DataStreamWriter],
        default_settings: Mapping[str, str] | None = None,
        most_stores: int | None = None,
    ) -> None:
        """Run the named queries concurrently. If one fails, stop them all and raise its error.

        `default_settings` apply only where unset in the session. Each shuffle partition has a
        state store that commits on every micro-batch, so jobs with little state can cap the
        partition count with `most_stores`.
        """
        spark = self.topic.spark
        num_partitions = _shuffle_partitions(spark)
        settings = filter_unset_settings(spark, default_settings or {})
        settings[_SHUFFLE_PARTITIONS_CONF_KEY] = str(
            min(num_partitions, most_stores or num_partitions)
        )
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": format_interval(self.every)}
        )
        active_queries: dict[str, StreamingQuery] = {}
        try:
            with session_settings(spark, settings):
                for name, writer in writers.items():
                    writer.option("checkpointLocation", self.query_checkpoint(name))
                    active_queries[name] = writer.trigger(**trigger).start()
            _await_termination(active_queries)
        finally:
            for query in active_queries.values():
                query.stop()


class StreamJob(Protocol):
    """A streaming job that consumes the topic and writes to its configured warehouse."""

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""

    def read(self) -> DataFrame:
        """Read the job's stored output."""


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if unset in local mode.

    Spark's default of 200 is too high for a single machine.
    """
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY))


def _await_termination(queries: Mapping[str, StreamingQuery]) -> None:
    last_batch_ids = dict.fromkeys(queries, -1)
    while last_batch_ids:
        for name in list(last_batch_ids):
            terminated = queries[name].awaitTermination(_POLL_SECONDS)
            last_batch_ids[name] = _log_progress(
                name, queries[name], last_batch_ids[name]
            )
            if terminated:
                del last_batch_ids[name]


def _log_progress(name: str, query: StreamingQuery, last_batch_id: int) -> int:
    """Log non-empty micro-batches after `last_batch_id` and return the last ID logged."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            log.info(
                "%s: batch %d read %d messages",
                name,
                last_batch_id,
                progress.numInputRows,
            )
    return last_batch_id

"""Running counts per action over the topic's full history.

No watermark is applied: late, out-of-order and malformed messages are all counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    hll_sketch_estimate,
    lit,
    sha2,
    unhex,
)

from wardflow.functions.clock import truncate_to_month
from wardflow.functions.labels import fill_missing
from wardflow.functions.sketches import build_hll_sketch
from wardflow.operators.messages import message_patient_id, parse_messages
from wardflow.operators.summaries import action_counts
from wardflow.sources.scratch import cached
from wardflow.sources.warehouse import Snapshot, Warehouse
from wardflow.streaming.consumer import Consumer
from wardflow.streaming.sinks import UpsertSink, complete_output, publish_batch

# Each task parses and pre-aggregates its messages, so only one row per task and action reaches state.
MAX_COUNT_STATE_STORES = 4


class ActionCounts:
    """Count messages per action, emitting the complete result after every micro-batch."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.mart("live_action_counts")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic and update the counts."""
        _count_actions(consumer, self.table)

    def read(self) -> DataFrame:
        """Read the latest counts."""
        return self.table.read()


def print_action_counts(consumer: Consumer) -> None:
    """Consume the topic and print the counts per action after every micro-batch."""
    _count_actions(consumer, None)


def _count_actions(consumer: Consumer, table: Snapshot | None) -> None:
    counts = action_counts(parse_messages(consumer.messages(), "action"))
    consumer.run(
        {"action_counts": complete_output(counts, table)},
        most_stores=MAX_COUNT_STATE_STORES,
    )


class ActionPatients:
    """Count messages and estimate distinct patients by action, with one HLL sketch each as state."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.mart("live_action_patients")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic and update the counts and estimates."""
        parsed_df = parse_messages(
            consumer.messages(), "action", "patient", "patient_alt"
        )
        patient_actions = parsed_df.select(
            fill_missing("action").alias("action"), message_patient_id()
        )
        counts = patient_actions.groupBy("action").agg(
            count("*").alias("count"),
            hll_sketch_estimate(build_hll_sketch("patient_id")).alias(
                "approx_patients"
            ),
        )
        writer = complete_output(counts, self.table)
        consumer.run({"action_patients": writer}, most_stores=MAX_COUNT_STATE_STORES)

    def read(self) -> DataFrame:
        """Read the latest counts and estimates."""
        return self.table.read()


class MonthlySnapshots:
    """Compute cumulative action counts as of the end of each arrival month.

    State is kept per month and the snapshots are derived from it, so they are independent of
    micro-batch boundaries. The latest month's snapshot is provisional.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.mart("live_action_count_snapshots")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic and update the monthly snapshots."""
        by_month = parse_messages(consumer.messages(), "action").groupBy(
            truncate_to_month("broker_time").alias("month"),
            fill_missing("action").alias("action"),
        )
        writer = (
            by_month.count()
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )
        consumer.run({"monthly_snapshots": writer}, most_stores=MAX_COUNT_STATE_STORES)

    def read(self) -> DataFrame:
        """Read all monthly snapshots."""
        return self.table.read()

    def _store(self, monthly_counts: DataFrame, batch_id: int) -> None:
        with cached(monthly_counts):
            months = [
                month
                for (month,) in monthly_counts.select("month").distinct().collect()
            ]
            snapshot_months = F.filter(
                lit(months).cast("array<date>"), lambda m: m >= col("month")
            )
            snapshots = (
                monthly_counts.withColumn("arrival_month", explode(snapshot_months))
                .groupBy("arrival_month", "action")
                .agg(F.sum("count").alias("count"))
            )
            publish_batch(self.table, snapshots, batch_id)


class DistinctActionCounts:
    """Count distinct payloads per action, deduplicating resent messages however late they arrive.

    The deduplication window is unbounded, so state holds one digest per distinct payload.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        merge_exprs = {"count": "sum(count)"}
        self.sink = UpsertSink(
            warehouse, "live_distinct_action_counts", ["action"], merge_exprs
        )

    def run(self, consumer: Consumer) -> None:
        """Consume the topic and upsert the deduplicated counts."""
        # dropDuplicates would send all copies of a payload to one task; partial aggregation combines
        # them before the shuffle. On a stream, current_timestamp identifies the micro-batch.
        payloads = (
            parse_messages(consumer.messages(), "action")
            .withColumn("batch", current_timestamp())
            .groupBy(unhex(sha2("payload", 256)).alias("digest"), "action")
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        )
        writer = payloads.writeStream.outputMode("update").foreachBatch(self._add)
        consumer.run({"distinct_action_counts": writer}, consumer.large_state())

    def read(self) -> DataFrame:
        """Read the latest counts."""
        return self.sink.read()

    def _add(self, payloads: DataFrame, batch_id: int) -> None:
        self.sink.upsert(action_counts(payloads.filter("is_new")), batch_id)

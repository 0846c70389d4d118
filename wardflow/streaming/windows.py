"""Streams over windows of time. None has a watermark, so none drops a message for being read late.

Whether a message is on time is decided from its own event and arrival time, so results don't
depend on micro-batch boundaries. Counts simply add up, in whatever order messages are read.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardflow.functions.clock import from_epoch_micros, period_start_micros
from wardflow.functions.labels import fill_missing
from wardflow.operators.messages import add_event_columns, parse_messages
from wardflow.operators.timelines import VISIT_GAP, number_visits
from wardflow.sources.scratch import cached
from wardflow.sources.topic import MESSAGE_COLUMNS, POSITION_COLUMNS
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.consumer import Consumer, format_interval
from wardflow.streaming.progress import ArrivalClock
from wardflow.streaming.sinks import (
    UpsertSink,
    append_batch,
    bind_to_checkpoint,
    read_batches,
)

ALLOWED_LATENESS = timedelta(hours=24)
BUSY_MESSAGE_THRESHOLD = 3
WINDOW = timedelta(hours=1)
SLIDE_INTERVAL = timedelta(minutes=15)


def event_time_rejection_reason() -> Column:
    """Why a message's event time can't be used: `untimed`, `future` or `late`. Null if it can."""
    delay = col("broker_time") - col("event_datetime")
    return (
        when(delay.isNull(), "untimed")
        .when(delay < lit(timedelta(0)), "future")
        .when(delay > lit(ALLOWED_LATENESS), "late")
    )


class HourlyActionCounts:
    """Messages per action and hour of event time. Those that aren't on time are stored apart."""

    def __init__(self, warehouse: Warehouse) -> None:
        keys = ["hour_start", "action"]
        merge = {"count": "sum(count)"}
        self.sink = UpsertSink(
            warehouse, "live_hourly_action_counts", keys, merge, "hour_start"
        )
        self.set_aside = warehouse.raw("topic_untimely_messages")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""
        events = add_event_columns(consumer.messages()).withColumn(
            "reason", event_time_rejection_reason()
        )
        # Only the untimely messages need their bytes, so the cached batch goes without the others'.
        slim = events.withColumn(
            "payload", when(col("reason").isNotNull(), col("payload"))
        )
        consumer.run({"hourly_counts": slim.writeStream.foreachBatch(self._add)})

    def read(self) -> DataFrame:
        """The counts so far, unfinished hours included."""
        return self.sink.read()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        on_time = col("reason").isNull()
        hour = _period_start("event_datetime", WINDOW).alias("hour_start")
        with cached(batch):
            counts = batch.filter(on_time).groupBy(
                hour, fill_missing("event_name").alias("action")
            )
            self.sink.upsert(counts.count(), batch_id)
            untimely = batch.filter(~on_time).select(*MESSAGE_COLUMNS, "reason")
            append_batch(self.set_aside, untimely, batch_id)


class ResourceLoad:
    """The busy windows of each resource: an hour of arrivals, starting every quarter hour.

    The stream adds up arrivals per quarter hour, and a view slides the window over them.
    """

    def __init__(
        self, warehouse: Warehouse, busy: int = BUSY_MESSAGE_THRESHOLD
    ) -> None:
        keys = ["resource", "quarter_start"]
        merge = {"count": "sum(count)"}
        self.sink = UpsertSink(
            warehouse, "live_resource_arrivals", keys, merge, "quarter_start"
        )
        self.view = warehouse.view("live_resource_load", warehouse.mart_schema)
        self.busy = busy

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""
        arrivals = (
            parse_messages(consumer.messages(), "resource")
            .filter(col("resource") != "")
            .select(
                "resource",
                _period_start("broker_time", SLIDE_INTERVAL).alias("quarter_start"),
            )
        )
        consumer.run({"resource_load": arrivals.writeStream.foreachBatch(self._add)})

    def read(self) -> DataFrame:
        """The busy windows so far, unfinished ones included."""
        self._publish_view()
        return self.view.read()

    def _add(self, arrivals: DataFrame, batch_id: int) -> None:
        self.sink.upsert(arrivals.groupBy(arrivals.columns).count(), batch_id)
        if not self.view.is_registered():
            self._publish_view()

    def _publish_view(self) -> None:
        self.view.publish(f"""
            SELECT resource, quarter_start - slides * INTERVAL {format_interval(SLIDE_INTERVAL)} AS window_start,
                   sum(count) AS messages
            FROM {self.sink.published_view().name}
            LATERAL VIEW explode(sequence(0, {WINDOW // SLIDE_INTERVAL - 1})) AS slides
            GROUP BY resource, window_start
            HAVING messages >= {self.busy}
        """)


class LiveVisits:
    """Visits tracked live. Each is stored once, when no message on time can extend it any more.

    A message that is read so late that its visit may have closed already goes to `set_aside`.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.closed = warehouse.table("live_closed_visits", warehouse.mart_schema)
        self.open = warehouse.mart("live_open_visits", retention=timedelta(0))
        self.set_aside = warehouse.raw("topic_messages_behind_visits")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""
        events = add_event_columns(consumer.messages())
        messages = events.select(
            *POSITION_COLUMNS, "broker_time", "patient_id", "event_datetime"
        )
        consumer.run(
            {
                "visits": messages.writeStream.foreachBatch(
                    partial(self._track, consumer)
                )
            }
        )

    def read(self) -> DataFrame:
        """The closed visits."""
        return read_batches(self.closed)

    def read_with_open(self) -> DataFrame:
        """All visits as of the last finished micro-batch."""
        finished = col("batch_id") <= self.open.notes()["batch_id"]
        return (
            self.closed.read()
            .filter(finished)
            .drop("batch_id")
            .unionByName(self.open.read())
        )

    def _track(self, consumer: Consumer, batch: DataFrame, batch_id: int) -> None:
        bind_to_checkpoint(self.closed)
        self.open.declare(_aggregate_partial_visits(batch).schema)
        notes = self.open.notes()
        if notes.get("batch_id") == batch_id:
            return
        before = ArrivalClock(**notes.get("clock", {}))
        is_behind = col("event_datetime") + lit(ALLOWED_LATENESS) < before.time()
        with cached(batch):
            clock = before.after(batch, consumer)
            usable = batch.filter(
                col("patient_id").isNotNull() & event_time_rejection_reason().isNull()
            )
            append_batch(self.set_aside, usable.filter(is_behind), batch_id)
            pieces = _aggregate_partial_visits(usable.filter(~is_behind)).unionByName(
                self.open.read()
            )
            with cached(_merge_partial_visits(pieces)) as visits:
                is_over = (
                    col("visit_end") + lit(VISIT_GAP + ALLOWED_LATENESS) < clock.time()
                )
                append_batch(self.closed, visits.filter(is_over), batch_id)
                self.open.publish(
                    visits.filter(~is_over), batch_id=batch_id, clock=asdict(clock)
                )


def _period_start(time: str, length: timedelta) -> Column:
    return from_epoch_micros(period_start_micros(time, length))


def _aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Events combined per period too short to hold a gap, so a shared id brings only a few rows."""
    period = period_start_micros("event_datetime", VISIT_GAP).alias("period")
    pieces = events.groupBy("patient_id", period).agg(
        F.min("event_datetime").alias("visit_start"),
        F.max("event_datetime").alias("visit_end"),
        count("*").alias("events"),
    )
    return pieces.drop("period")


def _merge_partial_visits(pieces: DataFrame) -> DataFrame:
    numbered = number_visits(pieces.toDF("patient_id", "start", "end", "events"))
    visits = numbered.groupBy("patient_id", "visit_no").agg(
        F.min("start"), F.max("end"), F.sum("events")
    )
    return visits.drop("visit_no").toDF(*pieces.columns)

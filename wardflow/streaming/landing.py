"""Streaming jobs that ingest the topic into the warehouse without using Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wardflow.operators.messages import (
    add_event_columns,
    message_patient_id,
    parse_messages,
)
from wardflow.operators.skew import prefilter, skew_join
from wardflow.operators.staging import EVENT_COLUMNS
from wardflow.operators.summaries import SUMMARY_MERGE_EXPRS, patient_summary
from wardflow.plans.elt import MART_TABLE
from wardflow.sources.scratch import cached
from wardflow.sources.topic import MESSAGE_COLUMNS, POSITION_COLUMNS
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.consumer import Consumer
from wardflow.streaming.sinks import UpsertSink, append_batch, read_batches


class EventLanding:
    """Write each message exactly once, as a typed event or as a raw dead-letter record."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.events = warehouse.raw("topic_events")
        self.dead_letters = warehouse.raw("topic_dead_letters")

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""
        events = add_event_columns(consumer.messages())
        # Only dead letters need the raw payload, so null it elsewhere to shrink the cached batch.
        pruned = events.withColumn("payload", when(~col("well_formed"), col("payload")))
        consumer.run({"event_landing": pruned.writeStream.foreachBatch(self._store)})

    def read(self) -> DataFrame:
        """Return the landed events with their topic partitions and offsets."""
        return read_batches(self.events)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid = batch.filter("well_formed")
            malformed = batch.filter(~col("well_formed"))
            append_batch(
                self.events, valid.select(*POSITION_COLUMNS, *EVENT_COLUMNS), batch_id
            )
            append_batch(
                self.dead_letters, malformed.select(*MESSAGE_COLUMNS), batch_id
            )


class LivePatientSummary:
    """Maintain the patient mart incrementally by upserting the patients in each micro-batch."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.sink = UpsertSink(
            warehouse, "live_patient_summary", ["patient_id"], SUMMARY_MERGE_EXPRS
        )

    def run(self, consumer: Consumer) -> None:
        """Consume the topic."""
        events = add_event_columns(consumer.messages()).select(
            "patient_id", "event_datetime"
        )
        consumer.run({"patient_summary": events.writeStream.foreachBatch(self._upsert)})

    def read(self) -> DataFrame:
        """Return the current state of the mart."""
        return self.sink.read()

    def _upsert(self, events: DataFrame, batch_id: int) -> None:
        self.sink.upsert(patient_summary(events), batch_id)


class MessageEnrichment:
    """Enrich each message with its patient's history from the stored patient mart."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.mart = warehouse.mart(MART_TABLE)
        self.table = warehouse.table("live_enriched_messages", warehouse.mart_schema)

    def run(self, consumer: Consumer) -> None:
        """Consume the topic. The patient mart must already be materialized."""
        parsed = parse_messages(consumer.messages(), "patient", "patient_alt")
        messages = parsed.select(*POSITION_COLUMNS, message_patient_id())
        consumer.run(
            {"message_enrichment": messages.writeStream.foreachBatch(self._store)}
        )

    def read(self) -> DataFrame:
        """Return the enriched messages."""
        return read_batches(self.table)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        status = (
            when(col("patient_id").isNull(), "unidentified")
            .when(col("total_events").isNull(), "new")
            .otherwise("known")
        )
        with cached(batch):
            row_count = batch.count()
            # A plain stream-static join would shuffle the whole mart for every micro-batch.
            history = prefilter(self.mart.read(), batch, ["patient_id"], row_count)
            enriched = skew_join(
                batch, history, ["patient_id"], "left", total=row_count
            ).select(
                *POSITION_COLUMNS,
                "patient_id",
                status.alias("patient_status"),
                coalesce("total_events", lit(0)).alias("known_events"),
                col("last_event_datetime").alias("last_known_event"),
            )
            append_batch(self.table, enriched, batch_id)

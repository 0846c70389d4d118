"""Alerts for blood tests with overdue lab results."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wardflow.functions.payloads import might_contain
from wardflow.operators.asof import asof_join
from wardflow.operators.messages import message_patient_id, parse_messages
from wardflow.operators.staging import filter_not_null
from wardflow.sources.scratch import cached
from wardflow.sources.topic import POSITION_COLUMNS
from wardflow.sources.warehouse import Warehouse, observe_row_count
from wardflow.streaming.consumer import Consumer
from wardflow.streaming.progress import ArrivalClock
from wardflow.streaming.sinks import append_batch, bind_to_checkpoint, read_batches

TEST_ACTION = "Blood test"
RESULT_ACTION = "Lab result"
RESULT_DEADLINE = timedelta(hours=4)


class OverdueLabResults:
    """Emit one alert for each test with no result for the same patient within the deadline.

    A stream-stream join would pair every test with every result for a shared patient ID. Instead,
    each micro-batch uses an as-of join to find only the next result per test. Pending tests are
    stored in `watch_list`, which holds at most one deadline interval of them.

    A test is overdue once the watermark (`ArrivalClock`) passes its deadline. Tests and results
    behind the watermark are written to `set_aside`: a late test may match a result already evicted
    from state, and a late result may match a test that has already triggered an alert.
    """

    def __init__(
        self, warehouse: Warehouse, deadline: timedelta = RESULT_DEADLINE
    ) -> None:
        self.alerts = warehouse.table("live_overdue_lab_results", warehouse.mart_schema)
        self.watch_list = warehouse.mart("live_lab_watch_list", retention=timedelta(0))
        self.set_aside = warehouse.raw("topic_messages_behind_alerts")
        self.deadline = deadline

    def run(self, consumer: Consumer) -> None:
        """Consume the topic and write alerts for overdue results."""
        # Other messages only advance the watermark, so keep them but skip parsing their payloads.
        candidate_payload = when(
            might_contain("payload", TEST_ACTION, RESULT_ACTION), col("payload")
        )
        pruned_df = consumer.messages().withColumn("payload", candidate_payload)
        parsed_df = parse_messages(pruned_df, "action", "patient", "patient_alt")
        messages = parsed_df.select(
            *POSITION_COLUMNS, "broker_time", message_patient_id(), "action"
        )
        writer = messages.writeStream.foreachBatch(partial(self._check, consumer))
        consumer.run({"overdue_lab_results": writer})

    def read(self) -> DataFrame:
        """Read all alerts."""
        return read_batches(self.alerts)

    def _check(self, consumer: Consumer, batch_df: DataFrame, batch_id: int) -> None:
        bind_to_checkpoint(self.alerts)
        self.watch_list.declare(batch_df.schema)
        metadata = self.watch_list.notes()
        if metadata.get("batch_id") == batch_id:
            return
        previous_watermark = ArrivalClock(**metadata.get("clock", {}))
        is_test = col("action") == TEST_ACTION
        is_result = col("action") == RESULT_ACTION
        is_late = col("broker_time") < previous_watermark.time()
        with cached(batch_df):
            watermark = previous_watermark.after(batch_df, consumer)
            new_events = filter_not_null(batch_df, "patient_id").filter(
                is_test | is_result
            )
            # This write already scans all new tests and results, so use it to count the join input.
            observed_events, observation = observe_row_count(new_events)
            append_batch(self.set_aside, observed_events.filter(is_late), batch_id)
            total = observation.get["rows"] + metadata.get("rows", 0)
            events = new_events.filter(is_result | ~is_late).unionByName(
                self.watch_list.read()
            )
            with cached(self._unanswered(events, is_result, total)) as unmatched_tests:
                is_overdue = col("due_time") < watermark.time()
                overdue_tests = unmatched_tests.filter(is_overdue).select(
                    *POSITION_COLUMNS, "patient_id", "due_time"
                )
                append_batch(self.alerts, overdue_tests, batch_id)
                # Keep recent results in state, as they may match an earlier test not yet consumed.
                recent_results = events.filter(
                    is_result & (col("broker_time") >= watermark.time())
                )
                state_df = (
                    unmatched_tests.filter(~is_overdue)
                    .drop("due_time")
                    .unionByName(recent_results)
                )
                self.watch_list.publish(
                    state_df, batch_id=batch_id, clock=asdict(watermark)
                )

    def _unanswered(
        self, events: DataFrame, is_result: Column, total: int
    ) -> DataFrame:
        with_due_time = events.withColumn(
            "due_time", col("broker_time") + lit(self.deadline)
        )
        joined_df = asof_join(
            with_due_time,
            is_result,
            ["patient_id"],
            "broker_time",
            "forward",
            total=total,
        )
        no_timely_result = col("match").isNull() | (
            col("match.broker_time") > col("due_time")
        )
        return joined_df.filter(no_timely_result).drop("match")

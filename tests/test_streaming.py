"""Tests for streaming jobs across micro-batch boundaries, restarts, crashes and data loss."""

import shutil
import threading
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.comparing import rows_of
from tests.samples import DAY, HOUR, NOON, TICK, create_messages_df, payload
from wardflow.session import session_settings, create_small_dataframe
from wardflow.sources.files import Folder
from wardflow.sources.topic import DataLossError, FolderTopic
from wardflow.sources.warehouse import Snapshot, Table
from wardflow.streaming import (
    alerts,
    counts,
    landing,
    producer,
    progress,
    queries,
    windows,
)
from wardflow.streaming.consumer import CHANGELOG_CONF_KEY, Consumer
from wardflow.streaming.sinks import UpsertSink, read_batches

NO_LAG = 0 * HOUR


class StreamHarness:
    """A file-backed test topic and a consumer that drains it."""

    def __init__(self, spark, folder):
        self.topic = FolderTopic(spark, str(folder / "topic"))
        self.consumer = Consumer(
            self.topic, str(folder / "checkpoint"), drain=True, lag=NO_LAG
        )
        self.sent = 0

    def send(self, *messages, partition=0):
        """Write payloads or (arrival time, payload) pairs as one segment and return its path."""
        records = [
            message if isinstance(message, tuple) else (NOON, message)
            for message in messages
        ]
        messages_df = create_messages_df(self.topic.spark, records, self.sent).coalesce(
            1
        )
        self.sent += len(records)
        segment_df = messages_df.withColumn(
            "topic_partition", lit(partition).cast("long")
        )
        return Path(self.topic.deliver(segment_df))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def crash_after(monkeypatch, feed):
    """Return a runner that crashes a job after a write, before its micro-batch is committed."""

    def run_with_crash(job, target_cls, method_name):
        original_write = getattr(target_cls, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(target_cls, method_name, write_then_fail)
            job.run(feed.consumer)

    return run_with_crash


def test_counts_are_complete_after_each_batch_and_crash_recovery(
    warehouse, feed, crash_after
):
    job = counts.ActionCounts(warehouse)
    feed.send(payload(), payload(action="Surgery"), payload(action=None), b"not json")
    job.run(feed.consumer)
    assert dict(job.read().collect()) == {"Consult": 1, "Surgery": 1, "Unknown": 2}

    feed.send(
        *(
            payload(action=a)
            for a in ("Consult", " Consult", "", "Unknown", float("nan"))
        )
    )
    crash_after(job, Snapshot, "publish")
    expected = {
        "Consult": 2,
        "Surgery": 1,
        "Unknown": 3,
        " Consult": 1,
        "": 1,
        '"NaN"': 1,
    }
    for _ in range(2):
        job.run(feed.consumer)
        assert dict(job.read().collect()) == expected


def test_consumer_processes_new_messages_until_stopped(spark, warehouse, feed):
    job = counts.ActionCounts(warehouse)
    job_thread = threading.Thread(
        target=job.run, args=[replace(feed.consumer, drain=False)]
    )
    job_thread.start()
    try:
        while job_thread.is_alive() and not spark.streams.active:
            time.sleep(0.05)
        for sent_count in (1, 2):
            feed.send(payload())
            spark.streams.active[0].processAllAvailable()
            assert job.read().collect() == [("Consult", sent_count)]
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)
    assert not job_thread.is_alive()


def test_replay_splits_large_archive_into_ordered_batches(spark, monkeypatch):
    monkeypatch.setattr(producer, "MESSAGES_PER_PERIOD", 10)
    arrival_times = [NOON - 9_000 * DAY, *(NOON + hour * HOUR for hour in range(119))]
    snapshots = []

    def capture_broker_times(consumer):
        snapshots.append(
            sorted(row.broker_time for row in consumer.topic.read().collect())
        )

    producer.replay(
        create_messages_df(spark, [(ts, b"") for ts in reversed(arrival_times)]),
        capture_broker_times,
    )
    assert len(snapshots) == 12
    assert all(snapshot == arrival_times[: len(snapshot)] for snapshot in snapshots)
    assert snapshots[-1] == arrival_times


def test_latest_offset_skips_backlog_on_first_start_only(warehouse, feed):
    job = counts.ActionCounts(warehouse)
    feed.send((NOON + DAY, payload(action="backlog")))
    job.run(replace(feed.consumer, start="latest"))
    for starting_offset in ("latest", "earliest"):
        feed.send(payload())
        job.run(replace(feed.consumer, start=starting_offset))
    assert job.read().collect() == [("Consult", 2)]


def test_skips_input_that_expires_after_batch_planning(warehouse, feed, crash_after):
    job = counts.ActionCounts(warehouse)
    feed.send(payload())
    job.run(feed.consumer)
    expired_segment = feed.send(payload(action="expired"))
    crash_after(job, Snapshot, "publish")
    for file in expired_segment.glob("*.parquet"):
        file.unlink()
    feed.send(payload())
    job.run(feed.consumer)
    assert job.read().collect() == [("Consult", 2)]


def test_deduplicates_messages_across_restarts_and_crashes(
    warehouse, feed, crash_after
):
    job = counts.DistinctActionCounts(warehouse)
    feed.send(payload("a"), payload("a"), None)
    job.run(feed.consumer)
    feed.send((NOON + 400 * DAY, payload("a")), payload("b"), None, b"")
    crash_after(job, Table, "replace_partition")
    job.run(feed.consumer)
    assert dict(job.read().collect()) == {"Consult": 2, "Unknown": 2}


def list_state_versions(consumer):
    """Return the names of the state store snapshot and changelog files in the checkpoint."""
    files = Path(consumer.checkpoint).glob("*/state/*/*/*")
    return {file.name for file in files if file.suffix in (".zip", ".changelog")}


def test_drain_mode_checkpoints_snapshots_instead_of_changelogs(warehouse, feed):
    job = counts.DistinctActionCounts(warehouse)
    for patient_id in "ab":
        feed.send(payload(patient_id))
        job.run(feed.consumer)
    assert list_state_versions(feed.consumer) == {"1.zip", "2.zip"}
    assert (
        replace(feed.consumer, drain=False).large_state()[CHANGELOG_CONF_KEY] == "true"
    )


def test_deduplication_state_restores_from_snapshots_and_changelogs(
    spark, warehouse, feed
):
    job = counts.DistinctActionCounts(warehouse)
    # The last two payloads are synthetic and intentionally malformed.
    payloads = [None, None, b"", payload(action=None), payload()[:-1], b"\xff\x00{"]
    changelog_conf = {CHANGELOG_CONF_KEY: "true"}
    for patient_id, conf in (("a", changelog_conf), ("b", {}), ("c", changelog_conf)):
        payloads += [payload(patient_id)] * 2
        feed.send(*payloads)
        with session_settings(spark, conf):
            job.run(feed.consumer)
    assert list_state_versions(feed.consumer) >= {"1.changelog", "2.zip", "3.changelog"}
    assert dict(job.read().collect()) == {"Consult": 3, "Unknown": 5}


def test_event_landing_is_idempotent_on_batch_replay(warehouse, feed, crash_after):
    job = landing.EventLanding(warehouse)
    # The second payload is intentionally malformed.
    feed.send(payload(time=NOON), b"\xff\x00{", b"{}")
    crash_after(job, Table, "replace_partition")
    job.run(feed.consumer)
    assert rows_of(job.read()) == [
        (0, 0, "p", "Consult", "Desk", NOON),
        (0, 2, *[None] * 4),
    ]
    assert rows_of(read_batches(job.dead_letters)) == [(0, 1, NOON, b"\xff\x00{")]


def test_hourly_counts_allow_one_day_lateness_and_quarantine_invalid_times(
    warehouse, feed
):
    job = windows.HourlyActionCounts(warehouse)
    now = NOON + DAY
    feed.send(
        (NOON, payload(time=NOON)),
        (now, payload(time=now)),
        (now, payload(time=now + DAY)),
    )
    job.run(feed.consumer)
    feed.send((now, payload(time=NOON - TICK)), (now, payload()))
    job.run(feed.consumer)
    feed.send((now, payload(time=NOON)))
    job.run(feed.consumer)
    assert rows_of(job.read()) == [(NOON, "Consult", 2), (now, "Consult", 1)]
    reasons_df = read_batches(job.set_aside).select("topic_offset", "reason")
    assert dict(reasons_df.collect()) == {2: "future", 3: "late", 4: "untimed"}


def test_late_message_merges_two_open_visits(warehouse, feed):
    def send_and_process(arrival_time, patient_id, event_time):
        feed.send((arrival_time, payload(patient_id, time=event_time)))
        job.run(feed.consumer)

    job = windows.LiveVisits(warehouse)
    end_time = NOON + 2 * DAY
    send_and_process(NOON, "p", NOON)
    send_and_process(end_time, "p", end_time)
    assert rows_of(job.read_with_open()) == [
        ("p", NOON, NOON, 1),
        ("p", end_time, end_time, 1),
    ]
    send_and_process(end_time, "p", NOON + DAY)
    assert job.read().isEmpty()
    send_and_process(end_time + 3 * DAY, "q", end_time + 3 * DAY)
    assert rows_of(job.read()) == [("p", NOON, end_time, 3)]


def test_pending_lab_tests_persist_across_restarts_and_alert_once(
    warehouse, feed, crash_after
):
    def create_message(arrival_time, patient_id, action):
        return arrival_time, payload(patient_id, action)

    job = alerts.OverdueLabResults(warehouse)
    deadline = NOON + 4 * HOUR
    feed.send(create_message(NOON, "at once", "Lab result"))
    job.run(feed.consumer)
    lab_tests = [
        create_message(NOON, patient_id, "Blood test")
        for patient_id in ("at once", "in time", "too late", None)
    ]
    feed.send(*lab_tests, (deadline, b"tick"))
    job.run(feed.consumer)
    assert job.read().isEmpty()

    feed.send(
        create_message(deadline, "in time", "Lab result"),
        create_message(deadline + TICK, "too late", "Lab result"),
    )
    crash_after(job, Table, "replace_partition")
    crash_after(job, Snapshot, "publish")
    job.run(feed.consumer)
    assert rows_of(job.read()) == [(0, 3, "too late", deadline)]
    assert job.watch_list.read().filter("action = 'Blood test'").isEmpty()


def test_lab_result_join_scans_inputs_once_without_count(
    spark, warehouse, feed, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    count_calls = []
    original_join = alerts.asof_join
    original_count = dataframe_cls.count

    def join_and_explain(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        joined_df.explain()
        return joined_df

    monkeypatch.setattr(alerts, "asof_join", join_and_explain)
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: count_calls.append(df) or original_count(df)
    )
    feed.send(payload(action="Blood test"), payload(action="Lab result"))
    alerts.OverdueLabResults(warehouse).run(feed.consumer)
    plan = capsys.readouterr().out
    assert plan.count("InMemoryTableScan") == plan.count("FileScan parquet") == 1
    assert not count_calls


@pytest.mark.usefixtures("as_if_large")
def test_alerts_handle_empty_batches_invalid_messages_and_shared_patient_id(
    spark, warehouse, feed
):
    job = alerts.OverdueLabResults(warehouse)
    deadline = NOON + 4 * HOUR
    feed.send(payload("skipped", "Blood test"))
    job.run(replace(feed.consumer, start="latest"))
    feed.send()
    job.run(feed.consumer)

    resent = payload("resent", "Blood test")
    # These payloads are synthetic; the last two are intentionally malformed.
    invalid_payloads = [
        payload(None, "Blood test"),
        payload("", "Blood test"),
        None,
        b"",
        resent[:-1],
        b"\xff",
    ]
    feed.send(
        resent, resent, *invalid_payloads, *[payload("shared", "Blood test")] * 40
    )
    duplicate_df = create_messages_df(
        spark, [(NOON, payload("twice", "Blood test"))], first_offset=900
    )
    feed.topic.deliver(duplicate_df.union(duplicate_df))
    job.run(feed.consumer)
    feed.send(
        *[(deadline, payload("shared", "Lab result"))] * 40,
        (deadline, payload(None, "Lab result")),
    )
    job.run(feed.consumer)
    assert job.read().isEmpty()

    feed.send((deadline + TICK, None))
    job.run(feed.consumer)
    expected_alerts = [
        (0, 1, "resent", deadline),
        (0, 2, "resent", deadline),
        (0, 900, "twice", deadline),
    ]
    assert rows_of(job.read()) == expected_alerts
    assert job.watch_list.read().isEmpty() and read_batches(job.set_aside).isEmpty()


def test_alerts_filter_irrelevant_payloads_before_parsing(warehouse, feed, monkeypatch):
    original_parse = alerts.parse_messages
    parser_inputs = []
    captured_rows = []

    def capture_and_parse(messages_df, *fields):
        parser_inputs.append(messages_df)
        return original_parse(messages_df, *fields)

    monkeypatch.setattr(alerts, "parse_messages", capture_and_parse)
    lab_test = payload(action="Blood test")
    lab_result = payload(action="Lab result")
    feed.send(lab_test, lab_result, payload(action="Consult"))
    alerts.OverdueLabResults(warehouse).run(feed.consumer)
    writer = parser_inputs[0].writeStream.foreachBatch(
        lambda batch_df, _: captured_rows.extend(batch_df.collect())
    )
    feed.consumer.run({"parser_input": writer})
    assert [row.payload for row in captured_rows] == [lab_test, lab_result, None]


def test_alerts_match_escaped_actions_and_ignore_action_names_in_other_fields(
    warehouse, feed
):
    job = alerts.OverdueLabResults(warehouse)
    deadline = NOON + 4 * HOUR
    # These messages are synthetic test data.
    feed.send(
        rb'{"Patient": "escaped", "action": "Blood\u0020test"}',
        payload("escaped", "Consult", resource="Lab result"),
        payload("answered", "Blood test"),
        rb'{"patient": "answered", "action": "Lab\u0020result"}',
        payload("mentioned", "Consult", resource="Blood test"),
        (deadline + TICK, payload()),
    )
    job.run(feed.consumer)
    assert rows_of(job.read()) == [(0, 0, "escaped", deadline)]


@pytest.mark.parametrize(("merge", "expected"), [(None, 5), ({"n": "sum(n)"}, 15)])
def test_upserts_are_idempotent_across_compactions(spark, warehouse, merge, expected):
    sink = UpsertSink(warehouse, "totals", ["key"], merge, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        rows = [(None, batch_id + 1), (f"k{batch_id}", 7)]
        sink.upsert(create_small_dataframe(spark, rows, "key string, n long"), batch_id)
    actual = dict(spark.table(sink.view.name).collect())
    assert actual == {None: expected} | {f"k{batch_id}": 7 for batch_id in range(5)}
    assert sink.changes.count() == 8


def test_compaction_recovers_from_crash_before_catalog_update(
    spark, warehouse, monkeypatch
):
    sink = UpsertSink(warehouse, "totals", ["key"], {"n": "sum(n)"}, compact_every=1)
    batch_df = create_small_dataframe(spark, [("k", 1)], "key string, n long")
    original_write_json = Folder.write_json

    def write_then_fail(*args):
        original_write_json(*args)
        raise RuntimeError("made-up crash")

    sink.upsert(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(Folder, "write_json", write_then_fail)
        sink.upsert(batch_df, 1)
    sink.upsert(batch_df, 1)
    assert sink.read().collect() == [("k", 2)]


def test_compaction_rewrites_only_changed_date_partitions(
    spark, warehouse, monkeypatch
):
    sink = UpsertSink(
        warehouse, "days", ["time"], {"n": "sum(n)"}, "time", compact_every=1
    )

    def upsert_batch(batch_id, day_offset):
        batch_df = create_small_dataframe(
            spark, [(NOON + day_offset * DAY, 1)], "time timestamp_ntz, n long"
        )
        sink.upsert(batch_df, batch_id)

    def simulate_crash(*args):
        raise RuntimeError("made-up crash")

    upsert_batch(0, 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(Snapshot, "publish", simulate_crash)
        upsert_batch(1, 1)
    assert rows_of(sink.read()) == [(NOON, 1), (NOON + DAY, 1)]
    for batch_id, day_offset in ((1, 1), (1, 1), (2, 0)):
        upsert_batch(batch_id, day_offset)
        assert sink.base.notes()["rows"] == 1
    assert rows_of(sink.read()) == [(NOON, 2), (NOON + DAY, 1)]


@pytest.mark.parametrize(
    "kind",
    [
        landing.EventLanding,
        landing.LivePatientSummary,
        counts.ActionCounts,
        alerts.OverdueLabResults,
        windows.LiveVisits,
    ],
)
def test_new_checkpoint_cannot_overwrite_existing_batch(
    warehouse, feed, tmp_path, kind
):
    job = kind(warehouse)
    feed.send(payload(action="Blood test", time=NOON), (NOON + 9 * DAY, b"tick"))
    job.run(feed.consumer)
    original_rows = rows_of(job.read())
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.run(
            replace(feed.consumer, checkpoint=str(tmp_path / "other"), start="latest")
        )
    assert rows_of(job.read()) == original_rows != []


def send_out_of_order_messages(feed, job):
    """Process on-time messages: two (one in 2099), then three from a partition lagging 8 hours."""
    outlier_time = datetime(2099, 1, 1)
    leading_time = NOON + 8 * HOUR
    for partition, arrival_times in enumerate(
        [[leading_time, outlier_time], [NOON] * 3]
    ):
        feed.send(
            *((ts, payload(time=ts)) for ts in arrival_times), partition=partition
        )
        job.run(feed.consumer)
    return outlier_time, leading_time


def test_hourly_counts_include_out_of_order_messages(warehouse, feed):
    job = windows.HourlyActionCounts(warehouse)
    outlier_time, leading_time = send_out_of_order_messages(feed, job)
    assert dict(job.read().drop("action").collect()) == {
        NOON: 3,
        leading_time: 1,
        outlier_time: 1,
    }
    assert read_batches(job.set_aside).isEmpty()


def test_resource_windows_include_out_of_order_messages(warehouse, feed):
    job = windows.ResourceLoad(warehouse)
    send_out_of_order_messages(feed, job)
    assert set(rows_of(job.read())) == {
        ("Desk", NOON - n * HOUR / 4, 3) for n in range(4)
    }


def test_visits_tolerate_outlier_timestamps_and_quarantine_late_messages(
    warehouse, feed
):
    job = windows.LiveVisits(warehouse)
    outlier_time, leading_time = send_out_of_order_messages(feed, job)
    feed.send((NOON - 5 * DAY, payload(time=NOON - 5 * DAY)), partition=2)
    job.run(feed.consumer)
    assert rows_of(job.read_with_open()) == [
        ("p", NOON, leading_time, 4),
        ("p", outlier_time, outlier_time, 1),
    ]
    assert [row.topic_offset for row in read_batches(job.set_aside).collect()] == [5]


def test_alerts_wait_for_slowest_partition_until_idle_timeout(
    warehouse, feed, monkeypatch
):
    job = alerts.OverdueLabResults(warehouse)
    feed.send(
        *(payload(patient_id, "Blood test") for patient_id in ("answered", "overdue")),
        partition=1,
    )
    job.run(feed.consumer)
    feed.send((NOON + 8 * HOUR, b"tick"))
    job.run(feed.consumer)
    feed.send((NOON + HOUR, payload("answered", "Lab result")), partition=1)
    job.run(feed.consumer)
    assert job.read().isEmpty()

    monkeypatch.setattr(progress, "IDLE_AFTER", NO_LAG)
    feed.send((NOON - DAY, payload("behind", "Blood test")), (NOON + 9 * HOUR, b"tick"))
    job.run(feed.consumer)
    assert [row.patient_id for row in job.read().collect()] == ["overdue"]
    assert [row.patient_id for row in read_batches(job.set_aside).collect()] == [
        "behind"
    ]


def test_default_lag_tolerates_out_of_order_lab_result(warehouse, feed):
    job = alerts.OverdueLabResults(warehouse)
    deadline = NOON + 4 * HOUR
    consumer = Consumer(feed.topic, feed.consumer.checkpoint, drain=True)
    feed.send(payload(action="Blood test"), (deadline + HOUR / 1_800, b"tick"))
    job.run(consumer)
    feed.send((deadline, payload(action="Lab result")), (deadline + DAY, b"tick"))
    job.run(consumer)
    assert job.read().isEmpty()


def test_data_loss_raises_in_strict_mode_and_warns_otherwise(warehouse, feed, caplog):
    job = counts.ActionCounts(warehouse)
    strict_consumer = replace(feed.consumer, fail_on_data_loss=True)
    consumed_segment = feed.send(payload())
    job.run(strict_consumer)
    shutil.rmtree(consumed_segment)
    job.run(strict_consumer)

    shutil.rmtree(feed.send(payload(action="expired")))
    feed.send(payload())
    with pytest.raises(DataLossError):
        job.run(strict_consumer)
    job.run(feed.consumer)
    assert "expired unread" in caplog.text
    job.run(strict_consumer)
    assert job.read().collect() == [("Consult", 2)]


def test_csv_to_stream_counts_resumes_after_restart(spark, small_dir, monkeypatch):
    totals, original_run = [], counts.ActionCounts.run

    def run_and_capture_total(job, consumer):
        original_run(job, consumer)
        totals.append(sum(count for _, count in job.read().collect()))

    monkeypatch.setattr(counts.ActionCounts, "run", run_and_capture_total)
    queries.csv_to_stream_counts(spark, small_dir)
    assert len(totals) == 2 and 0 < totals[0] < totals[1]

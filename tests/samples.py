"""Sample tables for tests. All patients, notes and corrupted payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardflow.session import create_small_dataframe
from wardflow.sources.topic import MESSAGE_DDL

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
NOON = datetime(2024, 6, 3, 12)
# This local time does not exist in New York because of the spring DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
WALK_IN_PATIENT_ID = "walk-in"
CSV_HEADER = "patient, action, org:resource, DateTime, note"

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_EVENT_LOG_FIELDS = {"patient": _TEXT, "action_name": _TEXT, "org_resource": _TEXT}
SCHEMAS = {
    "raw_patient_events": {**_EVENT_LOG_FIELDS, "date_time": _TIME},
    "raw_event_loads": {
        "loaded_on": pa.date32(),
        **_EVENT_LOG_FIELDS,
        "date_time_text": _TEXT,
        "note": _TEXT,
    },
    "treatment_csv": {"file_id": _LONG, "record_no": _LONG, "record_text": _TEXT},
    "treatment_uploads": {"upload_id": _LONG, "file_name": _TEXT, "file_text": _TEXT},
    "pathway_events": {
        "pathway_id": _LONG,
        "patient": _TEXT,
        "action_name": _TEXT,
        "date_time": _TIME,
    },
    "patient_topic": {
        "topic_partition": _LONG,
        "topic_offset": _LONG,
        "broker_time": _TIME,
        "payload": pa.binary(),
    },
}

_TREATMENT_PATHS = (
    ("Consult", "Blood test", "Lab result"),
    ("Consult", "Admission", "Blood test", "Surgery", "Discharge"),
    ("Admission", "Discharge"),
)
# The last two labels sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_LABELS = (
    None,
    "",
    " Consult",
    "CONSULT",
    "Unknown",
    "NA",
    'a, "b"',
    "Ａ",
    "\U0001f600",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    " ",
    "pending",
    "2024-02-30 10:15:00",
    "1/7/2025 9:05",
    " 2025/01/03 ",
)


def create_events_df(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame of staged events from (patient, action, resource, time) rows."""
    schema = "patient_id string, event_name string, resource string, event_datetime timestamp_ntz"
    return create_small_dataframe(spark, rows, schema)


def create_loads_df(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame of consultation loads from (loaded_on, patient, date_time_text) rows."""
    base_schema = "loaded_on date, patient string, date_time_text string"
    rows = [(*row, "Consult", "Desk") for row in rows]
    return create_small_dataframe(
        spark, rows, f"{base_schema}, action_name string, org_resource string"
    )


def create_messages_df(
    spark: SparkSession,
    rows: Iterable[tuple[datetime, bytes | None]],
    first_offset: int = 0,
) -> DataFrame:
    """Create a DataFrame of messages in topic partition 0 from (broker_time, payload) rows."""
    rows_with_offsets = [
        (0, offset, *row) for offset, row in enumerate(rows, first_offset)
    ]
    return create_small_dataframe(spark, rows_with_offsets, MESSAGE_DDL)


def payload(
    patient: Any = "p",
    action: Any = "Consult",
    resource: Any = "Desk",
    time: Any = None,
) -> bytes:
    """Encode an event as a JSON payload in the producer's format."""
    fields = {
        "patient": patient,
        "action": action,
        "org:resource": resource,
        "DateTime": time,
    }
    return json.dumps(fields, default=str).encode()


def make_path_events(
    patient: str, actions: Iterable[str], start: datetime = NOON
) -> list[tuple]:
    """Return one event per action for a patient, spaced one minute apart."""
    return [
        (patient, a, "Desk", start + timedelta(minutes=n))
        for n, a in enumerate(actions)
    ]


def write_tables(data_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with nulls, ties, duplicates, boundary timestamps and one hot patient ID."""
    rng = random.Random(7)
    events = _make_edge_case_events(rng)
    return write_tables(
        data_dir,
        raw_patient_events=events,
        raw_event_loads=_make_edge_case_loads(rng, events),
        treatment_csv=_make_edge_case_export(rng, events),
        treatment_uploads=[
            (n, "site.csv", text) for n, text in enumerate(_EDGE_CASE_UPLOADS)
        ],
        patient_topic=_make_edge_case_messages(rng, events),
    )


def _maybe_corrupt_label(rng: random.Random, label: str) -> str | None:
    return rng.choice(_EDGE_CASE_LABELS) if rng.random() < 0.1 else label


def _make_edge_case_events(rng: random.Random) -> list[tuple]:
    waits = (timedelta(0), TICK, HOUR - TICK, HOUR, HOUR, 4 * HOUR, DAY, DAY + TICK)
    events = []
    for patient in (
        [f"p{n}" for n in range(60)]
        + [WALK_IN_PATIENT_ID] * 25
        + [None, "", " p1", "P1"]
    ):
        time, ward = datetime(2024, 1, 1) + rng.randrange(
            330 * 24
        ) * HOUR, rng.randrange(12)
        for _ in range(rng.randint(1, 3)):
            for action in rng.choice(_TREATMENT_PATHS):
                resource = rng.choice(
                    [f"Nurse {ward}", f"Doctor {ward}", f"Bed {ward}", "Lab"]
                )
                event = (
                    patient,
                    _maybe_corrupt_label(rng, action),
                    _maybe_corrupt_label(rng, resource),
                    time,
                )
                events += [event] * rng.choice([1, 1, 1, 1, 2])
                time += rng.choice(waits)
            time += rng.choice([3 * DAY, 29 * DAY, 30 * DAY])
    events += [
        (WALK_IN_PATIENT_ID, "Surgery", "Lab", datetime(2024, 11, 3, 1, 30))
    ] * 150
    events += make_path_events("long a", ["Consult"] * 120 + ["Surgery", "Consult"])
    events += make_path_events("long b", ["Consult"] * 120 + ["Surgery", "Consult"])
    events += make_path_events("long c", ["Consult"] * 121 + ["Surgery"])
    edge_case_times = (
        None,
        DST_GAP_TIME,
        datetime(1969, 12, 31, 1),
        datetime(1970, 1, 1, 23),
    )
    events += [
        (patient_id, "Consult", "Lab", time)
        for time in edge_case_times
        for patient_id in ("p2", "stray", None)
    ]
    events += [
        ("p3", "Consult", "Lab", datetime(2099, 12, 31)),
        (None, None, None, None),
    ]
    events += [("untimed", "Isolation", "Idle", None), ("p2", "Isolation", None, NOON)]
    events += [
        (f"p{n + offset}", "Consult", f"Room {n}", NOON)
        for n in (2, 3, 4)
        for offset in (0, 1)
    ]
    rng.shuffle(events)
    return events


def _make_edge_case_loads(rng: random.Random, events: Sequence[tuple]) -> list[tuple]:
    candidate_events = [
        *rng.sample(events, 30),
        *make_path_events("new", _TREATMENT_PATHS[1], datetime(2025, 1, 8)),
    ]
    rows = []
    for day, is_clean in ((1, False), (8, True), (15, False)):
        for *labels, time in rng.choices(candidate_events, k=60):
            text = time and time.isoformat(sep=rng.choice(" T"))
            if not is_clean and rng.random() < 0.3:
                text = rng.choice(_EDGE_CASE_TIMESTAMPS)
            rows.append((date(2025, 1, day), *labels, text, None))
    return rows


def _make_edge_case_export(rng: random.Random, events: Sequence[tuple]) -> list[tuple]:
    def to_csv_record(*fields: Any) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerow(fields)
        return buffer.getvalue().removesuffix("\n")

    notes = (
        None,
        "n/a",
        " NA",
        'said "no", twice',
        "first\nsecond, third",
        "a\n\nb",
        "x" * 20_000,
    )
    events_without_quotes = [
        event
        for event in events
        if not any('"' in (label or "") for label in event[:3])
    ]
    records = [
        to_csv_record(*event, rng.choice(notes))
        for event in rng.sample(events_without_quotes, 80)
    ]
    records += [
        to_csv_record("p1", "Consult", "Desk", text, None)
        for text in _EDGE_CASE_TIMESTAMPS
    ]
    records += [
        "",
        "  ",
        "p1",
        "p1,Consult",
        ",,,,",
        '"","Scan, head",NULL,NaN,',
        "a,b,c,,e,",
    ]
    rng.shuffle(records)
    files = [[CSV_HEADER, *records[:70]], [CSV_HEADER, *records[70:]], [CSV_HEADER]]
    return [
        (file_id, record_no, text)
        for file_id, texts in enumerate(files)
        for record_no, text in enumerate(texts)
    ]


_EDGE_CASE_UPLOADS = (
    "",
    "\ufeff",
    "patient,action,org:resource,DateTime",
    "\ufeffpatient, action, org:resource, DateTime\r\n007, Consult,,2024-01-02\r\n\r\n8,NA\r\n",
    '\nDateTime,PATIENT ,"a, b",org:resource,Action\n2024-01-02T10:00Z,p,"x\r\n""y""",R,"C,D",cut',
    "patient,Patient,action,org:resource,DateTime\np,q,Consult,Desk,2024-02-30\n",
    "patient,activity,,bed,dose,urgent,due\np,x, ,-3,1e3,TRUE,2024-01-01\nq,,,+4, 2.5 ,false,\n",
    f'patient,action,org:resource,DateTime\n{"9" * 19},"{"ab, " * 9000}",1.,2024-01-01 24:00\n',
)


def _make_edge_case_messages(
    rng: random.Random, events: Sequence[tuple]
) -> list[tuple]:
    delays = (
        timedelta(0),
        timedelta(seconds=60),
        HOUR,
        HOUR,
        DAY,
        DAY + TICK,
        9 * DAY,
        -TICK,
    )
    autumn_events = [
        e
        for e in events
        if e[3] and datetime(2024, 9, 1) < e[3] < datetime(2024, 11, 20)
    ]
    messages = [
        (event[3] + rng.choice(delays), payload(*event)) for event in autumn_events
    ]
    edge_case_payloads = (
        None,
        b"",
        b"heartbeat",
        b"{}",
        b"null",
        b'{"patient": "p1", "action": "Cons',
        b'{"patient": "p1"} trailing',
        b'[{"patient": "p1"}]',
        b'{"patient": "p1", "action": "caf\xe9"}',
        b'{"patient": "", "Patient": "p4", " action": "Consult"}',
        payload(0, float("nan"), {"name": "Desk"}, "pending"),
    )
    messages += [
        (datetime(2024, 10, day), body)
        for day in (1, 31)
        for body in edge_case_payloads
    ]
    latest_offsets = {0: 5_000_000_000, 1: 17, 2: 900}
    rows = []
    for broker_time, body in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 1, 2])
        latest_offsets[partition] += rng.choice([1, 1, 1, 2, 40])
        rows.append((partition, latest_offsets[partition], broker_time, body))
    return rows

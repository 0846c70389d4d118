"""Tests for timestamp parsing and arithmetic, column names, CSV parsing and message payloads."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, struct, timestamp_micros, transform

from tests.samples import DAY, HOUR, NOON, DST_GAP_TIME, create_messages_df
from wardflow.functions import clock, csv_text, names
from wardflow.functions.labels import normalize_label
from wardflow.functions.time_text import to_event_time
from wardflow.operators import messages
from wardflow.session import session_settings, create_small_dataframe

VALID_TIMESTAMPS = {
    "2025-01-17 09:40:05": datetime(2025, 1, 17, 9, 40, 5),
    "  2025-01-17T9:40 ": datetime(2025, 1, 17, 9, 40),
    "2025/01/17 09:40:05.25": datetime(2025, 1, 17, 9, 40, 5, 250_000),
    "1/7/2025 23:59:59.999999-05:00": datetime(2025, 1, 7, 23, 59, 59, 999_999),
    "2025-01-17T09:40:05Z": datetime(2025, 1, 17, 9, 40, 5),
    "2025-01-17 09:40+09:00": datetime(2025, 1, 17, 9, 40),
    "02/29/2024": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": DST_GAP_TIME,
    None: None,
}
INVALID_TIMESTAMPS = (
    "",
    " ",
    "pending",
    "2025",
    "2025-1-7",
    "17.01.2025 09:40",
    "24/12/2024 7:05",
    "2023-02-29",
    "0000-01-01",
    "2025-01-17Z",
    "2025-01-17 09",
    "2025-01-17 24:00:00",
    "2025-01-17 09:40:60",
    "2025-01-17 09:40:05.1234567",
    "2025-01-17  09:40",
    "2025-01-17 09:40:05\n",
    "\t2025-01-17",
    "２０２５-01-17",
)


def evaluate_column(spark, column, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(column).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_is_consistent_across_ansi_modes(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        timestamps = evaluate_column(
            spark, to_event_time("value"), [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        )
    assert dict(
        zip([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS], timestamps)
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_custom_timestamp_formats_extend_defaults(spark):
    event_time = to_event_time("value", formats=["dd.MM.yyyy HH:mm", "yyyyMMdd'T'HH"])
    texts = ["10.03.2024 02:30", "20240603T12", "2024-06-03 12:00", "soon"]
    assert evaluate_column(spark, event_time, texts) == [DST_GAP_TIME, NOON, NOON, None]


def test_strict_parsing_rejects_invalid_timestamps_but_allows_null(spark):
    event_time = to_event_time("value", strict=True)
    assert evaluate_column(spark, event_time, [None, "2024-06-03 12:00"]) == [
        None,
        NOON,
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable event time: pending"):
        evaluate_column(spark, event_time, ["pending"])


def test_timestamp_arithmetic_ignores_session_timezone(spark):
    value = col("value")
    derived_fields = struct(
        clock.hours_between(value - lit(HOUR), value + lit(HOUR)).alias("hours"),
        clock.to_utc_ntz(timestamp_micros(clock.to_epoch_micros(value))).alias(
            "round_trip"
        ),
        clock.from_epoch_micros(clock.period_start_micros(value, DAY)).alias(
            "midnight"
        ),
        clock.truncate_to_month(value).alias("month"),
    )
    timestamps = [DST_GAP_TIME, datetime(2024, 11, 3, 1, 30), datetime(1969, 12, 31, 5)]
    assert evaluate_column(spark, derived_fields, timestamps, "timestamp_ntz") == [
        {
            "hours": 2.0,
            "round_trip": timestamp,
            "midnight": timestamp.replace(hour=0, minute=0),
            "month": date(timestamp.year, timestamp.month, 1),
        }
        for timestamp in timestamps
    ]


def test_normalize_label_changes_only_spaces_and_ascii_case(spark):
    labels = ["  Lab   RESULT ", "Lab\tresult", "ÉCHO"]
    assert evaluate_column(spark, normalize_label("value"), labels) == [
        "lab result",
        "lab\tresult",
        "Écho",
    ]


def test_find_column_ignores_padding_and_case():
    assert names.find_column(["Patient ", " action"], ["patient"]) == "Patient "
    for columns in (["patient", "Patient"], ["person"]):
        with pytest.raises(ValueError, match="exactly one"):
            names.find_column(columns, ["patient"])


def test_trim_column_names_preserves_values_and_rejects_collisions(spark):
    df = create_small_dataframe(
        spark, [(" p", " x ")], "Patient string, ` org:resource ` string"
    )
    trimmed_df = names.trim_column_names(df)
    assert trimmed_df.first().asDict() == {"Patient": " p", "org:resource": " x "}
    with pytest.raises(ValueError, match="collide"):
        names.trim_column_names(df.toDF("a", " a"))


def test_csv_text_splits_into_records_and_fields(spark):
    def parse_fields(record):
        return transform(csv_text.split_fields(record), csv_text.unquote)

    long_value = 'a,"\n' * 50_000
    text = '\ufeffa, b,\r\n\r\n"x,""y""\r\nz","",5" nail\n \n'
    text += '"' + long_value.replace('"', '""') + '"'
    (records,) = evaluate_column(
        spark, transform(csv_text.split_records(col("value")), parse_fields), [text]
    )
    assert records == [["a", " b", ""], ['x,"y"\r\nz', "", '5" nail'], [long_value]]


def parse_with_spark(spark, payloads, *fields):
    df = create_messages_df(spark, [(NOON, body) for body in payloads])
    rows = messages.parse_messages(df).orderBy("topic_offset").select(*fields).collect()
    return [tuple(row) for row in rows]


def test_message_keys_match_exactly_and_values_parse_as_strings(spark):
    payloads = [
        b'{"patient": "p", "Patient": "P", "action": "", "extra": [1]}',
        b' {"patient": 7, " action": "Consult", "ACTION": "Consult"}\n',
        b'{"patient": {"id": 1}, "Patient": true, "action": NaN}',
        b'{"patient": "first", "patient": "last", "action": "caf\\u00e9"}',
        b"{}",
    ]
    assert parse_with_spark(
        spark, payloads, "patient", "patient_alt", "action", "well_formed"
    ) == [
        ("p", "P", "", True),
        ("7", None, None, True),
        ('{"id":1}', "true", '"NaN"', True),
        ("last", None, "café", True),
        (None, None, None, True),
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    values = [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.5",
        "1e999",
        "9" * 30,
        '[1.0,{"2":-3E+2}]',
    ]
    payloads = [
        f'{{"note": "\\"1.0, INF", "n": 2, "action": {v} }}'.encode() for v in values
    ]
    assert parse_with_spark(spark, payloads, "action") == [(value,) for value in values]
    assert parse_with_spark(spark, [b'{"action": "Infinity, 1.50]"}'], "action") == [
        ("Infinity, 1.50]",)
    ]


def test_malformed_or_non_object_payloads_yield_null_fields(spark):
    # These payloads are deliberately corrupted for this test.
    payloads = [
        None,
        b"",
        b"null",
        b"5",
        b"not json",
        b'{"action": "a"',
        b'{"action": "a",}',
        b"{'action': 'a'}",
        b'[{"action": "a"}]',
        b'{"action": "a"} more',
        b'{"action": "a"}]',
        b'{"action": "a"},{"action": "b"}',
        b'{"action": "a"},{}]',
        b'{"action": "a", "note": "\xff"}',
        b'{"action":Infinity}',
        b'{"action":+INF}',
        b'{"action": "a", "note": [1, -Infinity]}',
        b'{"action":"x"},{"wardflow:end":""}]} junk',
        b'{"action": 01}',
        b'{"action": 1.}',
        b'{"action": "a", 1: 2}',
    ]
    assert parse_with_spark(spark, payloads, "action", "well_formed") == [
        (None, False)
    ] * len(payloads)


def parse_with_python(payload):
    """Parse a JSON object, keeping numbers as strings. Return None if invalid or not an object."""
    try:
        parsed = json.loads(
            payload,
            parse_int=str,
            parse_float=str,
            parse_constant={"NaN": '"NaN"'}.__getitem__,
        )
    except (ValueError, KeyError):
        return None
    return parsed if isinstance(parsed, dict) else None


def test_spark_parser_matches_python_on_fuzzed_payloads(spark):
    # Synthetic payloads, deliberately corrupted below for this test.
    seed_payloads = [
        '{"patient": "p", "action": "a"}',
        '{"action":"é\\",}","note":"b"}',
        '{"action": 1.50, "note": {"n": [-0, "x"]}}',
        ' {"note": null, "action": NaN }\n',
        "{ }",
    ]
    insertions = [*'{}[]",:\\ \n\x0b0-.e', "", '"}', '",', "Infinity", ',"action":2e1']
    rng, payloads = random.Random(0), []
    for text in rng.choices(seed_payloads, k=4_000):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(insertions) + text[pos + rng.randint(0, 1) :]
        payloads.append(text)
    actual = parse_with_spark(
        spark, [text.encode() for text in payloads], "action", "well_formed"
    )
    for text, (action, well_formed) in zip(payloads, actual, strict=True):
        expected = parse_with_python(text)
        assert well_formed == (expected is not None), text
        if isinstance(expected_action := (expected or {}).get("action"), str | None):
            assert action == expected_action, text


def test_labels_fall_back_only_on_null_or_empty_values(spark):
    payloads = [
        b'{"patient": "", "Patient": "P", " action": " "}',
        b'{"patient": 0}',
        b"?",
    ]
    labelled_df = messages.label_messages(
        create_messages_df(spark, [(NOON, p) for p in payloads])
    )
    labels = (
        labelled_df.orderBy("topic_offset")
        .select("patient_label", "action_label")
        .collect()
    )
    assert labels == [("P", " "), ("0", "Unknown"), ("Unknown", "Unknown")]


def test_payloads_are_json_with_trimmed_keys_and_explicit_nulls(spark):
    df = create_small_dataframe(
        spark, [('재활 "a"\n', None)], "patient string, ` org.resource` string"
    )
    body = messages.to_payloads(df).first().payload
    assert json.loads(body.decode()) == {"patient": '재활 "a"\n', "org.resource": None}

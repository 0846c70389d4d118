"""Round-trip fuzz tests for every format, using synthetic edge-case text."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, transform

from tests.comparing import rows_of
from tests.samples import CSV_HEADER, NOON, create_messages_df
from wardflow.functions import csv_text
from wardflow.operators.messages import parse_messages
from wardflow.session import create_small_dataframe
from wardflow.sources.csv_files import read_csv_lines, read_csv_records
from wardflow.streaming.producer import publish_csv, create_scratch_consumer

TEXT_FRAGMENTS = (*'aaa ,,""\n\r\t\\#\'{}é\0\xa0\u2028\U0001f600', "\r\n", "NA", "null")


def make_random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 8])))


def format_csv_field(rng, value):
    needs_quotes = any(char in value for char in ',"\r\n') or rng.random() < 0.2
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value


@pytest.fixture(scope="module")
def table():
    """Return random records of two to seven fields and their CSV serialization."""
    rng = random.Random(21)
    records = [
        [make_random_text(rng) for _ in range(rng.randint(2, 7))] for _ in range(3_000)
    ]
    lines = [
        ",".join(format_csv_field(rng, value) for value in record) for record in records
    ]
    return records, "".join(f"{line}\n" for line in lines)


def loaded(record):
    fields = (record + [""] * 5)[:5]
    return tuple(
        None if value in ("", *csv_text.MISSING_TOKENS) else value for value in fields
    )


def test_csv_text_column_round_trip(spark, table):
    records, text = table
    text_df = create_small_dataframe(spark, [(text,)], "text string")
    records_df = text_df.select(
        explode(csv_text.split_records(col("text"))).alias("record")
    )
    fields = transform(csv_text.split_fields(col("record")), csv_text.unquote)
    assert [values for (values,) in records_df.select(fields).collect()] == records


def test_csv_file_round_trip_through_reader_and_topic(spark, table, tmp_path):
    records, text = table
    path = tmp_path / "export.csv"
    path.write_bytes(f"{CSV_HEADER}\n{text}".encode())
    expected = Counter(map(loaded, records))
    assert Counter(rows_of(read_csv_records(spark, str(path)))) == expected

    topic, _ = create_scratch_consumer(spark)
    publish_csv(str(path), topic)
    published = [
        json.loads(message.payload.decode()) for message in topic.read().collect()
    ]
    assert Counter(tuple(fields.values()) for fields in published) == expected


def test_read_csv_lines_treats_embedded_quotes_as_literals(spark, table, tmp_path):
    def sanitize_field(value):
        return value.translate(dict.fromkeys(map(ord, ",\r\n"))).lstrip('"')

    records = [[sanitize_field(value) for value in record] for record in table[0]]
    path = tmp_path / "export.csv"
    path.write_bytes("\n".join([CSV_HEADER, *map(",".join, records)]).encode())
    expected = Counter(
        tuple(value or None for value in (row + [""] * 5)[:5]) for row in records
    )
    assert Counter(rows_of(read_csv_lines(spark, str(path)))) == expected


def test_malformed_payload_parsing_matches_python_json(spark):
    def make_fuzzed_payload(rng):
        payload = json.dumps(
            {"action": make_random_text(rng), "note": [1]}, ensure_ascii=False
        ).encode()
        offset = rng.randrange(len(payload) + 1)
        inserted_bytes = rng.choice(
            [b"", b"", b" ", b",", b"}", b"]", b'"', b"\\", b"\xc3", b"{}"]
        )
        return (
            payload[:offset]
            + inserted_bytes
            + payload[offset + rng.choice([0, 0, 1, 99]) :]
        )

    def parse_with_python(payload):
        try:
            value = json.loads(payload.decode())
        except ValueError:
            return False, None
        return (True, value.get("action")) if isinstance(value, dict) else (False, None)

    rng = random.Random(22)
    payloads = [make_fuzzed_payload(rng) for _ in range(5_000)]
    parsed_df = parse_messages(
        create_messages_df(spark, [(NOON, payload) for payload in payloads]), "action"
    )
    actual = {row.payload: (row.well_formed, row.action) for row in parsed_df.collect()}
    assert actual == {payload: parse_with_python(payload) for payload in payloads}

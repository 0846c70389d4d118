"""End-to-end CLI tests, from CSV input to stored results."""

import json
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import wardflow
from tests.samples import CSV_HEADER
from wardflow.cli import main
from wardflow.reports import PREDICTIONS, REPORTS

LONG_ACTION = "Consultation about a matter with a very long name"


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        f"{CSV_HEADER}\np1,{LONG_ACTION},Desk,03.06.2024,\np1,NA,Desk,2024-06-04,\n"
    )
    return str(path)


@pytest.fixture
def layers(spark, tmp_path):
    """Return the mart schema name and the CLI arguments that select this test's isolated schemas."""
    raw_schema, staging_schema, mart_schema = (
        f"{tmp_path.name}_{layer}" for layer in ("raw", "stg", "mart")
    )
    return mart_schema, [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schemas",
        raw_schema,
        staging_schema,
        mart_schema,
    ]


def test_ingestion_commands_quarantine_invalid_input(spark, odd_dir, layers):
    mart_schema, warehouse_args = layers
    raw_schema = mart_schema.removesuffix("mart") + "raw"
    assert (
        main(["land-uploads", f"{odd_dir}/treatment_uploads.parquet", *warehouse_args])
        == 0
    )
    assert spark.table(f"{raw_schema}.refused_uploads").count() == 4
    assert (
        main(["quarantine", f"{odd_dir}/treatment_csv.parquet", *warehouse_args]) == 0
    )
    assert spark.table(f"{raw_schema}.quarantined_records").count() == 6


def test_streaming_commands(spark, export, layers, tmp_path):
    mart_schema, warehouse_args = layers
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    consumer_args = [
        *topic_args,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--drain",
    ]
    assert main(["publish", str(tmp_path / "missing.csv"), *topic_args]) == 1
    assert main(["publish", export, *topic_args]) == 0
    assert (
        main(
            ["consume", "action-counts", "--lag", "60", *warehouse_args, *consumer_args]
        )
        == 0
    )
    counts_df = spark.table(f"{mart_schema}.live_action_counts")
    assert dict(counts_df.collect()) == {LONG_ACTION: 1, "Unknown": 1}
    assert main(["audit-topic", *warehouse_args, *topic_args]) == 0
    unknown_keys_df = spark.table(f"{mart_schema}.mart_message_key_drift").filter(
        "NOT in_schema"
    )
    assert [row.message_key for row in unknown_keys_df.collect()] == ["note"]


def test_console_does_not_truncate_values_or_rows(spark, export, tmp_path):
    with open(export, "a") as file:
        file.writelines(f"p2,rare {n},Desk,,\n" for n in range(10_001))
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    assert main(["publish", export, *topic_args]) == 0
    # Spark's console sink writes to the JVM's stdout, which only a parent process can capture.
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "wardflow",
            "watch",
            *topic_args,
            "--checkpoint",
            "progress",
            "--drain",
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(wardflow.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert f"|{LONG_ACTION}|1 " in result.stdout
    assert result.stdout.count("|rare ") == 10_001


def test_query_command_writes_parquet_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "action_counts", small_dir, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).columns == ["action", "count"]

"""Tests for CSV files, warehouse tables, database tables, topics and scratch storage."""

from dataclasses import replace
from datetime import date, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from tests.comparing import rows_of
from tests.samples import CSV_HEADER, HOUR, NOON
from wardflow.session import session_settings, create_small_dataframe
from wardflow.sources import csv_files, scratch
from wardflow.sources.topic import FolderTopic, KafkaTopic


def write_csv(folder, text):
    path = folder / "export.csv"
    path.write_bytes(text.encode())
    return str(path)


def numbers(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "n long")


def test_record_reader_handles_quotes_and_null_tokens(spark, tmp_path):
    path = write_csv(
        tmp_path, 'id, note\n007,"say ""hi"",\nok"\n\n  \n"NA", NA\n8\n9,a,cut\n ,\n'
    )
    df = csv_files.read_csv_records(spark, path)
    assert df.columns == ["id", " note"]
    assert df.collect() == [
        ("007", 'say "hi",\nok'),
        (None, " NA"),
        ("8", None),
        ("9", "a"),
        (" ", None),
    ]


def test_csv_readers_handle_bom_and_crlf(spark, tmp_path):
    path = write_csv(tmp_path, "\ufeffid,note\r\n1,a\r\n\r\n2,\r\n")
    for read in (csv_files.read_csv_records, csv_files.read_csv_lines):
        assert read(spark, path).columns == ["id", "note"]
        assert read(spark, path).collect() == [("1", "a"), ("2", None)]


def test_line_reader_preserves_null_tokens_and_splits_on_quoted_newlines(
    spark, tmp_path
):
    path = write_csv(tmp_path, 'id,note\nNA,"first\nsecond"\n')
    assert csv_files.read_csv_lines(spark, path).collect() == [
        ("NA", "first"),
        ('second"', None),
    ]


def test_schema_inference_drops_leading_zeros_from_ids(spark, tmp_path):
    path = write_csv(tmp_path, "id\n007\n7\n")
    assert csv_files.read_csv_lines(spark, path, infer_schema=True).collect() == [
        (7,),
        (7,),
    ]


def test_failfast_mode_raises_on_malformed_records(spark, tmp_path):
    path = write_csv(tmp_path, "id,note\n1,a,too many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_csv_records(spark, path, mode="FAILFAST").collect()


@pytest.mark.parametrize("block_bytes", ["12", "1m"])
@pytest.mark.parametrize("read", [csv_files.read_csv_records, csv_files.read_csv_lines])
def test_csv_readers_raise_on_header_mismatch(spark, tmp_path, read, block_bytes):
    (tmp_path / "a.csv").write_text("patient,action\np1,Consult\n")
    (tmp_path / "b.csv").write_text("action,patient\nSurgery,p2\n")
    with (
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}),
        pytest.raises(Exception, match="CSV header does not conform"),
    ):
        read(spark, str(tmp_path)).select("patient").collect()


def test_large_export_is_split_into_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MIN_RECORDS_PER_FILE", 10)
    records = [CSV_HEADER, *(f"p{n},Consult,Desk,," for n in range(99))]
    schema = "file_id long, record_no long, record_text string"
    archive_df = create_small_dataframe(
        spark, [(1, n, text) for n, text in enumerate(records)], schema
    )
    folder = csv_files.unpack_export(archive_df, str(tmp_path / "export"))
    files = [path.read_text().splitlines() for path in Path(folder).rglob("part-*")]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {CSV_HEADER}
    assert sorted(line for lines in files for line in lines[1:]) == sorted(records[1:])


def test_schema_names_are_verbatim_and_default_to_public(spark, warehouse):
    warehouse.table("plain").replace(numbers(spark, 1))
    replace(warehouse, mart_schema="reporting").mart("totals").publish(
        numbers(spark, 2)
    )
    assert spark.table(f"public.plain{warehouse.suffix}").collect() == [(1,)]
    assert spark.table(f"reporting.totals{warehouse.suffix}").collect() == [(2,)]


def test_append_creates_table_returns_row_count_and_validates_columns(spark, warehouse):
    table = warehouse.raw("numbers")
    assert [table.append(numbers(spark, 1, 1)), table.append(numbers(spark, 2))] == [
        2,
        1,
    ]
    with pytest.raises(ValueError, match="has columns"):
        table.append(numbers(spark, 3).toDF("other"))
    assert rows_of(table.read()) == [(1,), (1,), (2,)]


def test_drop_cascades_recursively_to_dependent_views_only(spark, warehouse):
    table = warehouse.raw("numbers")
    other_table = warehouse.raw("more_numbers")
    direct, indirect, unrelated = (warehouse.staging(name) for name in ("a", "b", "c"))
    for target in (table, other_table):
        target.replace(numbers(spark, 1))
    for view, source in ((direct, table), (indirect, direct), (unrelated, other_table)):
        view.publish(f"SELECT n FROM {source.name}")
    table.drop()
    remaining = [
        item
        for item in (table, other_table, direct, indirect, unrelated)
        if item.is_registered()
    ]
    assert remaining == [other_table, unrelated]


def test_failed_publish_preserves_previous_snapshot(spark, warehouse):
    snapshot = warehouse.mart("numbers")
    for version in range(3):
        snapshot.publish(numbers(spark, version), version=version)
    with pytest.raises(SparkRuntimeException):
        snapshot.publish(
            spark.range(4).select(raise_error("lost").cast("long").alias("n"))
        )
    assert spark.table(snapshot.name).collect() == [(2,)]
    assert snapshot.notes() == {"version": 2, "rows": 1}
    snapshot.publish(snapshot.read().withColumn("doubled", col("n") * 2))
    assert spark.table(snapshot.name).collect() == [(2, 4)]


def test_snapshot_reads_are_isolated_from_later_publishes(spark, warehouse):
    snapshot = warehouse.mart("numbers")
    snapshot.publish(numbers(spark, 0))
    dfs = [snapshot.read(), spark.table(snapshot.name)]
    for version in range(1, 6):
        snapshot.publish(numbers(spark, version))
    assert [df.collect() for df in dfs] == [[(0,)], [(0,)]]


def test_expired_snapshot_versions_are_cleaned_up(spark, warehouse):
    snapshot = warehouse.mart("numbers", retention=0 * HOUR)
    for version in range(5):
        snapshot.publish(numbers(spark, version))
    assert len(list(Path(snapshot.location).glob("v*"))) == 2
    assert snapshot.read().collect() == [(4,)]


def test_read_raises_when_success_marker_is_missing(spark, warehouse):
    table = warehouse.raw("numbers")
    table.replace(numbers(spark, 1))
    table.drop()
    Path(table.location, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no finished write"):
        table.read()


def test_tables_are_readable_after_catalog_entries_are_dropped(spark, warehouse):
    day = date(2025, 1, 8)
    warehouse.raw("by_day").replace_partition(numbers(spark, 1), "day", day)
    warehouse.mart("totals").publish(numbers(spark, 2), loads=["first"])
    for relation in (warehouse.raw("by_day"), warehouse.mart("totals")):
        spark.sql(f"DROP TABLE {relation.name}")
    assert warehouse.raw("by_day").read().collect() == [(1, day)]
    assert warehouse.mart("totals").read().collect() == [(2,)]
    assert warehouse.mart("totals").notes()["loads"] == ["first"]


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(
            spark.range(0, 10, numPartitions=2).select(lit(b"{}").alias("payload"))
        )
    partition_offsets = rows_of(topic.read().select("topic_partition", "topic_offset"))
    assert len(set(partition_offsets)) == 20
    assert {offset for _, offset in partition_offsets} == set(range(5))


def test_kafka_subscription_options(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", options={"maxOffsetsPerTrigger": "500"}
    )
    assert topic.stream_options("latest", fail_on_data_loss=False) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "patient_events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_timestamps_are_converted_to_hospital_time_zone(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = create_small_dataframe(
        spark, [(b"{}", 2, 40, NOON.replace(tzinfo=timezone.utc))], schema
    )
    topic = KafkaTopic(spark, "broker.invalid:9092", clock_zone="Asia/Tokyo")
    assert rows_of(topic.to_messages(records_df)) == [(2, 40, NOON + 9 * HOUR, b"{}")]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(numbers(spark, 1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_scratch_files(spark, tmp_path):
    numbers(spark, 1).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = scratch.materialize(source_df)
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, materialized_df)
    ]
    scratch.release(source_df, materialized_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_result_deletes_only_intermediate_tables(spark):
    def double(df):
        return scratch.materialize(df.selectExpr("2 * n AS n"))

    def quadruple(df):
        return double(scratch.materialize_result(double, df))

    input_df = scratch.materialize(numbers(spark, 1))
    scratch_dir = Path(scratch.get_shared_folder(spark))
    existing_dirs = set(scratch_dir.glob("work-*"))
    result_df = scratch.materialize_result(quadruple, input_df)
    assert (rows_of(input_df), rows_of(result_df)) == ([(1,)], [(4,)])
    assert len(set(scratch_dir.glob("work-*")) - existing_dirs) == 1

"""Command-line interface. Failed commands exit with status 1 so schedulers can detect errors."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardflow import reports
from wardflow.plans import compaction, elt, incremental_mart, loads, transfer, uploads
from wardflow.plans.event_history import HISTORY_TABLE, EventHistory
from wardflow.quality.export import quarantine_records
from wardflow.session import build_session
from wardflow.sources.database import DatabaseTable
from wardflow.sources.scratch import materialize
from wardflow.sources.topic import FolderTopic, KafkaTopic, Topic
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming import alerts, counts, landing, producer, windows
from wardflow.streaming.consumer import DEFAULT_LAG, Consumer, StreamJob

QUERY_PACKAGES = (
    "wardflow.plans",
    "wardflow.quality",
    "wardflow.dashboards",
    "wardflow.pathways",
    "wardflow.network",
    "wardflow.models",
    "wardflow.streaming",
)

STREAM_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "action-counts": counts.ActionCounts,
    "action-patients": counts.ActionPatients,
    "distinct-action-counts": counts.DistinctActionCounts,
    "monthly-snapshots": counts.MonthlySnapshots,
    "land-events": landing.EventLanding,
    "patient-summary": landing.LivePatientSummary,
    "enrich-messages": landing.MessageEnrichment,
    "hourly-action-counts": windows.HourlyActionCounts,
    "resource-load": windows.ResourceLoad,
    "visits": windows.LiveVisits,
    "overdue-lab-results": alerts.OverdueLabResults,
}

LOAD_MODES = (
    "append",
    "refresh",
    "merge-mart",
    "version-mart",
    "merge-events",
    "backfill",
)

log = logging.getLogger("wardflow")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def discover_queries(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _elt(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export, then publish the staging view and rebuild the patient mart."""
    options = {"infer_schema": True} if args.infer_types else {}
    project_columns = args.project or args.infer_types
    elt.run_elt(
        _create_warehouse(spark, args),
        args.csv,
        project_columns,
        args.formats,
        args.strict,
        **options,
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging view and rebuild the patient mart from the existing raw table."""
    elt.transform(_create_warehouse(spark, args), args.formats, args.strict)


def _apply_loads(spark: SparkSession, args: Namespace) -> None:
    """Apply subsequent loads to the warehouse in loaded_on order."""
    warehouse = _create_warehouse(spark, args)
    loads_df = spark.read.parquet(args.loads)
    if args.mode == "append":
        loads.append_loads(loads_df, warehouse.raw(elt.RAW_TABLE))
    elif args.mode == "refresh":
        report = loads.run_strict_refreshes(warehouse, loads_df).collect()
        if rejected_dates := [
            str(load.loaded_on) for load in report if not load.published
        ]:
            raise elt.UnreadableTimes(
                f"Not published: the loads of {', '.join(rejected_dates)}"
            )
    elif args.mode == "merge-mart":
        incremental_mart.merge_loads(warehouse, loads_df)
    elif args.mode == "version-mart":
        incremental_mart.MartHistory(warehouse).apply(loads_df)
    else:
        history = EventHistory(warehouse)
        history.start(elt.read_staging(warehouse))
        (history.merge if args.mode == "merge-events" else history.backfill)(loads_df)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a partitioned raw table, such as the event history."""
    compaction.compact(
        _create_warehouse(spark, args).raw(args.table), args.rows_per_file
    )


def _land_uploads(spark: SparkSession, args: Namespace) -> None:
    """Ingest all valid uploads into one raw table and list the rejected files."""
    uploads.land_uploads(
        _create_warehouse(spark, args), spark.read.parquet(args.uploads)
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load valid records from an archived export as the raw table and quarantine the rest."""
    quarantine_records(_create_warehouse(spark, args), spark.read.parquet(args.records))


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the four event log columns of a CSV export."""
    transfer.load_csv_to_database(
        args.csv, _create_database_client(spark, args), infer_schema=args.infer_types
    )


def _elt_database(spark: SparkSession, args: Namespace) -> None:
    """Load all columns of a CSV export into a database, and rebuild the patient mart there."""
    raw_table = _create_database_client(spark, args)
    transfer.run_database_elt(
        args.csv, raw_table, args.mart_table, args.formats, args.strict
    )


def _copy_mart(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with a mart table, for dashboards that query the database."""
    transfer.copy_to_database(
        _create_warehouse(spark, args).mart(args.mart),
        _create_database_client(spark, args),
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a full database table to a Parquet directory."""
    table = _create_database_client(spark, args)
    splits = (
        table.time_splits(args.by_time)
        if args.by_time
        else table.hash_splits(args.by_hash)
    )
    transfer.extract_table(table, args.folder, splits)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record of a CSV export as a JSON message."""
    producer.publish_csv(args.csv, _create_topic_client(spark, args))
    log.info("Published %s", args.csv)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Print the running count of messages per action after every micro-batch."""
    counts.print_action_counts(_create_consumer(spark, args))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from the topic into the warehouse."""
    consumer = replace(_create_consumer(spark, args), lag=timedelta(seconds=args.lag))
    STREAM_JOBS[args.job](_create_warehouse(spark, args)).run(consumer)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run reports against the warehouse and store each as a mart table."""
    for name in args.names:
        reports.store_report(_create_warehouse(spark, args), name)


def _audit_topic(spark: SparkSession, args: Namespace) -> None:
    """Audit the topic's retained messages and store the findings as mart tables."""
    # Materialize first: the audits scan their input repeatedly, and a live topic keeps changing.
    messages_df = materialize(_create_topic_client(spark, args).read())
    for name in reports.TOPIC_AUDITS:
        reports.store_topic_audit(_create_warehouse(spark, args), name, messages_df)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Train a model on events before a cutoff date and store predictions from that date on."""
    reports.store_prediction(_create_warehouse(spark, args), args.name, args.first_day)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory and print or save the result."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, *args.schemas)


def _create_database_client(spark: SparkSession, args: Namespace) -> DatabaseTable:
    options = json.loads(args.connection.read_text())
    return DatabaseTable(spark, args.table, options, args.connections)


def _create_topic_client(spark: SparkSession, args: Namespace) -> Topic:
    options = dict(args.topic_options)
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.clock_zone, options)
    return FolderTopic(spark, args.topic_folder, options)


def _create_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    topic = _create_topic_client(spark, args)
    trigger_interval = timedelta(seconds=args.every)
    return Consumer(
        topic,
        args.checkpoint,
        args.start,
        args.fail_on_data_loss,
        args.drain,
        trigger_interval,
    )


def _csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "csv", help="CSV file or folder; each file starts with a header"
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--schemas",
        nargs=3,
        default=(),
        metavar=("RAW", "STG", "MART"),
        help="the layers' names",
    )


def _time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable event time"
    )
    parser.add_argument(
        "--time-format",
        dest="formats",
        action="append",
        default=[],
        help="a further time pattern",
    )


def _inference_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--infer-types", action="store_true", help="load by line and infer types"
    )


def _connection_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connection", required=True, type=Path, help="JSON file of JDBC options"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="how many to use at once"
    )


def _database_options(parser: ArgumentParser) -> None:
    _connection_options(parser)
    parser.add_argument("--table", required=True, help="name of the database table")


def _topic_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="folder that stands in for a broker"
    )
    parser.add_argument(
        "--topic", default="patient_events", help="name of the Kafka topic"
    )
    parser.add_argument(
        "--clock-zone", default="UTC", help="time zone of the hospital's clocks"
    )
    parser.add_argument(
        "--topic-option",
        dest="topic_options",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of the Spark source or sink",
    )


def _consumer_options(parser: ArgumentParser) -> None:
    _topic_options(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    parser.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    parser.add_argument(
        "--fail-on-data-loss", action="store_true", help="stop if input expired"
    )
    parser.add_argument("--drain", action="store_true", help="stop once caught up")
    parser.add_argument(
        "--every", type=float, default=0, help="seconds between micro-batches"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardflow", description="Jobs over a log of treatment events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    elt_parser = add_command(
        "elt", _elt, _csv_options, _warehouse_options, _time_options, _inference_options
    )
    elt_parser.add_argument(
        "--project", action="store_true", help="load four columns, line by line"
    )
    add_command("transform", _transform, _warehouse_options, _time_options)
    loads_parser = add_command("apply-loads", _apply_loads, _warehouse_options)
    loads_parser.add_argument("mode", choices=LOAD_MODES)
    loads_parser.add_argument("loads", help="Parquet table of loads")
    compact_parser = add_command("compact", _compact, _warehouse_options)
    compact_parser.add_argument(
        "--table", default=HISTORY_TABLE, help="name of the raw table"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )
    uploads_parser = add_command("land-uploads", _land_uploads, _warehouse_options)
    uploads_parser.add_argument("uploads", help="Parquet table of uploaded files")
    quarantine_parser = add_command("quarantine", _quarantine, _warehouse_options)
    quarantine_parser.add_argument("records", help="Parquet table of export records")

    add_command(
        "load-database",
        _load_database,
        _csv_options,
        _database_options,
        _inference_options,
    )
    database_elt_parser = add_command(
        "elt-database", _elt_database, _csv_options, _connection_options, _time_options
    )
    database_elt_parser.add_argument(
        "--table", default=transfer.DATABASE_RAW_TABLE, help="the raw table"
    )
    database_elt_parser.add_argument(
        "--mart-table", default=transfer.DATABASE_MART_TABLE, help="the mart"
    )
    copy_parser = add_command(
        "copy-mart", _copy_mart, _warehouse_options, _database_options
    )
    copy_parser.add_argument(
        "--mart", default=elt.MART_TABLE, help="name of the mart table"
    )
    extract_parser = add_command("extract", _extract, _database_options)
    extract_parser.add_argument(
        "folder", help="where the extract goes; its content is replaced"
    )
    partition_group = extract_parser.add_mutually_exclusive_group(required=True)
    partition_group.add_argument(
        "--by-time", metavar="COLUMN", help="divide the read by a timestamp column"
    )
    partition_group.add_argument(
        "--by-hash", metavar="SQL", help="divide it by an integer expression"
    )

    add_command("publish", _publish, _csv_options, _topic_options)
    add_command("watch", _watch, _consumer_options)
    consume_parser = add_command(
        "consume", _consume, _warehouse_options, _consumer_options
    )
    consume_parser.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help="%(choices)s"
    )
    consume_parser.add_argument(
        "--lag",
        type=float,
        default=DEFAULT_LAG.total_seconds(),
        help="seconds that visits and alerts wait beyond the slowest partition",
    )

    report_parser = add_command("report", _report, _warehouse_options)
    report_parser.add_argument(
        "names", nargs="+", choices=reports.REPORTS, metavar="NAME", help="%(choices)s"
    )
    add_command("audit-topic", _audit_topic, _warehouse_options, _topic_options)
    predict_parser = add_command("predict", _predict, _warehouse_options)
    predict_parser.add_argument("name", choices=reports.PREDICTIONS)
    predict_parser.add_argument(
        "first_day", type=date.fromisoformat, help="first day to predict"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("data", help="folder with the source tables")
    query_parser.add_argument("--output", help="new Parquet folder for the result")
    return parser

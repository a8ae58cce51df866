"""Command-line interface with one subcommand per job, plus one to run a named query.

Options are derived from each job's parameter names, so ``--source``, ``--output`` and
``--group`` have the same meaning for every job.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from opslens.functions.clock import UTC_OFFSET
from opslens.jobs import (
    amounts,
    api_metrics,
    archive,
    calls,
    endpoint_state,
    errors,
    events,
    host_latency,
    late_lines,
    log_tables,
    models,
    monitoring,
    orders,
    profiles,
    readers,
    scores,
    streams,
)
from opslens.operators.alerts import Thresholds
from opslens.plans.index import named_queries
from opslens.session import build_session
from opslens.sinks.files import write_files
from opslens.sinks.parts import PartTable
from opslens.sinks.topics import BrokerSink, TopicFolders, TopicSink
from opslens.sources import schemas
from opslens.sources.broker import BrokerSource
from opslens.sources.database import Database, DatabaseTable
from opslens.sources.positions import (
    GROUP_OFFSETS,
    START_MODES,
    StartPosition,
    parse_offsets,
)
from opslens.sources.text_files import TextSource
from opslens.sources.topics import FolderSource, Source, Table
from opslens.streaming.job import JobSettings

BROKER_SCHEME = "kafka://"


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables and write the result or show its first rows."""
    result_df = named_queries()[name](spark, data_dir)
    if output:
        write_files(result_df, output)
    else:
        result_df.show(truncate=60)


def list_superseded(spark: SparkSession, folder: str) -> None:
    """Print the directories that are no longer part of a keyed table or stored log."""
    for path in PartTable(spark, folder, StructType()).superseded():
        print(path)


JOBS: tuple[Callable[..., object], ...] = (
    query,
    list_superseded,
    monitoring.monitor_api_log,
    monitoring.monitor_app_log,
    monitoring.alert_on_api_errors,
    monitoring.alert_on_slow_steps,
    monitoring.keep_api_counters,
    monitoring.keep_app_counters,
    errors.keep_error_register,
    api_metrics.stream_metrics_to_catalog,
    api_metrics.stream_metrics_to_database,
    api_metrics.load_endpoint_totals,
    api_metrics.stream_caller_metrics,
    api_metrics.stream_global_totals,
    api_metrics.count_arrivals,
    api_metrics.publish_metric_series,
    host_latency.report_latency_with_sql,
    host_latency.stream_latency_to_folders,
    host_latency.stream_daily_latency_to_csv,
    host_latency.stream_sliding_latency,
    endpoint_state.count_endpoint_calls,
    endpoint_state.count_recent_endpoint_calls,
    endpoint_state.keep_last_lines,
    late_lines.audit_late_lines,
    late_lines.count_on_time_calls,
    late_lines.backfill_late_lines,
    log_tables.parse_api_log,
    log_tables.parse_app_log,
    log_tables.quarantine_log_lines,
    log_tables.write_alert_feed,
    log_tables.convert_log_times,
    log_tables.partition_api_log,
    calls.publish_app_log_as_json,
    calls.query_calls,
    calls.declare_calls,
    orders.declare_orders,
    streams.query_declared_stream,
    streams.report_stream_progress,
    events.route_events,
    events.route_events_to_database,
    events.record_visits,
    events.relay_topics,
    events.quarantine_events,
    events.build_page_views,
    events.load_protocol_tables,
    orders.enrich_orders,
    orders.land_orders_once,
    orders.parse_orders,
    amounts.total_per_user_and_day,
    amounts.total_per_product_hourly,
    amounts.track_user_sessions,
    amounts.roll_user_amounts,
    profiles.forward_profile_changes,
    profiles.upsert_profiles,
    profiles.extract_from_database,
    profiles.extract_query_result,
    archive.archive_messages,
    archive.export_raw_log,
    archive.watch_folder,
    archive.load_folder,
    archive.resume_reading,
    readers.write_start_settings,
    readers.store_log,
    readers.maintain_log,
    scores.clean_scores,
    scores.rank_players,
    models.train_traffic_baseline,
    models.compare_traffic,
    models.train_failure_model,
    models.score_calls,
)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in text.split(",")]


def thresholds(text: str) -> Thresholds:
    return Thresholds(*(int(limit) for limit in text.split(",")))


def named_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_SOURCE_PARAMS = ("source", "api_source", "app_source")
_LOOKUP_TABLES = {
    "host_rules": schemas.HOST_RULES,
    "profiles": schemas.USER_PROFILES,
    "commits": schemas.OFFSET_COMMITS,
}

# argparse settings for each job parameter that maps to a single option.
_OPTIONS: dict[str, dict[str, object]] = {
    **{
        name: {"help": "Parquet file or folder, or kafka://SERVERS/TOPICS"}
        for name in _SOURCE_PARAMS
    },
    **{
        name: {"help": f"Parquet table of ({schema})"}
        for name, schema in _LOOKUP_TABLES.items()
    },
    **{
        name: {
            "type": thresholds,
            "metavar": "CALLS,FAILURES,TIMEOUTS",
            "help": "per minute",
        }
        for name in ("thresholds", "api_thresholds", "app_thresholds")
    },
    "all_text": {"action": "store_true", "help": "read every column as text"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "local time; older records may expire",
    },
    "data_dir": {"help": "folder that holds TABLE.parquet for each input table"},
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "days": {"type": dates, "help": "comma list of YYYY-MM-DD"},
    "folder": {"help": "folder of the table"},
    "lateness": {
        "type": seconds,
        "help": "seconds that a window waits for late records",
    },
    "load_id": {"help": "name of the load; repeating it adds nothing"},
    "model": {"help": "folder of the saved model"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "output": {"help": "folder for the results"},
    "partitions": {"type": int, "help": "number of output partitions"},
    "places": {"type": int, "help": "length of the ranking"},
    "positions": {
        "type": parse_offsets,
        "help": "partition:0,offset:42;partition:1,offset:300",
    },
    "prefix": {"help": "text to put before the names that the job creates"},
    "query_text": {"help": "the query, in the dialect of the database"},
    "rule": {"help": "fixed, round-robin or keyed"},
    "sink": {"help": "folder that holds the topics, or kafka://SERVERS"},
    "split_by": {"help": "integer column by which the read is divided"},
    "sql": {"help": "the query, as Spark SQL"},
    "table": {"help": "name of the table"},
    "tables": {
        "type": lambda names: names.split(","),
        "help": "comma list of database.name",
    },
    "text_source": {"help": "text file or folder of text files"},
    "time_to_live": {
        "type": seconds,
        "help": "idle seconds after which a count expires",
    },
    "topic": {"help": "name of the topic"},
    "users": {
        "help": "Parquet file or folder of profiles, or with --database a table there"
    },
    "utc_offset": {
        "type": hours,
        "help": "hours that the records' clock is ahead of UTC",
    },
    "values": {
        "type": json.loads,
        "help": "values of the query's parameters, as a JSON object",
    },
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="opslens", description="Log and event-stream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, inspect.signature(job))
    return parser


def run(spark: SparkSession, options: Namespace) -> object:
    """Run the job selected by the parsed ``options`` and return its result."""
    _, *param_names = inspect.signature(options.job).parameters
    resolved_args = {
        name: _resolve_argument(spark, name, options) for name in param_names
    }
    kwargs = {name: value for name, value in resolved_args.items() if value is not None}
    return options.job(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    with build_session(f"opslens {options.job.__name__}") as spark:
        run(spark, options)


def _add_options(parser: ArgumentParser, signature: inspect.Signature) -> None:
    add = parser.add_argument
    for name, parameter in signature.parameters.items():
        if name in _OPTIONS:
            is_required = parameter.default is parameter.empty
            add(f"--{name.replace('_', '-')}", required=is_required, **_OPTIONS[name])
    if "settings" in signature.parameters:
        add(
            "--output",
            required=True,
            help="folder for the job's tables and saved progress",
        )
        add("--group", default=JobSettings.group, help="reader group")
        add("--follow", action="store_true", help="keep running after the backlog")
        add(
            "--interval", type=seconds, help="seconds between increments when following"
        )
        add("--lateness", **_OPTIONS["lateness"])
        add("--utc-offset", **_OPTIONS["utc_offset"])
        add(
            "--accept-disorder",
            action="store_true",
            help="go on if increments are out of order",
        )
    if signature.parameters.keys() & {"database", "users"}:
        add(
            "--database",
            required="database" in signature.parameters,
            help="JDBC address",
        )
        add("--user", help="database login")
        add("--password-file", type=Path, help="file that holds the login's password")
        add(
            "--connections",
            type=int,
            default=Database.connections,
            help="parallel connections",
        )
    if signature.parameters.keys() & set(_SOURCE_PARAMS):
        add("--topics", help="comma list of the topics to read")
        add(
            "--topic-number",
            type=named_value,
            action="append",
            help="TOPIC=N, if two clash",
        )
    if signature.parameters.keys() & {*_SOURCE_PARAMS, "properties"}:
        add(
            "--property",
            type=named_value,
            action="append",
            help="broker client NAME=VALUE",
        )
    parser.set_defaults(
        per_increment=None, start_mode=None, offsets=None, utc_offset=UTC_OFFSET
    )
    if signature.parameters.keys() >= {"source", "settings"}:
        add(
            "--per-increment",
            type=int,
            help="files, or broker records, in one increment",
        )
    declares_stream = signature.parameters.keys() >= {"source", "table", "lateness"}
    if signature.parameters.keys() >= {"source", "settings"} or declares_stream:
        add("--start-mode", choices=START_MODES, help="where a first run starts")
        add(
            "--offsets",
            type=parse_offsets,
            help="partition:0,offset:42;... or a start setting",
        )


def _resolve_argument(spark: SparkSession, name: str, options: Namespace) -> object:
    value = getattr(options, name, None)
    if name == "settings":
        return JobSettings(
            **{f.name: getattr(options, f.name) for f in fields(JobSettings)}
        )
    if name in _SOURCE_PARAMS:
        return _build_source(value, options)
    if name in _LOOKUP_TABLES:
        return FolderSource(value).read(spark, _LOOKUP_TABLES[name])
    if name == "start":
        return _start(options)
    if name == "text_source":
        return TextSource(value)
    if name == "sink":
        return _build_sink(spark, value, options)
    if name == "database":
        return _build_database(options)
    if name == "users":
        return _build_table(value, options)
    if name == "properties":
        return options.property
    return value


def _build_database(options: Namespace) -> Database:
    password = options.password_file and options.password_file.read_text().rstrip(
        "\r\n"
    )
    return Database(
        options.database, options.user, password, connections=options.connections
    )


def _build_table(name: str, options: Namespace) -> Table:
    return (
        DatabaseTable(_build_database(options), name)
        if options.database
        else FolderSource(name)
    )


def _build_source(uri: str, options: Namespace) -> Source:
    if not uri.startswith(BROKER_SCHEME):
        has_start_param = "start" in inspect.signature(options.job).parameters
        if _start(options) != GROUP_OFFSETS and not has_start_param:
            raise ValueError(
                "this job reads a folder from its saved progress, or else whole"
            )
        return FolderSource(uri, options.topics, options.per_increment)
    servers, _, topics = uri.removeprefix(BROKER_SCHEME).partition("/")
    return BrokerSource(
        servers,
        topics or options.topics or "",
        options.property or (),
        _start(options),
        options.per_increment,
        options.utc_offset,
        {topic: int(number) for topic, number in options.topic_number or ()},
    )


def _start(options: Namespace) -> StartPosition:
    mode = options.start_mode or (
        "specific-offsets" if options.offsets else GROUP_OFFSETS.mode
    )
    return StartPosition(mode, options.offsets or {})


def _build_sink(spark: SparkSession, uri: str, options: Namespace) -> TopicSink:
    if uri.startswith(BROKER_SCHEME):
        return BrokerSink(uri.removeprefix(BROKER_SCHEME), options.property or ())
    return TopicFolders(spark, uri)

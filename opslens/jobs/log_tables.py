"""Batch jobs that turn the raw logs into tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, unix_millis, unix_seconds, when

from opslens.formats import logs
from opslens.formats.logs import API_LOG, APP_LOG
from opslens.functions.clock import MILLISECOND, UTC_OFFSET, elapsed, to_instant, to_utc
from opslens.operators.alerts import (
    API_THRESHOLDS,
    APP_THRESHOLDS,
    Thresholds,
    build_alert_feed,
)
from opslens.sinks.files import FileTable, write_files, write_tables
from opslens.sinks.partitioning import PartitionRule, write_partitions
from opslens.sources.schemas import API_RECORDS, APP_RECORDS
from opslens.sources.topics import Source


def parse_api_log(spark: SparkSession, source: Source, output: str) -> FileTable:
    """Write the API log as a typed table of calls."""
    return write_files(
        logs.typed_api_calls(source.read(spark, API_RECORDS)), f"{output}/calls"
    )


def parse_app_log(spark: SparkSession, source: Source, output: str) -> FileTable:
    """Write the application log as a typed table of calls."""
    return write_files(
        logs.typed_app_calls(source.read(spark, APP_RECORDS)), f"{output}/calls"
    )


def quarantine_log_lines(
    spark: SparkSession, api_source: Source, app_source: Source, output: str
) -> FileTable:
    """Quarantine lines from both logs that lack a valid event time, with the rejection reason."""
    api_lines = logs.rejected_lines(api_source.read(spark, API_RECORDS), API_LOG)
    app_lines = logs.rejected_lines(app_source.read(spark, APP_RECORDS), APP_LOG)
    return write_files(api_lines.unionByName(app_lines), f"{output}/quarantine")


def write_alert_feed(
    spark: SparkSession,
    api_source: Source,
    app_source: Source,
    output: str,
    api_thresholds: Thresholds = API_THRESHOLDS,
    app_thresholds: Thresholds = APP_THRESHOLDS,
) -> FileTable:
    """Write the line and threshold alerts from both logs to one table."""
    api_records = api_source.read(spark, API_RECORDS)
    app_records = app_source.read(spark, APP_RECORDS)
    feed = build_alert_feed(api_records, app_records, api_thresholds, app_thresholds)
    return write_files(feed, f"{output}/alerts")


def convert_log_times(
    spark: SparkSession, source: Source, output: str, utc_offset: timedelta = UTC_OFFSET
) -> tuple[FileTable, ...]:
    """Write each application log timestamp as epoch values and UTC, with its ingestion delay.

    Lines with an invalid timestamp go to a separate error table; no timestamp is imputed.
    """
    lines = APP_LOG.lines(
        source.read(spark, APP_RECORDS),
        "record_id",
        "arrived_at",
        "line",
        event_time=logs.event_time(),
        reason=logs.rejection_reason(),
    )
    instant = to_instant(col("event_time"), utc_offset)
    is_error = col("reason").isNotNull()
    time_columns = {
        "epoch_s": unix_seconds(instant),
        "epoch_ms": unix_millis(instant),
        "utc_time": to_utc(instant),
        "delay_ms": elapsed(col("event_time"), col("arrived_at"), MILLISECOND),
    }
    converted = lines.withColumns({**time_columns, "line": when(is_error, col("line"))})
    return write_tables(
        converted.drop("arrived_at", "event_time"),
        f"{output}/log_times",
        when(is_error, "errors").otherwise("times"),
        {
            "times": ["record_id", *time_columns],
            "errors": ["record_id", "line", "reason"],
        },
    )


def partition_api_log(
    spark: SparkSession,
    source: Source,
    output: str,
    rule: PartitionRule,
    partitions: int = 4,
) -> FileTable:
    """Write the API log partitioned by a fixed, round-robin, keyed or custom rule."""
    return write_partitions(
        source.read(spark, API_RECORDS), f"{output}/records", rule, partitions
    )

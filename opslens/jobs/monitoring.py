"""API and application log monitoring: alerts, daily counters and per-minute metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from opslens.formats import logs
from opslens.formats.logs import API_LOG, APP_LOG, LogFormat
from opslens.functions.clock import MINUTE, floor_time
from opslens.operators import alerts, counters, metrics
from opslens.operators.alerts import API_THRESHOLDS, APP_THRESHOLDS, Thresholds
from opslens.sinks.files import FileTable, repartition_for_write
from opslens.sinks.tables import AppendTable, KeyedTableSpec, KeyedTable
from opslens.sources.schemas import API_RECORDS, APP_RECORDS
from opslens.sources.topics import Source
from opslens.storage import cached
from opslens.streaming.job import JobSettings, StreamingJob, run_handlers_concurrently
from opslens.streaming.windows import close_windows

QUARANTINE = "log_name string, record_id bigint, line string, reason string"
ERROR_ALERTS = (
    "record_id bigint, alert_time string, wcm string, logid string, err_no string, msg string,"
    " hostname string"
)
SLOW_STEP_ALERTS = "record_id bigint, alert_time string, algorithms string, item_id string, err_msg string"
MINUTE_METRICS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, {subject} string, call_count bigint,"
    " avg_time double, fail_count bigint, timeout_count bigint, alert_reason string"
)
THRESHOLD_ALERTS = (
    "kind string, subject string, alert_time timestamp_ntz, measured bigint"
)
COUNTERS = KeyedTableSpec(
    "counters", "counter_name string, counter_value bigint", counters.add_up_counters
)


@dataclass(frozen=True)
class MonitorTables:
    """A monitoring job's output tables, each stored under its field name in the output folder."""

    quarantine: AppendTable
    line_alerts: AppendTable
    counters: KeyedTable
    minute_metrics: AppendTable
    threshold_alerts: AppendTable


def monitor_api_log(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    host_rules: DataFrame,
    thresholds: Thresholds = API_THRESHOLDS,
) -> MonitorTables:
    """Monitor the API log: error alerts, daily counters, endpoint metrics and threshold alerts.

    Lines without a valid timestamp are quarantined, but still raise alerts and update the counters.
    """
    with StreamingJob(spark, settings) as job:
        return _run_monitor(
            job,
            job.read_undivided(source, API_RECORDS),
            API_LOG,
            subject="wcm",
            subject_of_line=logs.endpoint(),
            thresholds=thresholds,
            may_alert=alerts.mentions_server_error(),
            to_alerts=alerts.error_alerts,
            alert_schema=ERROR_ALERTS,
            attributes=counters.api_counter_columns(),
            to_counters=partial(counters.api_counters, host_rules=host_rules),
        )


def monitor_app_log(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    thresholds: Thresholds = APP_THRESHOLDS,
) -> MonitorTables:
    """Monitor the application log: slow-step alerts, counters, method metrics, threshold alerts.

    Lines without a valid timestamp are quarantined, but still raise alerts and update the counters.
    """
    with StreamingJob(spark, settings, default_interval=5 * MINUTE) as job:
        return _run_monitor(
            job,
            job.read_undivided(source, APP_RECORDS),
            APP_LOG,
            subject="method",
            subject_of_line=logs.field_or_name("method"),
            thresholds=thresholds,
            may_alert=alerts.mentions_slow_step(),
            to_alerts=alerts.slow_step_alerts,
            alert_schema=SLOW_STEP_ALERTS,
            attributes=counters.app_counter_columns(),
            to_counters=counters.app_counters,
        )


def alert_on_api_errors(
    spark: SparkSession, source: Source, settings: JobSettings
) -> FileTable:
    """Append an alert for every failed API call with error code 500."""
    with StreamingJob(spark, settings) as job:
        return job.to_files(
            alerts.error_alerts(job.read(source, API_RECORDS)), "line_alerts"
        )


def alert_on_slow_steps(
    spark: SparkSession, source: Source, settings: JobSettings
) -> FileTable:
    """Append an alert for every application log line that reports a slow algorithm."""
    with StreamingJob(spark, settings) as job:
        return job.to_files(
            alerts.slow_step_alerts(job.read(source, APP_RECORDS)), "line_alerts"
        )


def keep_api_counters(
    spark: SparkSession, source: Source, settings: JobSettings, host_rules: DataFrame
) -> KeyedTable:
    """Maintain daily outcome, latency and host class counters for the API log."""
    with StreamingJob(spark, settings) as job:
        table = job.keyed_table(COUNTERS)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = counters.count_lines(
                batch_df, API_LOG, **counters.api_counter_columns()
            )
            table.merge(counters.api_counters(counts, host_rules), batch_id)

        job.each_increment(
            job.read(source, API_RECORDS).select("line"), "counters", merge_batch
        )
    return table


def keep_app_counters(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Maintain daily outcome and latency counters for the application log."""
    with StreamingJob(spark, settings) as job:
        table = job.keyed_table(COUNTERS)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = counters.count_lines(
                batch_df, APP_LOG, **counters.app_counter_columns()
            )
            table.merge(counters.app_counters(counts), batch_id)

        job.each_increment(
            job.read(source, APP_RECORDS).select("line"), "counters", merge_batch
        )
    return table


def _run_monitor(
    job: StreamingJob,
    records: DataFrame,
    log_format: LogFormat,
    *,
    subject: str,
    subject_of_line: Column,
    thresholds: Thresholds,
    may_alert: Column,
    to_alerts: Callable[[DataFrame], DataFrame],
    alert_schema: str,
    attributes: dict[str, Column],
    to_counters: Callable[[DataFrame], DataFrame],
) -> MonitorTables:
    """Populate all five output tables in a single pass over each micro-batch."""
    tables = MonitorTables(
        job.append_table("quarantine", QUARANTINE),
        job.append_table("line_alerts", alert_schema),
        job.keyed_table(COUNTERS),
        job.append_table("minute_metrics", MINUTE_METRICS.format(subject=subject)),
        job.append_table("threshold_alerts", THRESHOLD_ALERTS),
    )
    flagged_record = when(
        logs.event_time().isNull() | may_alert, struct("record_id", "line")
    )
    group_cols = {"notable": flagged_record, "subject": subject_of_line, **attributes}
    metric_cols = {"event_time": logs.event_time(), **metrics.call_columns()}

    def write_flagged_lines(aggregates: DataFrame, batch_id: int) -> None:
        lines = aggregates.filter("notable IS NOT NULL").select("notable.*")
        tables.quarantine.append(
            repartition_for_write(logs.rejected_lines(lines, log_format)), batch_id
        )
        tables.line_alerts.append(repartition_for_write(to_alerts(lines)), batch_id)

    def write_counters(aggregates: DataFrame, batch_id: int) -> None:
        totals = aggregates.groupBy(*attributes).agg(
            F.sum("call_count").alias("line_count")
        )
        tables.counters.merge(to_counters(totals), batch_id)

    def write_closed_windows(closed_windows: DataFrame, batch_id: int) -> None:
        metrics_df = metrics.finalize_metrics(closed_windows).withColumnRenamed(
            "subject", subject
        )
        with_alert_reason = metrics_df.withColumn("alert_reason", thresholds.reason())
        tables.minute_metrics.append(with_alert_reason, batch_id)
        alerts_df = alerts.threshold_alerts(
            tables.minute_metrics.read(batch_id), subject, thresholds
        )
        tables.threshold_alerts.append(alerts_df, batch_id)

    def update_windows(aggregates: DataFrame, batch_id: int) -> None:
        close_windows(
            job,
            "minutes",
            aggregates.filter("event_time IS NOT NULL"),
            batch_id,
            write_closed_windows,
            keys=["subject"],
            folds=metrics.CALL_SUM_AGGS,
            size=MINUTE,
            lateness=job.settings.lateness_or(metrics.LOG_LATENESS),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per minute so only a small fraction of a high-volume log is cached. Flagged
        # lines (invalid timestamp or possible alert) are grouped by record and stay separate rows.
        lines = log_format.all_records(
            batch_df, "record_id", "line", **group_cols, **metric_cols
        )
        grouped = lines.groupBy(
            *group_cols, floor_time(col("event_time"), MINUTE).alias("minute")
        )
        max_event_time = F.max("event_time").alias("event_time")
        with cached(
            grouped.agg(max_event_time, *metrics.call_partial_aggs())
        ) as aggregates:
            aggregates.count()
            run_handlers_concurrently(
                [write_flagged_lines, write_counters, update_windows],
                aggregates,
                batch_id,
            )

    job.each_increment(records.select("record_id", "line"), "lines", process_batch)
    return tables

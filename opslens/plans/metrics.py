"""Named queries for windowed and running log metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from opslens.jobs import api_metrics, endpoint_state, host_latency, late_lines
from opslens.operators.lateness import count_dropped_by_lateness
from opslens.operators.metrics import count_window_metrics
from opslens.plans.data import (
    generate_unique_name,
    create_output_dir,
    create_job_settings,
    session_database,
    table,
    topic,
)


def api_metrics_to_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized per-minute endpoint metrics to a catalog table and read it back."""
    source = topic(data_dir, "api_log")
    table_name = f"{generate_unique_name('monitoring')}.endpoint_minutes"
    api_metrics.stream_metrics_to_catalog(
        spark, source, create_job_settings(spark), table_name
    )
    return spark.table(table_name)


def api_metrics_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized per-minute endpoint metrics to a JDBC table and read it back."""
    target = api_metrics.stream_metrics_to_database(
        spark,
        topic(data_dir, "api_log"),
        create_job_settings(spark),
        session_database(spark),
        generate_unique_name("endpoint_minutes"),
    )
    return target.read().drop("key_hash")


def endpoint_totals_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load call totals per endpoint into a JDBC table in one transaction and read it back."""
    target = api_metrics.load_endpoint_totals(
        spark,
        topic(data_dir, "api_log"),
        session_database(spark),
        generate_unique_name("endpoint_totals"),
    )
    return target.read().drop("key_hash")


def caller_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finalized per-minute metrics by calling service and endpoint."""
    source = topic(data_dir, "api_log")
    target = api_metrics.stream_caller_metrics(
        spark, source, create_job_settings(spark)
    )
    return target.read().drop("window_end")


def global_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finalized per-minute metrics across all endpoints."""
    source = topic(data_dir, "api_log")
    return api_metrics.stream_global_totals(
        spark, source, create_job_settings(spark)
    ).read()


def global_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every complete window of 100 consecutive API calls."""
    return count_window_metrics(table(spark, data_dir, "api_log"), size=100)


def arrival_half_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and failures per endpoint and 30-second arrival-time window."""
    source = topic(data_dir, "api_log")
    return api_metrics.count_arrivals(spark, source, create_job_settings(spark)).read()


def metric_streams_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the application's four separately published per-minute series into one table."""
    source = topic(data_dir, "app_log")
    series = api_metrics.publish_metric_series(spark, source, create_output_dir(spark))
    return api_metrics.join_metric_series(series)


def host_latency_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finalized per-minute latency by endpoint and host using streaming SQL."""
    source = topic(data_dir, "api_log")
    return host_latency.report_latency_with_sql(
        spark, source, create_job_settings(spark)
    ).read()


def host_latency_folders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized per-minute latency by endpoint and host, read back from hourly directories."""
    source = topic(data_dir, "api_log")
    return host_latency.stream_latency_to_folders(
        spark, source, create_job_settings(spark)
    ).read()


def host_latency_daily_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized daily (UTC) latency by endpoint and host, read back from CSV files."""
    source = topic(data_dir, "api_log")
    return host_latency.stream_daily_latency_to_csv(
        spark, source, create_job_settings(spark)
    ).read()


def host_latency_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency by endpoint and host in finalized one-minute windows with a 30-second slide."""
    source = topic(data_dir, "api_log")
    return host_latency.stream_sliding_latency(
        spark, source, create_job_settings(spark)
    ).read()


def api_running_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endpoint's running call count for every API log line."""
    source = topic(data_dir, "api_log")
    return endpoint_state.count_endpoint_calls(
        spark, source, create_job_settings(spark)
    ).read()


def endpoint_counts_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running call counts that reset after three minutes of inactivity."""
    source = topic(data_dir, "api_log")
    return endpoint_state.count_recent_endpoint_calls(
        spark, source, create_job_settings(spark)
    ).read()


def last_value_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received line for each endpoint."""
    source = topic(data_dir, "api_log")
    return endpoint_state.keep_last_lines(
        spark, source, create_job_settings(spark)
    ).read()


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API log lines that reach their shard after their one-minute window has closed."""
    source = topic(data_dir, "api_log")
    return late_lines.audit_late_lines(spark, source, create_output_dir(spark)).read()


def lateness_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each shard would drop with watermark delays from zero to one hour."""
    watermark_delays = [timedelta(seconds=seconds) for seconds in (0, 5, 30, 300, 3600)]
    return count_dropped_by_lateness(
        table(spark, data_dir, "api_log"), watermark_delays
    )


def on_time_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time calls per endpoint and minute, with late lines counted separately."""
    source = topic(data_dir, "api_log")
    return late_lines.count_on_time_calls(
        spark, source, create_job_settings(spark)
    ).read()


def late_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late lines into the published per-minute counts and report how each changed."""
    source = topic(data_dir, "api_log")
    counts = late_lines.backfill_late_lines(spark, source, create_job_settings(spark))
    return late_lines.corrected_counts(counts.read())

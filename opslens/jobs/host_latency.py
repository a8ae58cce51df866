"""Latency per API endpoint and host, to detect slow hosts that endpoint averages would mask."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from opslens.formats import logs
from opslens.functions.clock import DAY, MINUTE, format_hour_folder
from opslens.operators.alerts import error_alerts
from opslens.operators.metrics import LOG_LATENESS, host_calls, host_latency
from opslens.session import shuffle_partitions
from opslens.sinks.declared import SinkDeclaration
from opslens.sinks.files import CSV, FileTable
from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import Source
from opslens.streaming.declared import StreamTable
from opslens.streaming.job import JobSettings, StreamingJob

API_CALLS = StreamTable(
    "api_calls",
    columns=("wcm", "host_name", "response_ms", "is_fail", "event_time"),
    computed={"proc_time": "arrived_at"},
    lateness=LOG_LATENESS,
)

MINUTE_LATENCY_REPORT = """
    SELECT wcm, host_name, avg(response_ms) AS avg_time, count(*) AS total_num,
           utc2local(window.start) AS start_time, utc2local(window.end) AS end_time
    FROM api_calls
    GROUP BY window(rowtime, '1 minute'), wcm, host_name
"""

DAILY_LATENCY_CSV = SinkDeclaration(
    "wcm string, host_name string, avg_time double, total_num bigint,"
    " start_time timestamp_ntz, end_time timestamp_ntz"
)


def report_latency_with_sql(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    sql: str = MINUTE_LATENCY_REPORT,
) -> FileTable:
    """Run SQL on the stream table ``api_calls``, appending the result and API error alerts."""
    with StreamingJob(spark, settings) as job:
        records = job.read_undivided(source, API_RECORDS)
        calls = host_calls(records, "arrived_at", is_fail=logs.is_fail())
        report = replace(API_CALLS, **_event_time_options(settings)).query(calls, sql)
        job.to_files(error_alerts(records), "line_alerts")
        return job.to_files(report, "report")


def stream_latency_to_folders(
    spark: SparkSession, source: Source, settings: JobSettings
) -> FileTable:
    """Append per-minute latency partitioned by hour, and write API error alerts."""
    with StreamingJob(spark, settings) as job:
        records = job.read_undivided(source, API_RECORDS)
        partition_col = format_hour_folder(col("start_time")).alias("hour_folder")
        latency = host_latency(records, MINUTE, **_event_time_options(settings)).select(
            partition_col, "*"
        )
        job.to_files(error_alerts(records), "line_alerts")
        return job.to_files(
            _repartition_by_hour(latency), "latency", folders=["hour_folder"]
        )


def stream_daily_latency_to_csv(
    spark: SparkSession, source: Source, settings: JobSettings
) -> FileTable:
    """Append latency per UTC day to CSV files."""
    with StreamingJob(spark, settings) as job:
        latency = host_latency(
            job.read_undivided(source, API_RECORDS),
            DAY,
            **_event_time_options(settings),
        )
        return job.to_files(DAILY_LATENCY_CSV.check(latency), "daily_latency", CSV)


def stream_sliding_latency(
    spark: SparkSession, source: Source, settings: JobSettings
) -> FileTable:
    """Append latency over one-minute windows that slide every 30 seconds."""
    with StreamingJob(spark, settings) as job:
        records = job.read_undivided(source, API_RECORDS)
        latency = host_latency(
            records, MINUTE, slide=MINUTE / 2, **_event_time_options(settings)
        )
        keys = ("wcm", "host_name", "start_time", "end_time")
        return job.to_files(
            latency.select(*keys, "avg_time", "total_num"), "sliding_latency"
        )


def _event_time_options(settings: JobSettings) -> dict[str, timedelta]:
    return {
        "lateness": settings.lateness_or(LOG_LATENESS),
        "utc_offset": settings.utc_offset,
    }


def _repartition_by_hour(df: DataFrame) -> DataFrame:
    """Repartition by hour and key hash to avoid one small file per state partition per hour."""
    num_buckets = math.isqrt(shuffle_partitions(df.sparkSession))
    return df.repartition(
        "hour_folder", pmod(F.hash("wcm", "host_name"), lit(num_buckets))
    )

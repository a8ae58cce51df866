"""Jobs that publish application log entries as JSON call records and query the resulting topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from opslens.formats.calls import COLUMN_TO_JSON_KEY, encode_calls
from opslens.functions.clock import UTC_OFFSET
from opslens.jobs.streams import register_in_catalog, query_stream
from opslens.sinks.files import FileTable
from opslens.sinks.topics import TopicSink
from opslens.sources.schemas import APP_RECORDS
from opslens.sources.topics import Source
from opslens.streaming.catalog import JsonStream, load_stream_definition
from opslens.streaming.job import JobSettings, StreamingJob

CALL_LATENESS = timedelta(seconds=10)

ALL_CALLS = "SELECT * EXCEPT (rowtime) FROM calls"

CALLS_PER_MINUTE = """
    SELECT m, utc2local(window.start) AS window_start, count(*) AS call_count
    FROM calls
    GROUP BY m, window(rowtime, '60 seconds')
"""


def call_stream(
    source: Source,
    lateness: timedelta = CALL_LATENESS,
    utc_offset: timedelta = UTC_OFFSET,
) -> JsonStream:
    """Define the call stream: five string columns plus event time and processing time."""
    time_columns = {"event_time": "real_time(ts)", "proc_time": "arrived_at"}
    return JsonStream(source, COLUMN_TO_JSON_KEY, time_columns, lateness, utc_offset)


def publish_app_log_as_json(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    sink: TopicSink,
    topic: str,
) -> None:
    """Publish every application log entry to ``topic`` as a JSON call record."""
    with StreamingJob(spark, settings) as job:
        calls = encode_calls(job.read(source, APP_RECORDS))
        job.to_topics(calls.withColumn("topic", lit(topic)), "publish", sink)


def declare_calls(
    spark: SparkSession,
    source: Source,
    table: str,
    output: str,
    lateness: timedelta = CALL_LATENESS,
    utc_offset: timedelta = UTC_OFFSET,
) -> None:
    """Register a call topic in the catalog as ``database.table`` if not already registered."""
    register_in_catalog(spark, table, call_stream(source, lateness, utc_offset), output)


def query_calls(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    sql: str = CALLS_PER_MINUTE,
    table: str | None = None,
) -> FileTable:
    """Run SQL on the stream table ``calls`` and append the result (calls per minute by default).

    Records that are not JSON objects or lack a valid timestamp are quarantined. The latter remain
    in the table but are excluded from windows. If ``table`` (``database.table``) is given, the
    topic is registered under that name for other jobs to use, and read using its catalog
    definition.
    """
    stream = call_stream(
        source, settings.lateness_or(CALL_LATENESS), settings.utc_offset
    )
    if table is not None:
        register_in_catalog(spark, table, stream, settings.output)
        stream = load_stream_definition(spark, table, getattr(source, "properties", ()))
    return query_stream(spark, stream, "calls", settings, sql)

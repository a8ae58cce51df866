"""Jobs over JSON streams that are passed in directly or looked up by name in the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, substring_index

from opslens.functions.clock import HOUR, floor_time
from opslens.sinks.files import FileTable
from opslens.sinks.tables import KeyedTableSpec
from opslens.sources.broker import Properties
from opslens.sources.schemas import MESSAGES
from opslens.storage import Location
from opslens.streaming.catalog import (
    JsonStream,
    register_stream,
    load_stream_definition,
)
from opslens.streaming.job import JobSettings, StreamingJob

_HOURLY_SCHEMA = "hour_start timestamp_ntz, record_count bigint, untimed_count bigint, newest timestamp_ntz"
_HOURLY_AGGREGATIONS = {"record_count": F.sum, "untimed_count": F.sum, "newest": F.max}


def register_in_catalog(
    spark: SparkSession, table: str, stream: JsonStream, output: str
) -> None:
    """Register ``stream`` as ``database.table``, creating the database in ``output`` if needed."""
    register_stream(spark, table, stream, Location(spark, f"{output}/database").uri())


def query_stream(
    spark: SparkSession, stream: JsonStream, view: str, settings: JobSettings, sql: str
) -> FileTable:
    """Expose the stream as ``view``, append the SQL result and quarantine invalid records."""
    with StreamingJob(spark, settings) as job:
        decoded = stream.decode(job.read_undivided(stream.source, MESSAGES))
        report = stream.as_table(view).query(stream.rows(decoded), sql)
        invalid_df = decoded.filter("problem IS NOT NULL").select(
            "record_id", "body", "problem"
        )
        job.to_files(invalid_df, "quarantine")
        return job.to_files(report, "report")


def query_declared_stream(
    spark: SparkSession,
    table: str,
    settings: JobSettings,
    sql: str,
    properties: Properties = (),
) -> FileTable:
    """Run SQL on a stream registered in the catalog as ``database.name`` and append the result.

    The SQL refers to the stream as ``name``. ``properties`` configures the broker client, if any.
    """
    stream = load_stream_definition(spark, table, properties)
    return query_stream(spark, stream, _short_name(table), settings, sql)


def report_stream_progress(
    spark: SparkSession,
    tables: Sequence[str],
    settings: JobSettings,
    properties: Properties = (),
) -> DataFrame:
    """Track event-time progress per registered stream and arrival hour.

    Returns each hour's record count, the number of records without an event time, and the watermark
    at the end of the hour. Late records are always counted.
    """
    streams = {name: load_stream_definition(spark, name, properties) for name in tables}
    with StreamingJob(spark, settings) as job:
        hourly_tables = {
            name: job.to_keyed_table(
                _hour_counts(
                    stream.rows(stream.decode(job.read(stream.source, MESSAGES)))
                ),
                KeyedTableSpec.folding(
                    f"hours-{name}",
                    _HOURLY_SCHEMA,
                    ["hour_start"],
                    _HOURLY_AGGREGATIONS,
                ),
            )
            for name, stream in streams.items()
        }
    reports = (
        hourly_tables[name]
        .read()
        .withColumns(
            {"stream": lit(name), "watermark": col("newest") - stream.lateness}
        )
        for name, stream in streams.items()
    )
    cumulative_window = Window.partitionBy("stream").orderBy("hour_start")
    return reduce(DataFrame.union, reports).select(
        substring_index("stream", ".", -1).alias("stream_name"),
        "hour_start",
        "record_count",
        "untimed_count",
        F.max("watermark").over(cumulative_window).alias("watermark"),
    )


def _short_name(table: str) -> str:
    return table.rpartition(".")[2]


def _hour_counts(df: DataFrame) -> DataFrame:
    return df.select(
        floor_time(col("proc_time"), HOUR).alias("hour_start"),
        lit(1).cast("bigint").alias("record_count"),
        isnull("event_time").cast("bigint").alias("untimed_count"),
        col("event_time").alias("newest"),
    )

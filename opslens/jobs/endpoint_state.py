"""Stateful jobs that track running call counts and the latest log line per API endpoint."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from opslens.formats import logs
from opslens.formats.logs import API_LOG
from opslens.operators.per_key import ARRIVAL_ORDER
from opslens.sinks.tables import AppendTable, KeyedTableSpec, KeyedTable
from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import Source
from opslens.streaming.job import JobSettings, StreamingJob
from opslens.streaming.state import stream_expiring_counts, stream_running_aggregates

RUNNING_COUNTS = "record_id bigint, wcm string, running_count bigint"
LAST_LINES = KeyedTableSpec.keeping_last(
    "last_lines",
    "wcm string, record_id bigint, arrived_at timestamp_ntz, line string",
    keys=["wcm"],
    order=ARRIVAL_ORDER,
)

COUNT_TTL = timedelta(minutes=3)


def count_endpoint_calls(
    spark: SparkSession, source: Source, settings: JobSettings
) -> AppendTable:
    """Append the endpoint's running call count for every API log line."""
    with StreamingJob(spark, settings) as job:
        table = job.append_table("running_counts", RUNNING_COUNTS)
        stream_running_aggregates(
            job,
            _read_endpoint_calls(job, source).withColumn(
                "running_count", lit(1).cast("bigint")
            ),
            "running_counts",
            partial(_append_counts, table),
            keys=["wcm"],
            order=ARRIVAL_ORDER,
            folds={"running_count": F.sum},
        )
    return table


def count_recent_endpoint_calls(
    spark: SparkSession,
    source: Source,
    settings: JobSettings,
    time_to_live: timedelta = COUNT_TTL,
) -> AppendTable:
    """Append running call counts that reset after an endpoint is idle for ``time_to_live``."""
    with StreamingJob(spark, settings) as job:
        table = job.append_table("running_counts", RUNNING_COUNTS)
        stream_expiring_counts(
            job,
            _read_endpoint_calls(job, source),
            "running_counts",
            partial(_append_counts, table),
            key="wcm",
            time_to_live=time_to_live,
        )
    return table


def keep_last_lines(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Upsert each endpoint's most recently received log line into a keyed table."""
    with StreamingJob(spark, settings) as job:
        records = job.read(source, API_RECORDS)
        lines = API_LOG.lines(records, *ARRIVAL_ORDER, "line", wcm=logs.endpoint())
        return job.to_keyed_table(lines, LAST_LINES)


def _read_endpoint_calls(job: StreamingJob, source: Source) -> DataFrame:
    records = job.read_undivided(source, API_RECORDS)
    return API_LOG.lines(records, *ARRIVAL_ORDER, wcm=logs.endpoint("-"))


def _append_counts(table: AppendTable, counted: DataFrame, increment: int) -> None:
    table.append(counted.select(*table.schema.names), increment)

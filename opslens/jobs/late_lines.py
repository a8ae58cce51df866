"""Per-minute API call counts that account for late-arriving log lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from opslens.formats import logs
from opslens.operators.lateness import (
    SHARD_MAX_TIME_SPEC,
    counts_by_publication,
    find_late_lines,
    on_time_counts,
    prepare_shard_lines,
)
from opslens.operators.metrics import LOG_LATENESS
from opslens.sinks.files import FileTable, write_files
from opslens.sinks.parts import DatePartitioning
from opslens.sinks.tables import KeyedTableSpec, KeyedTable
from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import Source
from opslens.storage import cached
from opslens.streaming.job import JobSettings, StreamingJob
from opslens.streaming.state import stream_running_aggregates

_MINUTE_KEYS = ("window_start", "wcm")
_PUBLISHED_COLUMNS = ("published_calls", "published_fails")
_LATE_COLUMNS = ("late_calls", "late_fails")

ON_TIME_COUNTS = KeyedTableSpec.folding(
    "on_time",
    "window_start timestamp_ntz, wcm string, call_count bigint, fail_count bigint,"
    " dropped_count bigint",
    keys=_MINUTE_KEYS,
    folds=dict.fromkeys(("call_count", "fail_count", "dropped_count"), F.sum),
    periods=DatePartitioning("window_start"),
)
BACKFILLED_COUNTS = KeyedTableSpec.folding(
    "minute_counts",
    "window_start timestamp_ntz, wcm string, published_calls bigint, published_fails bigint,"
    " late_calls bigint, late_fails bigint",
    keys=_MINUTE_KEYS,
    folds=dict.fromkeys((*_PUBLISHED_COLUMNS, *_LATE_COLUMNS), F.sum),
    periods=DatePartitioning("window_start"),
)


def audit_late_lines(
    spark: SparkSession, source: Source, output: str, lateness: timedelta = LOG_LATENESS
) -> FileTable:
    """Write lines that reach their shard after their minute window has closed to an audit table."""
    late_lines = find_late_lines(source.read(spark, API_RECORDS), lateness)
    return write_files(late_lines, f"{output}/late_lines")


def count_on_time_calls(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Maintain per-minute counts as a live monitor reports them, counting late lines separately."""
    with StreamingJob(spark, settings) as job:
        table = job.keyed_table(ON_TIME_COUNTS)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(
                on_time_counts(batch_df, settings.lateness_or(LOG_LATENESS)), batch_id
            )

        records = job.read_undivided(source, API_RECORDS)
        lines = prepare_shard_lines(
            records, wcm=logs.endpoint(), is_fail=logs.is_fail()
        )
        stream_running_aggregates(
            job, lines, "on_time", merge_batch, **SHARD_MAX_TIME_SPEC
        )
    return table


def backfill_late_lines(
    spark: SparkSession, source: Source, settings: JobSettings
) -> KeyedTable:
    """Store per-minute counts as first published, then backfill lines that missed publication.

    Each line is counted once, by the first run that reads it, so the job is safe to rerun even
    after old log files have been deleted. Use :func:`corrected_counts` to read the table.
    """
    with StreamingJob(spark, settings) as job:
        table = job.keyed_table(BACKFILLED_COUNTS)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            lateness = settings.lateness_or(LOG_LATENESS)
            with cached(counts_by_publication(batch_df, lateness)) as counts:
                for is_late, columns in (
                    (False, _PUBLISHED_COLUMNS),
                    (True, _LATE_COLUMNS),
                ):
                    updates = counts.filter(col("missed_publication") == is_late)
                    updates = updates.drop("missed_publication").toDF(
                        *_MINUTE_KEYS, *columns
                    )
                    table.merge(updates.to(table.schema), 2 * batch_id + is_late)

        job.each_increment(job.read(source, API_RECORDS), "minute_counts", merge_batch)
    return table


def corrected_counts(stored_counts: DataFrame) -> DataFrame:
    """Return per-minute totals and whether the backfill inserted, updated or kept each row."""
    action = (
        when(isnull("late_calls"), "kept")
        .when(isnull("published_calls"), "inserted")
        .otherwise("updated")
    )
    return stored_counts.select(
        *_MINUTE_KEYS,
        (zeroifnull("published_calls") + zeroifnull("late_calls")).alias("call_count"),
        (zeroifnull("published_fails") + zeroifnull("late_fails")).alias("fail_count"),
        zeroifnull("late_calls").alias("backfilled_count"),
        action.alias("action"),
    )

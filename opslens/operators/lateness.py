"""Detect records that arrive too late for their window, evaluated per record.

Spark advances its watermark only between micro-batches, so the records it drops depend on batch
boundaries. The definitions here depend only on the records themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from opslens.formats import logs
from opslens.formats.logs import API_LOG
from opslens.formats.orders import window_end_ms
from opslens.functions.clock import MINUTE, SECOND, elapsed, floor_time
from opslens.operators.metrics import LOG_LATENESS
from opslens.operators.per_key import ARRIVAL_ORDER
from opslens.operators.running import running
from opslens.storage import materialize

SHARD_MAX_TIME_SPEC = {
    "keys": ["shard"],
    "order": ["shard_pos"],
    "folds": {"newest_time": F.max},
    "strictly_before": True,
}
"""Running aggregate of the shard's max event time before each :func:`prepare_shard_lines` row."""


def prepare_shard_lines(
    api_records: DataFrame, /, *passthrough_cols: str, **columns: Column
) -> DataFrame:
    """Return timestamped lines with their shard position, ready for :data:`SHARD_MAX_TIME_SPEC`."""
    lines = API_LOG.timed_lines(
        api_records, "shard", "shard_pos", *passthrough_cols, **columns
    )
    return lines.withColumn("newest_time", col("event_time"))


def find_late_lines(
    api_records: DataFrame, lateness: timedelta = LOG_LATENESS
) -> DataFrame:
    """Return lines whose minute window had already closed in their shard, with the seconds late."""
    late_lines = _with_max_event_time(api_records).filter(_is_late(lateness))
    return late_lines.select(
        "record_id",
        "shard",
        "event_time",
        _watermark(lateness).alias("watermark"),
        elapsed(_minute_start() + MINUTE, _watermark(lateness), SECOND).alias(
            "late_seconds"
        ),
    )


def count_dropped_by_lateness(
    api_records: DataFrame, lateness_values: Sequence[timedelta]
) -> DataFrame:
    """Count the lines that would be dropped per shard for each allowed lateness value."""
    delay = col("newest_time") - (_minute_start() + MINUTE)
    lateness_stats = [
        struct(
            lit(lateness // SECOND).alias("allowance_s"),
            count("*").alias("line_count"),
            count_if(col("overdue") >= lateness).alias("late_count"),
        )
        for lateness in lateness_values
    ]
    by_shard = (
        _with_max_event_time(api_records).withColumn("overdue", delay).groupBy("shard")
    )
    return by_shard.agg(array(*lateness_stats).alias("trials")).select(
        "shard", inline("trials")
    )


def on_time_counts(
    lines_with_max_time: DataFrame, lateness: timedelta = LOG_LATENESS
) -> DataFrame:
    """Count on-time calls, on-time failures and dropped late lines per minute and ``wcm``."""
    is_late = col("is_late")
    return (
        lines_with_max_time.withColumn("is_late", _is_late(lateness))
        .groupBy(_minute_start().alias("window_start"), "wcm")
        .agg(
            count_if(~is_late).alias("call_count"),
            count_if(~is_late & col("is_fail")).alias("fail_count"),
            count_if(is_late).alias("dropped_count"),
        )
    )


def counts_by_publication(
    api_records: DataFrame, lateness: timedelta = LOG_LATENESS
) -> DataFrame:
    """Count calls and failures by minute, ``wcm`` and whether they arrived after publication."""
    calls = API_LOG.timed_lines(
        api_records, "arrived_at", wcm=logs.endpoint(), is_fail=logs.is_fail()
    )
    missed_publication = col("arrived_at") >= col("window_start") + (MINUTE + lateness)
    return (
        calls.withColumn("window_start", _minute_start())
        .groupBy("window_start", "wcm", missed_publication.alias("missed_publication"))
        .agg(count("*").alias("call_count"), count_if("is_fail").alias("fail_count"))
    )


def order_time_violations(orders: DataFrame) -> DataFrame:
    """Find orders that arrived out of event-time order and flag those whose window had closed."""
    order_times = orders.select(*ARRIVAL_ORDER, "order_time")
    materialized = materialize(order_times, "order-times").withColumn(
        "max_before", col("order_time")
    )
    # Including the current row is safe: an order below the running maximum cannot have set it.
    with_running_max = running(materialized, [], ARRIVAL_ORDER, {"max_before": F.max})
    order_time = col("order_time")
    max_before = col("max_before")
    return with_running_max.filter(order_time < max_before).select(
        "record_id",
        order_time,
        max_before,
        (max_before - order_time).alias("behind_ms"),
        (window_end_ms(order_time) <= max_before).alias("is_dropped"),
    )


def _with_max_event_time(api_records: DataFrame) -> DataFrame:
    lines = materialize(prepare_shard_lines(api_records, "record_id"), "shard-times")
    return running(lines, **SHARD_MAX_TIME_SPEC)


def _minute_start() -> Column:
    return floor_time(col("event_time"), MINUTE)


def _watermark(lateness: timedelta) -> Column:
    return col("newest_time") - lateness


def _is_late(lateness: timedelta) -> Column:
    return col("newest_time").isNotNull() & (
        _minute_start() + MINUTE <= _watermark(lateness)
    )

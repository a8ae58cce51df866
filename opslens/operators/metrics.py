"""Windowed call count, latency, failure and timeout metrics for the logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, count_if, expr, lit, when

from opslens.formats import logs
from opslens.formats.logs import API_LOG, APP_LOG, LogFormat
from opslens.functions.clock import MINUTE, UTC_OFFSET
from opslens.operators.per_key import ARRIVAL_ORDER
from opslens.operators.running import running
from opslens.operators.windows import event_time_windows
from opslens.storage import materialize

LOG_LATENESS = timedelta(seconds=5)
"""Default watermark delay for out-of-order lines in a log stream."""

METRICS = ("call_count", "avg_time", "fail_count", "timeout_count")
CALL_SUM_AGGS = dict.fromkeys(
    ("call_count", "response_sum", "fail_count", "timeout_count"), F.sum
)


def call_columns() -> dict[str, Column]:
    """Return the input columns required by :func:`call_metric_aggs`."""
    return {"response_ms": logs.response_ms(), "is_fail": logs.is_fail()}


def call_metric_aggs() -> list[Column]:
    """Return the aggregate expressions that compute :data:`METRICS`."""
    return [
        count("*").alias("call_count"),
        avg("response_ms").alias("avg_time"),
        count_if("is_fail").alias("fail_count"),
        count_if(logs.is_timeout(col("response_ms"))).alias("timeout_count"),
    ]


def call_partial_aggs() -> list[Column]:
    """Return partial aggregates for the call metrics.

    Merge them with :data:`CALL_SUM_AGGS` and finalize them with :func:`finalize_metrics`.
    """
    call_count, _, *other_aggs = call_metric_aggs()
    return [call_count, F.sum("response_ms").alias("response_sum"), *other_aggs]


def finalize_metrics(partials_df: DataFrame) -> DataFrame:
    """Convert the partial aggregates from :func:`call_partial_aggs` to :data:`METRICS`."""
    averaged_df = partials_df.withColumn(
        "response_sum", col("response_sum") / col("call_count")
    )
    return averaged_df.withColumnRenamed("response_sum", "avg_time")


def minute_metrics(
    records: DataFrame,
    log_format: LogFormat,
    lateness: timedelta = LOG_LATENESS,
    /,
    **keys: Column,
) -> DataFrame:
    """Compute :data:`METRICS` per minute and ``keys``, which are expressions over log fields."""
    calls_df = log_format.timed_lines(records, **keys, **call_columns())
    return event_time_windows(
        calls_df, list(keys), call_metric_aggs(), size=MINUTE, lateness=lateness
    )


def endpoint_metrics_per_minute(
    api_records: DataFrame, lateness: timedelta = LOG_LATENESS
) -> DataFrame:
    """Compute :data:`METRICS` per minute and API endpoint (``wcm``)."""
    return minute_metrics(api_records, API_LOG, lateness, wcm=logs.endpoint())


def caller_minutes(
    api_records: DataFrame, lateness: timedelta = LOG_LATENESS
) -> DataFrame:
    """Compute :data:`METRICS` per minute, calling service and API endpoint (``fwcm``)."""
    key = concat_ws(",", logs.field_or_name("f"), logs.endpoint())
    return minute_metrics(api_records, API_LOG, lateness, fwcm=key)


def method_metrics_per_minute(app_records: DataFrame) -> DataFrame:
    """Compute :data:`METRICS` per minute and application ``method``."""
    return minute_metrics(app_records, APP_LOG, method=logs.field_or_name("method"))


def count_window_metrics(api_records: DataFrame, size: int) -> DataFrame:
    """Compute metrics per complete window of ``size`` calls, in arrival order across all shards."""
    calls_df = API_LOG.lines(api_records, *ARRIVAL_ORDER, **call_columns())
    unit_counts_df = materialize(calls_df, "calls").withColumn("call_no", lit(1))
    numbered_df = running(unit_counts_df, [], ARRIVAL_ORDER, {"call_no": F.sum})
    block_no = expr(f"(call_no - 1) div {size} + 1").alias("block_no")
    position_in_block = col("call_no") - (col("block_no") - 1) * size
    grouped = numbered_df.select("*", block_no).groupBy("block_no")
    metrics_df = grouped.agg(
        F.max(when(position_in_block == 1, col("record_id"))).alias("first_record_id"),
        F.max(when(position_in_block == size, col("record_id"))).alias(
            "last_record_id"
        ),
        *call_metric_aggs(),
    )
    return metrics_df.filter(col("call_count") == size).drop("call_count")


def host_calls(
    api_records: DataFrame, /, *passthrough_cols: str, **extra_cols: Column
) -> DataFrame:
    """Return timestamped API calls with endpoint (``wcm``), ``host_name`` and ``response_ms``."""
    return API_LOG.timed_lines(
        api_records,
        *passthrough_cols,
        wcm=logs.endpoint("->"),
        host_name=logs.host(),
        response_ms=logs.response_ms(),
        **extra_cols,
    )


def host_latency(
    api_records: DataFrame,
    size: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta = LOG_LATENESS,
    utc_offset: timedelta = UTC_OFFSET,
) -> DataFrame:
    """Compute the average response time and call count per endpoint, host and window."""
    windowed_df = event_time_windows(
        host_calls(api_records),
        ["wcm", "host_name"],
        [avg("response_ms").alias("avg_time"), count("*").alias("total_num")],
        size=size,
        slide=slide,
        lateness=lateness,
        utc_offset=utc_offset,
    )
    return windowed_df.select(
        "wcm",
        "host_name",
        "avg_time",
        "total_num",
        col("window_start").alias("start_time"),
        col("window_end").alias("end_time"),
    )

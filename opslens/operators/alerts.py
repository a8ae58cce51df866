"""Generate alert rows from individual log lines and per-minute threshold breaches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from opslens.formats import logs
from opslens.formats.logs import API_LOG, APP_LOG, LogFormat
from opslens.functions.clock import MINUTE, floor_time, real_time
from opslens.functions.fields import field
from opslens.operators.metrics import (
    call_columns,
    call_metric_aggs,
    endpoint_metrics_per_minute,
    method_metrics_per_minute,
)
from opslens.operators.per_key import fold_per_key
from opslens.operators.spans import merge_runs
from opslens.storage import materialize

SERVER_ERROR = "500"
CAUSE_FIELDS = ("hostname", "f", "err_no")


@dataclass(frozen=True)
class Thresholds:
    """Counts per minute at which an endpoint or method raises an alert."""

    calls: int
    failures: int
    timeouts: int

    def reason(self) -> Column:
        """Return the name of the first threshold a row of per-minute metrics reaches, or null."""
        return (
            when(col("call_count") >= self.calls, "calls")
            .when(col("fail_count") >= self.failures, "failures")
            .when(col("timeout_count") >= self.timeouts, "timeouts")
        )


# Default thresholds for the API and application logs.
API_THRESHOLDS = Thresholds(calls=3000, failures=100, timeouts=100)
APP_THRESHOLDS = Thresholds(calls=5000, failures=100, timeouts=200)


def is_server_error() -> Column:
    return (field("err_no") == SERVER_ERROR) & logs.is_fail()


def mentions_server_error() -> Column:
    """Return a cheap error alert prefilter with no false negatives and few false positives."""
    return col("line").contains(f"err_no={SERVER_ERROR}")


def mentions_slow_step() -> Column:
    """Return a cheap slow-step alert prefilter with no false negatives and few false positives."""
    return col("line").contains("algorithms")


def error_alerts(api_records: DataFrame) -> DataFrame:
    """Return one alert per failed API call with a server error; ``alert_time`` is the raw ``t``."""
    details = {
        "alert_time": field("t"),
        "wcm": logs.endpoint(),
        **{
            name: field(name, default="")
            for name in ("logid", "err_no", "msg", "hostname")
        },
    }
    candidates = api_records.filter(mentions_server_error())
    lines = API_LOG.lines(
        candidates, "record_id", is_alert=is_server_error(), **details
    )
    return lines.filter("is_alert").drop("is_alert")


def slow_step_alerts(app_records: DataFrame) -> DataFrame:
    """Return one alert per line reporting a slow algorithm; ``alert_time`` is the raw ``t``."""
    details = {
        "alert_time": field("t"),
        "algorithms": field("algorithms"),
        "item_id": field("id", default=""),
        "err_msg": field("err_msg", default=""),
    }
    lines = APP_LOG.lines(
        app_records.filter(mentions_slow_step()), "record_id", **details
    )
    return lines.filter("algorithms IS NOT NULL")


def threshold_alerts(
    minute_metrics: DataFrame, subject_col: str, thresholds: Thresholds
) -> DataFrame:
    """Return one alert per metrics row that reaches a threshold, with the triggering count."""
    kind = col("kind")
    breaches = minute_metrics.withColumn("kind", thresholds.reason()).filter(
        kind.isNotNull()
    )
    return breaches.select(
        kind,
        col(subject_col).alias("subject"),
        col("window_start").alias("alert_time"),
        _count_for_reason(kind).alias("measured"),
    )


def build_alert_feed(
    api_records: DataFrame,
    app_records: DataFrame,
    api_thresholds: Thresholds = API_THRESHOLDS,
    app_thresholds: Thresholds = APP_THRESHOLDS,
) -> DataFrame:
    """Union both logs' line and threshold alerts with valid timestamps into a common schema."""
    feeds: list[tuple[LogFormat, DataFrame]] = [
        (API_LOG, _to_alert_feed(error_alerts(api_records), "error", "wcm")),
        (
            APP_LOG,
            _to_alert_feed(slow_step_alerts(app_records), "algorithm", "algorithms"),
        ),
        (
            API_LOG,
            threshold_alerts(
                endpoint_metrics_per_minute(api_records), "wcm", api_thresholds
            ),
        ),
        (
            APP_LOG,
            threshold_alerts(
                method_metrics_per_minute(app_records), "method", app_thresholds
            ),
        ),
    ]
    tagged_feeds = (
        alerts.select(lit(log.name).alias("log_name"), "*") for log, alerts in feeds
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def find_alert_incidents(
    minute_metrics: DataFrame, subject_col: str, thresholds: Thresholds
) -> DataFrame:
    """Merge each subject's consecutive alerting minutes into incidents with total counts."""
    start = col("window_start")
    end = col("window_end")
    spans = minute_metrics.filter(thresholds.reason().isNotNull()).withColumns(
        {"bucket": start, "first_at": start, "last_at": end, "minute_count": lit(1)}
    )
    aggregations = dict.fromkeys(
        ("minute_count", "call_count", "fail_count", "timeout_count"), F.sum
    )
    incidents = merge_runs(spans, [subject_col], MINUTE, aggregations)
    return incidents.withColumnsRenamed(
        {"first_at": "episode_start", "last_at": "episode_end"}
    )


def alert_causes(
    api_records: DataFrame, thresholds: Thresholds = API_THRESHOLDS
) -> DataFrame:
    """Break down each threshold alert's line count by host, caller and error number.

    The log is parsed once and pre-aggregated by all three dimensions.
    """
    causes = {name: field(name, default="") for name in CAUSE_FIELDS}
    window_keys = ["window_start", "wcm"]
    calls = API_LOG.timed_lines(
        api_records, wcm=logs.endpoint(), **causes, **call_columns()
    )
    calls = calls.withColumn("window_start", floor_time(col("event_time"), MINUTE))
    counts = (
        calls.groupBy(*window_keys, *causes).agg(*call_metric_aggs()).drop("avg_time")
    )
    counts = materialize(counts, "causes")

    aggregations = dict.fromkeys(("call_count", "fail_count", "timeout_count"), F.sum)
    alerts = threshold_alerts(
        fold_per_key(counts, window_keys, aggregations), "wcm", thresholds
    )
    alerts = alerts.toDF("alert_reason", "wcm", "window_start", "measured")
    line_count = _count_for_reason(col("alert_reason"))
    contributions = counts.join(alerts, window_keys).withColumn(
        "line_count", line_count
    )
    alert_keys = [*window_keys, "alert_reason", "measured"]
    by_field = contributions.filter("line_count > 0").unpivot(
        [*alert_keys, "line_count"], list(causes), "field_name", "field_value"
    )
    return fold_per_key(
        by_field, [*alert_keys, "field_name", "field_value"], {"line_count": F.sum}
    )


def _count_for_reason(reason: Column) -> Column:
    return (
        when(reason == "calls", col("call_count"))
        .when(reason == "failures", col("fail_count"))
        .otherwise(col("timeout_count"))
    )


def _to_alert_feed(line_alerts: DataFrame, kind: str, subject_col: str) -> DataFrame:
    return line_alerts.select(
        lit(kind).alias("kind"),
        col(subject_col).alias("subject"),
        real_time(col("alert_time")).alias("alert_time"),
        lit(1).cast("bigint").alias("measured"),
    ).filter(col("alert_time").isNotNull())

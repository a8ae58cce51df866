"""Service health reports computed from raw API log records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from opslens.formats import logs
from opslens.formats.logs import API_LOG
from opslens.functions.clock import DAY, HOUR, MINUTE, SECOND, elapsed, floor_time
from opslens.functions.fields import field
from opslens.operators.alerts import is_server_error
from opslens.operators.graph import shortest_hops
from opslens.operators.metrics import call_columns, call_metric_aggs
from opslens.operators.spans import as_spans, merge_per_bucket, with_previous_span_end
from opslens.storage import materialize

SILENCE_THRESHOLD = timedelta(minutes=15)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
PERCENTILE_ACCURACY = 2000
"""The relative rank error of a percentile is at most ``1 / PERCENTILE_ACCURACY``."""


def metrics_rollup(records: DataFrame) -> DataFrame:
    """Compute hourly and daily metrics per service, including peak calls per minute.

    Averages are computed from per-minute response time totals, so every call has equal weight.
    """
    calls = API_LOG.timed_lines(records, service=logs.service(), **call_columns())
    per_minute = calls.groupBy(_minute(), "service").agg(
        *call_metric_aggs(), F.sum("response_ms").alias("total_time")
    )
    starts = {
        "hour": floor_time(col("minute"), HOUR),
        "day": floor_time(col("minute"), DAY),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        per_minute.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "service")
        .agg(
            F.sum("call_count").alias("call_count"),
            (F.sum("total_time") / F.sum("call_count")).alias("avg_time"),
            F.sum("fail_count").alias("fail_count"),
            F.sum("timeout_count").alias("timeout_count"),
            F.max("call_count").alias("peak_minute_calls"),
        )
    )


def top_endpoints(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top endpoints per day by calls, failures and timeouts, breaking ties by name."""
    calls = API_LOG.timed_lines(records, wcm=logs.endpoint(), **call_columns())
    measures = {
        "call_count": "calls",
        "fail_count": "failures",
        "timeout_count": "timeouts",
    }
    per_day = (
        calls.groupBy(_day(), "wcm")
        .agg(*call_metric_aggs())
        .withColumnsRenamed(measures)
    )
    counts = per_day.unpivot(
        ["log_day", "wcm"], list(measures.values()), "measure", "line_count"
    )
    # Filtering on row_number lets Spark keep only each task's top N rows before the shuffle.
    window = Window.partitionBy("log_day", "measure").orderBy(desc("line_count"), "wcm")
    rank = row_number().over(window).alias("place")
    ranked = counts.filter("line_count > 0").select(
        "log_day", "measure", rank, "wcm", "line_count"
    )
    return ranked.filter(col("place") <= top_n)


def find_counter_mismatches(records: DataFrame) -> DataFrame:
    """Find days and services where counters and metrics disagree on failed or slow calls.

    Counters treat any ``s`` other than 1 as a failure and parse only integer response times,
    counting negative ones as slow. Metrics treat only a missing or zero ``s`` as a failure and
    also parse fractional response times.
    """
    conditions = {
        "metric_fails": logs.is_fail(),
        "counter_fails": logs.outcome() == "fail",
        "metric_slow": logs.is_timeout(logs.response_ms()),
        "counter_slow": logs.latency_bucket() == "time3",
    }
    calls = API_LOG.timed_lines(records, service=logs.service(), **conditions)
    counts = calls.groupBy(_day(), "service").agg(
        *(count_if(name).alias(name) for name in conditions)
    )
    return counts.filter("metric_fails != counter_fails OR metric_slow != counter_slow")


def gap_filled_minute_counts(records: DataFrame) -> DataFrame:
    """Count calls and failures for all 1440 minutes of each day with calls; outages show as 0."""
    calls = API_LOG.timed_lines(records, is_fail=logs.is_fail())
    counts = struct(count("*").alias("calls"), count_if("is_fail").alias("fails"))
    per_minute = calls.groupBy(_minute()).agg(counts.alias("counts"))
    per_day = per_minute.groupBy(floor_time(col("minute"), DAY).alias("day")).agg(
        map_from_entries(collect_list(struct("minute", "counts"))).alias("by_minute")
    )
    minute_offsets = sequence(lit(0), lit(DAY // MINUTE - 1))
    minute_spine = per_day.withColumn("step", explode(minute_offsets))
    minute_start = col("day") + col("step") * MINUTE
    minute_counts = try_element_at("by_minute", minute_start)
    return minute_spine.select(
        minute_start.alias("minute_start"),
        zeroifnull(minute_counts["calls"]).alias("call_count"),
        zeroifnull(minute_counts["fails"]).alias("fail_count"),
    )


def silent_periods(
    records: DataFrame, min_gap: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Find gaps of at least ``min_gap`` in each service's log, which count thresholds miss."""
    calls = API_LOG.timed_lines(records, service=logs.service())
    spans = merge_per_bucket(as_spans(calls, "event_time", min_gap), ["service"], {})
    last_seen = col("previous_at")
    next_seen = col("first_at")
    return (
        with_previous_span_end(spans, ["service"], min_gap)
        .filter("follows_gap")
        .select(
            "service",
            last_seen.alias("last_seen"),
            next_seen.alias("next_seen"),
            elapsed(last_seen, next_seen, SECOND).alias("silent_seconds"),
        )
    )


def latency_percentiles(records: DataFrame) -> DataFrame:
    """Estimate median and tail latency per day and service using mergeable quantile sketches."""
    calls = API_LOG.timed_lines(
        records, service=logs.service(), response_ms=logs.response_ms()
    )
    quantiles = percentile_approx(
        "response_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return calls.groupBy(_day(), "service").agg(
        count("*").alias("call_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def failure_reach(records: DataFrame) -> DataFrame:
    """Find the transitive dependents of each service with a server error, with hop counts."""
    calls = API_LOG.lines(
        records, source=field("w"), target=field("f"), failed=is_server_error()
    )
    edges = calls.filter("source IS NOT NULL").groupBy("source", "target")
    call_graph = materialize(edges.agg(bool_or("failed").alias("failed")), "call-graph")
    failed_services = call_graph.filter("failed").select(col("source").alias("root"))
    dependents = shortest_hops(call_graph.filter("target IS NOT NULL"), failed_services)
    return dependents.toDF("failed_service", "dependent", "hops")


def _minute() -> Column:
    return floor_time(col("event_time"), MINUTE).alias("minute")


def _day() -> Column:
    return col("event_time").cast("date").alias("log_day")

"""Daily counters for the API and application logs.

The day is extracted from each line's text without validation, so counters include lines that are
excluded from event-time windows. Lines are always pre-aggregated by their attributes, and only
the aggregated counts are exploded into the counters that each line contributes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from opslens.formats import logs
from opslens.formats.logs import API_LOG, LogFormat
from opslens.functions.fields import field
from opslens.operators.hosts import with_host_class
from opslens.operators.per_key import fold_per_key

_LINE_COUNT = {"line_count": F.sum}


def count_lines(
    records: DataFrame, log: LogFormat, /, *input_cols: str, **attributes: Column
) -> DataFrame:
    """Compute ``line_count`` by ``attributes``, derived from log fields and ``input_cols``."""
    lines = log.all_records(records, *input_cols, **attributes)
    return lines.groupBy(*attributes).agg(count("*").alias("line_count"))


def api_counter_columns() -> dict[str, Column]:
    """Return the grouping columns for the line counts passed to :func:`api_counters`."""
    return {
        "log_day": logs.log_day(),
        "service": logs.service(),
        "endpoint": logs.endpoint("-"),
        "outcome": logs.outcome(),
        "bucket": logs.latency_bucket(),
        "hostname": logs.host(),
    }


def api_counters(counts: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Build named counters for outcomes (overall, service, endpoint), latency and host class."""
    return _aggregate_named_counters(
        with_host_class(_drop_null_days(counts), host_rules),
        concat(lit("api_"), _counter_name("outcome", "log_day")),
        _counter_name("service", "outcome", "log_day"),
        _counter_name("endpoint", "outcome", "log_day"),
        _counter_name("endpoint", "log_day", "bucket"),
        when(
            col("host_class").isNotNull(),
            _counter_name(lit("api"), "host_class", "log_day"),
        ),
    )


def app_counter_columns() -> dict[str, Column]:
    """Return the grouping columns for the line counts passed to :func:`app_counters`."""
    return {
        "log_day": logs.log_day(),
        "method": field("method", default="m"),
        "outcome": logs.outcome(),
        "bucket": logs.latency_bucket(),
    }


def app_counters(counts: DataFrame) -> DataFrame:
    """Build named counters for outcomes (overall and per method) and latency per method."""
    return _aggregate_named_counters(
        _drop_null_days(counts),
        concat(lit("app_"), _counter_name("outcome", "log_day")),
        _counter_name("method", "outcome", "log_day"),
        _counter_name("method", "log_day", "bucket"),
    )


def add_up_counters(counters: DataFrame) -> DataFrame:
    """Sum ``counter_value`` by ``counter_name``."""
    return fold_per_key(counters, ["counter_name"], {"counter_value": F.sum})


def daily_outcomes(records: DataFrame) -> DataFrame:
    """Count daily successes and failures overall, per service and per endpoint."""
    scopes = {"all": lit(""), "service": col("service"), "endpoint": col("endpoint")}
    scope_structs = [
        struct(lit(scope).alias("scope"), subject.alias("subject"))
        for scope, subject in scopes.items()
    ]
    counts = _count_dated_api_lines(records, "service", "endpoint", "outcome")
    scoped_counts = counts.select("*", inline(array(*scope_structs)))
    return fold_per_key(
        scoped_counts, ["log_day", "scope", "subject", "outcome"], _LINE_COUNT
    )


def daily_latency_buckets(records: DataFrame) -> DataFrame:
    """Count API calls per day, endpoint and latency bucket."""
    return _count_dated_api_lines(records, "endpoint", "bucket").withColumnRenamed(
        "endpoint", "wcm"
    )


def daily_host_counts(records: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Count API calls per day and host class, excluding hosts that match no rule."""
    classified = with_host_class(
        _count_dated_api_lines(records, "hostname"), host_rules
    )
    matched = classified.filter(col("host_class").isNotNull())
    return fold_per_key(matched, ["log_day", "host_class"], _LINE_COUNT)


def _count_dated_api_lines(records: DataFrame, *attributes: str) -> DataFrame:
    columns = api_counter_columns()
    group_cols = {name: columns[name] for name in ("log_day", *attributes)}
    return _drop_null_days(count_lines(records, API_LOG, **group_cols))


def _drop_null_days(counts: DataFrame) -> DataFrame:
    return counts.filter(col("log_day").isNotNull())


def _counter_name(*parts: str | Column) -> Column:
    return concat_ws("-", *parts)


def _aggregate_named_counters(counts: DataFrame, *names: Column) -> DataFrame:
    exploded = counts.select(
        explode(array(*names)).alias("counter_name"),
        col("line_count").alias("counter_value"),
    )
    return add_up_counters(exploded.filter(col("counter_name").isNotNull()))

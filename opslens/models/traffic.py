"""Baseline call volume per service and hour of the day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from opslens.formats import logs
from opslens.formats.logs import API_LOG
from opslens.functions.clock import HOUR, time_literal
from opslens.storage import materialize

MODEL_SCHEMA = "service string, hour int, expected_calls double"

# A burst exceeds this multiple of the hour's median count by this many Poisson standard deviations.
BURST_FACTOR = 2
BURST_DEVIATIONS = 3


def hourly_calls(api_records: DataFrame) -> DataFrame:
    """Count ``calls`` per ``service``, ``day`` and ``hour``, and materialize them for reuse."""
    lines = API_LOG.timed_lines(api_records, service=logs.service())
    day = col("event_time").cast("date").alias("day")
    hour = F.hour("event_time").alias("hour")
    hourly = lines.groupBy("service", day, hour).agg(F.count("*").alias("calls"))
    return materialize(hourly, "hourly-calls")


@dataclass(frozen=True)
class TrafficBaseline:
    """A baseline of ``expected_calls`` per ``service`` and ``hour``."""

    expectations: DataFrame

    @classmethod
    def fit(cls, hourly: DataFrame, days: Sequence[date]) -> TrafficBaseline:
        """Fit the baseline on the output of :func:`hourly_calls`, using only the given ``days``.

        A few days of data for one service are noisy, so hourly traffic is pooled across services.
        Pooling removes per-service bursts and takes the upper median across days to favor days
        without an outage. The baseline is the median of a service's share of the pooled traffic
        and its own counts for that hour, which rejects one-off outliers but keeps daily peaks.
        """
        if not days:
            raise ValueError("a baseline needs at least one day to learn from")
        service_hours = _counts_per_hour(hourly, days).withColumn(
            "calm", _replace_bursts_with_median("counts")
        )
        smoothed = [col("calm")[index] for index in range(len(days))]
        day_totals = sort_array(array(*(F.sum(count) for count in smoothed)))
        hourly_totals = service_hours.groupBy("hour").agg(
            day_totals[len(days) // 2].alias("normal_total"),
            F.sum(sum(smoothed)).alias("calm_total"),
        )
        service_window = Window.partitionBy("service")
        share = try_divide(
            F.sum(sum(smoothed)).over(service_window),
            F.sum("calm_total").over(service_window),
        )
        # At most 24 rows are broadcast.
        pooled = service_hours.join(broadcast(hourly_totals), "hour").withColumn(
            "pooled", zeroifnull(share) * col("normal_total")
        )
        estimates = sort_array(array_append("counts", col("pooled")))
        median = (estimates[len(days) // 2] + estimates[(len(days) + 1) // 2]) / 2
        return cls(
            pooled.select("service", "hour", F.round(median, 6).alias("expected_calls"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrafficBaseline:
        return cls(spark.read.schema(MODEL_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.expectations.write.parquet(path)

    def compare(self, hourly: DataFrame, day: date) -> DataFrame:
        """Return actual and expected calls for every known service and every hour of ``day``."""
        actual = hourly.filter(col("day") == day)
        hour_start = time_literal(datetime.combine(day, time())) + col("hour") * HOUR
        return self.expectations.join(actual, ["service", "hour"], "left").select(
            "service",
            hour_start.alias("hour_start"),
            zeroifnull("calls").alias("actual_calls"),
            "expected_calls",
        )


def _counts_per_hour(hourly: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build a zero-filled array of per-day ``counts`` for each service and all 24 hours."""
    observed = hourly.filter(col("day").isin(*days)).select(
        "service", "day", col("hour").alias("seen_hour"), "calls"
    )
    all_hours = observed.withColumn("hour", explode(sequence(lit(0), lit(23))))
    calls = when(col("hour") == col("seen_hour"), col("calls")).otherwise(0)
    counts = [F.sum(when(col("day") == day, calls).otherwise(0.0)) for day in days]
    return all_hours.groupBy("service", "hour").agg(array(*counts).alias("counts"))


def _replace_bursts_with_median(counts_col: str) -> Column:
    """Replace each burst in an array of counts with the array's lower median."""
    median = get(sort_array(counts_col), ((size(counts_col) - 1) / 2).cast("int"))
    threshold = BURST_FACTOR * median + BURST_DEVIATIONS * sqrt(median + 1)
    return transform(
        counts_col, lambda count: when(count > threshold, median).otherwise(count)
    )

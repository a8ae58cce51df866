"""Reports and models for the services behind the API."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslens.models.failures import FEATURES, FailureModel, call_features
from opslens.models.traffic import TrafficBaseline, hourly_calls
from opslens.plans.data import create_output_dir, table
from opslens.reports import services
from opslens.storage import materialize


def service_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily metrics per service, including peak calls per minute."""
    return services.metrics_rollup(table(spark, data_dir, "api_log"))


def daily_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three endpoints per day by calls, failures and timeouts."""
    return services.top_endpoints(table(spark, data_dir, "api_log"))


def counter_metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and services where counters and metrics disagree on failed or slow calls."""
    return services.find_counter_mismatches(table(spark, data_dir, "api_log"))


def dense_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and failures for every minute of each logged day, filling gaps with zeros."""
    return services.gap_filled_minute_counts(table(spark, data_dir, "api_log"))


def silent_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of 15 minutes or more in which a service logged nothing."""
    return services.silent_periods(table(spark, data_dir, "api_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 response times per day and service."""
    return services.latency_percentiles(table(spark, data_dir, "api_log"))


def service_failure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents of each failing service."""
    return services.failure_reach(table(spark, data_dir, "api_log"))


def traffic_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly calls per service on 1 March 2024 to a baseline from the prior two days."""
    hourly = hourly_calls(table(spark, data_dir, "api_log"))
    path = f"{create_output_dir(spark)}/model"
    TrafficBaseline.fit(hourly, [date(2024, 2, 28), date(2024, 2, 29)]).save(path)
    return TrafficBaseline.load(spark, path).compare(hourly, date(2024, 3, 1))


def call_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for every fifth call of each shard, training on the rest."""
    features = call_features(table(spark, data_dir, "api_log"))
    is_held_out = (col("shard_pos") % 5 == 0).alias("is_held_out")
    calls = materialize(
        features.select("record_id", "is_fail", is_held_out, *FEATURES), "calls"
    )
    path = f"{create_output_dir(spark)}/model"
    FailureModel.fit(calls.filter("NOT is_held_out")).save(path)
    scored = FailureModel.load(path).score(calls.filter("is_held_out"))
    return scored.select("record_id", "is_fail", "fail_probability")

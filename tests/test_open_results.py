"""Tests for queries with no exact SQL reference: estimates, models and implementation-defined output."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from opslens.models.traffic import TrafficBaseline
from opslens.plans import logs, services
from opslens.plans.expected import with_shared_views
from opslens.reports.events import estimated_active_users
from opslens.reports.log_content import find_heavy_hitter_clients
from tests.awkward_tables import write_edge_case_tables
from tests.support import create_df, collect_sorted, run_sql


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, larger_dir, tmp_path_factory):
    if request.param == "sample":
        return larger_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, with_shared_views(sql))[1]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT event_time::DATE, w, list_sort(list(response_ms)) FROM api_calls GROUP BY ALL"
    groups = run_reference_sql(data_dir, sql)
    estimates = collect_sorted(services.latency_percentiles_approx(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (day, w, len(values)) for day, w, values in groups
    ]
    for (*_, values), row in zip(groups, estimates):
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_active_user_estimates_are_accurate_and_ignore_duplicates(spark):
    visits_df = spark.range(400_000).selectExpr(
        "id % 7 AS tid",
        "id AS uid",
        "date_add(DATE '2024-02-01', int(id % 2)) AS visit_time",
    )
    estimates = collect_sorted(estimated_active_users(visits_df).drop("visit_count"))
    assert [row[1:] for row in estimates] == [
        pytest.approx((200_000, 200_000), rel=0.03),
        pytest.approx((200_000, 400_000), rel=0.03),
    ]
    duplicated_df = visits_df.filter("uid > 90000").union(visits_df).repartition(5)
    assert (
        collect_sorted(estimated_active_users(duplicated_df).drop("visit_count"))
        == estimates
    )


def assert_heavy_clients(
    actual: list[tuple], counts: dict[str, int], total: int
) -> None:
    assert {ip for ip, n in counts.items() if n >= 0.01 * total} <= {
        ip for ip, _, _ in actual
    }
    for ip, estimate, reported_total in actual:
        assert reported_total == total and counts[ip] >= 0.005 * total
        assert abs(estimate - counts[ip]) <= 0.005 * total


def test_heavy_hitter_clients_are_detected(spark, data_dir):
    sql = "SELECT value, count(*) FROM app_fields WHERE name = 'ip' GROUP BY value"
    counts = dict(run_reference_sql(data_dir, sql))
    actual = collect_sorted(logs.heavy_client_ips_approx(spark, data_dir))
    assert_heavy_clients(actual, counts, sum(counts.values()))


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    records_df = spark.range(300_000, numPartitions=7).selectExpr(
        f"'t=1&ip=' || {ip_expr} AS line"
    )
    assert_heavy_clients(
        collect_sorted(find_heavy_hitter_clients(records_df)), {"heavy": 3000}, 300_000
    )


def test_partition_assignment(spark, data_dir):
    sql = """
        SELECT record_id, (shard % 4 + 4) % 4, sender,
               (rank() OVER (PARTITION BY shard ORDER BY shard_pos) - 1) % 4
        FROM api_log
    """
    expected = run_reference_sql(data_dir, sql)
    actual = collect_sorted(logs.sink_partition_assignment(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (n, fixed, round_robin) for n, fixed, _, round_robin in expected
    ]
    key_partitions = {(record[2], row[3]) for record, row in zip(expected, actual)}
    assert len(key_partitions) == len(dict(key_partitions))
    assert len(set(dict(key_partitions).values())) >= 3 and set(
        dict(key_partitions).values()
    ) <= {0, 1, 2, 3}


def test_traffic_baseline_outperforms_naive_forecast(spark, larger_dir):
    sql = (
        "SELECT w, date_trunc('hour', event_time), count(*) FROM api_calls GROUP BY ALL"
    )
    calls = defaultdict(
        int, {(w, hour): n for w, hour, n in run_reference_sql(larger_dir, sql)}
    )
    training_services = {
        w for w, hour in calls if hour.date() in (date(2024, 2, 28), date(2024, 2, 29))
    }
    forecast = collect_sorted(services.traffic_baseline_model(spark, larger_dir))
    assert [row[0] for row in forecast] == sorted([*training_services] * 24)
    assert all(
        actual == calls[w, hour] and predicted >= 0
        for w, hour, actual, predicted in forecast
    )
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    naive_error = sum(
        abs(actual - calls[w, hour - timedelta(1)]) for w, hour, actual, _ in forecast
    )
    assert model_error < naive_error


def test_traffic_baseline_keeps_daily_peaks_and_ignores_outliers_and_non_training_days(
    spark,
):
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    spikes = {("nightly", day, 3): 900 for day in days} | {("steady", days[0], 5): 9000}
    rows = [
        (
            name,
            day,
            hour,
            7777 if day == days[2] else spikes.get((name, day, hour), 100),
        )
        for name in ("nightly", "steady", "third")
        for day in days
        for hour in range(24)
    ]
    hourly_df = create_df(
        spark, "service string, day date, hour int, calls bigint", rows
    )
    model = TrafficBaseline.fit(hourly_df, days[:2])
    predictions = {
        (name, hour): calls for name, hour, calls in collect_sorted(model.expectations)
    }
    assert predictions.pop(("nightly", 3)) == 900
    assert all(calls == pytest.approx(100, rel=0.1) for calls in predictions.values())


@pytest.mark.parametrize("volume", [1, 30, 10_000])
@pytest.mark.parametrize("outage_day", [0, 1])
def test_traffic_baseline_outperforms_naive_forecast_despite_outage(
    spark, volume, outage_day
):
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    rng = np.random.default_rng(7)
    seasonality = 1.1 - np.cos(np.arange(24) * np.pi / 12)
    rates = volume * rng.uniform(0.3, 2, (40, 1, 1)) * np.tile(seasonality, (3, 1))
    rates[:, outage_day, 10] *= 0.7
    calls = rng.poisson(rates)
    calls[3, 0, 5] += 3000
    rows = [
        (f"s{s:02}", days[d], h, int(n)) for (s, d, h), n in np.ndenumerate(calls) if n
    ]
    hourly_df = create_df(
        spark, "service string, day date, hour int, calls bigint", rows
    )
    predictions = [
        row[2]
        for row in collect_sorted(TrafficBaseline.fit(hourly_df, days[:2]).expectations)
    ]
    yesterday = calls[:, 1].ravel()
    today = calls[:, 2].ravel()
    assert np.abs(today - predictions).sum() < 0.9 * np.abs(today - yesterday).sum()


def area_under_curve(outcomes: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for failed, score in outcomes if not failed)
    concordance = [
        bisect_left(negative_scores, s) + bisect_right(negative_scores, s)
        for failed, s in outcomes
        if failed
    ]
    return sum(concordance) / (2 * len(concordance) * len(negative_scores))


def test_failure_model_outperforms_endpoint_failure_rates_on_holdout_set(
    spark, larger_dir
):
    sql = """
        SELECT record_id, is_fail,
               coalesce(avg(known) OVER (PARTITION BY w, c, m), avg(known) OVER ())
        FROM (SELECT *, CASE WHEN shard_pos % 5 <> 0 THEN is_fail::INT END AS known FROM api_calls)
        QUALIFY known IS NULL
    """
    baseline = run_reference_sql(larger_dir, sql)
    predictions = collect_sorted(services.call_failure_model(spark, larger_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    auc_scores = [
        area_under_curve([row[1:] for row in rows]) for rows in (predictions, baseline)
    ]
    assert auc_scores[0] > auc_scores[1]

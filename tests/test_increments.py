"""Tests that jobs return complete results or report why not, regardless of batching or file age.

The log lines and orders are synthetic.
"""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from opslens.jobs import (
    amounts,
    calls,
    endpoint_state,
    host_latency,
    late_lines,
    monitoring,
)
from opslens.operators.lateness import SHARD_MAX_TIME_SPEC, prepare_shard_lines
from opslens.sources import schemas, topics
from opslens.sources.topics import FolderSource
from opslens.streaming import state
from opslens.streaming.job import JobSettings, StreamingJob
from tests.support import (
    ContinuousJobRunner,
    add_parquet_file,
    api_source,
    at,
    collect_sorted,
)


def with_follow_mode(settings: JobSettings) -> JobSettings:
    return replace(settings, follow=True, interval=timedelta(seconds=0.2))


def order_source(tmp_path: Path, *orders: tuple[int, str, str, int]) -> FolderSource:
    """Append a file of (record ID, user ID, order ID, minute) orders and return the source."""
    records = [
        (
            n,
            at(n),
            json.dumps(
                {"userId": user_id, "orderId": order_id, "orderTime": 60_000 * minute}
            ),
        )
        for n, user_id, order_id, minute in orders
    ]
    return FolderSource(
        add_parquet_file(tmp_path / "orders", schemas.MESSAGES, records)
    )


def test_file_with_old_modification_time_is_read(spark, tmp_path, settings):
    source = api_source(tmp_path, ["t=1&err_no=500"])
    monitoring.alert_on_api_errors(spark, source, settings)
    existing_files = set(Path(source.path).iterdir())
    api_source(tmp_path, ["t=2&err_no=500"], first_id=1)
    [backdated_file] = set(Path(source.path).iterdir()) - existing_files
    eight_days_ago = backdated_file.stat().st_mtime - 8 * 86_400
    os.utime(backdated_file, (eight_days_ago, eight_days_ago))
    assert monitoring.alert_on_api_errors(spark, source, settings).read().count() == 2


@pytest.mark.parametrize(
    "job",
    [
        amounts.roll_user_amounts,
        calls.query_calls,
        endpoint_state.count_endpoint_calls,
        endpoint_state.count_recent_endpoint_calls,
        host_latency.report_latency_with_sql,
        host_latency.stream_daily_latency_to_csv,
        host_latency.stream_latency_to_folders,
        host_latency.stream_sliding_latency,
        late_lines.count_on_time_calls,
        monitoring.monitor_app_log,
        lambda *args: monitoring.monitor_api_log(*args, host_rules=None),
    ],
)
def test_order_dependent_jobs_reject_files_per_increment(
    spark, tmp_path, settings, job
):
    with pytest.raises(ValueError, match="undivided"):
        job(spark, FolderSource(str(tmp_path), files_per_increment=1), settings)


@pytest.mark.parametrize(
    "job",
    [endpoint_state.count_endpoint_calls, endpoint_state.count_recent_endpoint_calls],
)
def test_running_counts_reject_out_of_order_batch_by_default(
    spark, tmp_path, settings, job, caplog
):
    job(spark, api_source(tmp_path, ["t=1"], first_id=9), settings)
    source = api_source(tmp_path, ["t=1"], first_id=8)
    with pytest.raises(Exception, match="increment 1 goes behind"):
        job(spark, source, settings)
    counts = job(spark, source, replace(settings, accept_disorder=True))
    assert collect_sorted(counts.read().drop("wcm")) == [(8, 2), (9, 1)]
    assert "goes behind" in caplog.text


@pytest.mark.parametrize("job", [monitoring.monitor_app_log])
def test_follow_mode_job_reports_late_records_while_running(
    spark, tmp_path, settings, job
):
    session = spark.newSession()
    late_records_dir = Path(settings.output, "late_records")
    source = api_source(tmp_path, [f"t={at(0)}", f"t={at(65)}"])
    with ContinuousJobRunner(session) as runner:
        runner.start(job, source, with_follow_mode(settings))
        runner.wait_until(lambda: session.streams.active)
        session.streams.active[0].processAllAvailable()
        assert not late_records_dir.exists()
        api_source(tmp_path, [f"t={at(1)}"], first_id=2)
        runner.wait_until(lambda: list(late_records_dir.glob("*.json")))
    assert collect_sorted(
        spark.read.json(str(late_records_dir)).select("row_count")
    ) == [(1,)]


def test_rolling_amounts_load_state_only_for_users_in_batch(
    spark, tmp_path, settings, monkeypatch
):
    original_running, loaded_users = state.running, []

    def spy_running(*args, start, **kwargs):
        loaded_users.append(start and collect_sorted(start.select("user_id")))
        return original_running(*args, start=start, **kwargs)

    monkeypatch.setattr(state, "running", spy_running)
    for second, users in enumerate([(None, *range(500)), (None, 7)]):
        rows = [
            (1000 * second + n, user, "p", 5, None, at(second))
            for n, user in enumerate(users)
        ]
        source = FolderSource(
            add_parquet_file(tmp_path / "in", schemas.PRODUCT_ORDERS, rows)
        )
        rolling_amounts = amounts.roll_user_amounts(spark, source, settings)
    assert loaded_users == [None, [(None,), (7,)]]
    assert collect_sorted(rolling_amounts.read(1).select("user_id", "running_sum")) == [
        (None, 10),
        (7, 10),
    ]


def test_last_shard_offset_is_computed_without_sorting(
    spark, tmp_path, settings, capsys
):
    for first_id, seconds in ((0, (7, 90)), (5, (30, 20))):
        source = api_source(
            tmp_path, [*(f"t={at(n)}" for n in seconds), None], first_id
        )
        with StreamingJob(spark, settings) as job:
            lines_df = prepare_shard_lines(job.read(source, schemas.API_RECORDS))
            shard_state = state.stream_running_aggregates(
                job, lines_df, "newest", lambda *_: None, **SHARD_MAX_TIME_SPEC
            )
    assert collect_sorted(shard_state.read()) == [(0, at(90), {"shard_pos": 6})]
    shard_state.read().explain()
    assert "Sort" not in capsys.readouterr().out

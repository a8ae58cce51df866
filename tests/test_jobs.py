"""Tests for job startup, shutdown and side outputs, using synthetic log lines."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from opslens.functions.clock import HOUR, MINUTE
from opslens.jobs import (
    calls,
    host_latency,
    late_lines,
    monitoring,
)
from opslens.jobs.log_tables import convert_log_times, write_alert_feed
from opslens.operators.alerts import Thresholds
from opslens.plans.data import session_database, topic
from opslens.plans.expected import expected_sql
from opslens.session import shuffle_partitions
from opslens.sinks.declared import as_struct
from opslens.sinks.files import FileTable
from opslens.sinks.topics import TopicFolders
from opslens.sources import schemas
from opslens.sources.topics import FolderSource
from opslens.storage import create_scratch_dir
from opslens.streaming.job import JobSettings, StreamingJob
from opslens.streaming.state import stream_expiring_counts
from tests.support import (
    ContinuousJobRunner,
    add_parquet_file,
    api_source,
    assert_matches_sql,
    at,
    create_df,
    collect_sorted,
)


def test_api_monitor_writes_all_output_tables(spark, tmp_path, settings):
    lines = [
        f"t={at(1)}&w=a&s=1&r=10&hostname=rack1",
        f"t={at(2)}&w=a&s=0&r=6000",
        "t=soon&w=a&err_no=500",
        None,
        f"t={at(65)}&w=a&s=1",
    ]
    rules_df = create_df(spark, schemas.HOST_RULES, [(1, "rack", "hall")])
    source = api_source(tmp_path, lines)
    tables = monitoring.monitor_api_log(
        spark, source, settings, rules_df, Thresholds(9, 9, 1)
    )
    assert collect_sorted(tables.quarantine.read()) == [
        ("api_log", 2, lines[2], "bad_time"),
        ("api_log", 3, None, "blank"),
    ]
    assert collect_sorted(tables.line_alerts.read()) == [
        (2, "soon", "a,c,m", "", "500", "", "")
    ]
    expected_metrics = (at(0), at(60), "a,c,m", 2, 3005.0, 1, 1, "timeouts")
    assert collect_sorted(tables.minute_metrics.read()) == [expected_metrics]
    assert collect_sorted(tables.threshold_alerts.read()) == [
        ("timeouts", "a,c,m", at(0), 1)
    ]
    expected_counters = {
        "api_success-2024-02-28": 2,
        "a-fail-soon": 1,
        "api-hall-2024-02-28": 1,
    }
    reopened_counters = monitoring.COUNTERS.open(spark, settings.output)
    assert (
        expected_counters.items()
        <= dict(collect_sorted(reopened_counters.read())).items()
    )


@pytest.mark.parametrize(
    "job",
    [host_latency.report_latency_with_sql, host_latency.stream_latency_to_folders],
)
def test_latency_jobs_write_line_alerts(spark, tmp_path, settings, job):
    job(
        spark,
        api_source(tmp_path, ["t=soon&err_no=500", "t=soon&err_no=500&s=1"]),
        settings,
    )
    alerts_df = spark.read.parquet(f"{settings.output}/line_alerts")
    assert collect_sorted(alerts_df) == [(0, "soon", "w,c,m", "", "500", "", "")]


def test_monitors_default_to_one_and_five_minute_triggers(spark, tmp_path, monkeypatch):
    triggers, source = [], api_source(tmp_path, [])
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda writer, **kwargs: triggers.append(kwargs) or writer,
    )
    monkeypatch.setattr(StreamingJob, "_start", lambda *_: None)
    follow_settings = JobSettings(str(tmp_path / "out"), follow=True)
    monitoring.monitor_api_log(
        spark, source, follow_settings, create_df(spark, schemas.HOST_RULES, [])
    )
    monitoring.monitor_app_log(spark, source, follow_settings)
    assert triggers == [
        {"processingTime": f"{n} milliseconds"} for n in (60_000, 300_000)
    ]


def test_alert_feed_applies_per_log_thresholds(spark, tmp_path):
    source = api_source(tmp_path, [f"t={at(0)}&s=0"] * 2)
    thresholds = Thresholds(2, 9, 9), Thresholds(9, 2, 9)
    feed = write_alert_feed(spark, source, source, str(tmp_path), *thresholds)
    assert collect_sorted(feed.read()) == [
        ("api_log", "calls", "w,c,m", at(0), 2),
        ("app_log", "failures", "method", at(0), 2),
    ]


def test_lateness_and_utc_offset_are_configurable(spark, tmp_path):
    source = api_source(
        tmp_path, [f"t={at(0)}", f"t={at(86_400)}", f"t={at(86_400 + 33_000)}"]
    )
    settings = JobSettings(str(tmp_path / "out"), lateness=HOUR, utc_offset=-5 * HOUR)
    daily_df = host_latency.stream_daily_latency_to_csv(spark, source, settings).read()
    assert collect_sorted(daily_df.select("start_time")) == [(at(-15 * 3600),)]


def test_sql_results_use_utc_instants(spark, tmp_path, settings):
    sql = """SELECT window.start AS instant, utc2local(timestamp_seconds(0)) AS epoch
             FROM api_calls GROUP BY window(rowtime, '1 minute')"""
    source = api_source(tmp_path, ["t=1970-01-01 07:59:30", f"t={at(0)}"])
    report_df = host_latency.report_latency_with_sql(
        spark, source, settings, sql
    ).read()
    actual_df = report_df.selectExpr("unix_seconds(instant)", "string(epoch)")
    assert collect_sorted(actual_df) == [(-60, "1970-01-01 08:00:00")]


def test_expired_counts_are_evicted_from_state(spark, tmp_path, settings):
    schema = "record_id bigint, arrived_at timestamp_ntz, key string"
    counts = {}

    def collect_counts(batch_df, _):
        counts.update(collect_sorted(batch_df.select("record_id", "running_count")))

    def run_batch(*rows):
        source = FolderSource(add_parquet_file(tmp_path / "in", schema, rows))
        with StreamingJob(spark, settings) as job:
            state = stream_expiring_counts(
                job,
                job.read(source, schema),
                "counts",
                collect_counts,
                key="key",
                time_to_live=MINUTE,
            )
        return collect_sorted(state.read())

    assert (
        len(run_batch((1, at(0), "idle"), (2, at(0), "busy"), (3, at(59), "busy"))) == 2
    )
    assert run_batch((4, at(60), "busy"), (5, at(119.999), "busy")) == [
        ("busy", at(119.999), 4)
    ]
    assert run_batch((6, at(179.999), "busy")) == [("busy", at(179.999), 1)]
    assert counts == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1}


def test_backfill_is_idempotent(spark, sample_dir, settings):
    for _ in range(2):
        table = late_lines.backfill_late_lines(
            spark, topic(sample_dir, "api_log"), settings
        )
        assert table.last_increment() == 1
    counts_df = late_lines.corrected_counts(table.read())
    assert_matches_sql(counts_df, sample_dir, expected_sql("late_backfill_merge"))


@pytest.mark.parametrize("is_trimmed", [False, True])
def test_subsequent_backfill_adds_new_lines(spark, tmp_path, settings, is_trimmed):
    for arrival in (64, 65, 900):
        for old_file in tmp_path.glob("in/*.parquet") if is_trimmed else ():
            old_file.unlink()
        source = api_source(tmp_path, [f"t={at(0)}&s=0"], first_id=arrival)
        table = late_lines.backfill_late_lines(spark, source, settings)
    counts_df = late_lines.corrected_counts(table.read())
    assert collect_sorted(counts_df) == [(at(0), "w,c,m", 3, 3, 2, "updated")]


def test_query_calls_runs_custom_sql_and_quarantines_invalid_records(
    spark, tmp_path, settings
):
    bodies = [f'{{"ts": "{at(0)}", "status": 500}}', '{"ts": "soon"}', "junk"]
    records = [(n, at(n), body) for n, body in enumerate(bodies)]
    source = FolderSource(add_parquet_file(tmp_path / "in", schemas.MESSAGES, records))
    sql = "SELECT status, proc_time FROM calls"
    report = calls.query_calls(spark, source, settings, sql, table="job_test.calls")
    assert collect_sorted(report.read()) == [(None, at(1)), ("500", at(0))]
    assert spark.table("job_test.calls").columns[-3:] == [
        "ts",
        "event_time",
        "proc_time",
    ]
    output_dirs = {
        path.parent.name for path in Path(settings.output).rglob("*.parquet")
    }
    assert output_dirs == {"report", "quarantine"}
    quarantine_df = spark.read.parquet(f"{settings.output}/quarantine")
    assert collect_sorted(quarantine_df) == [
        (1, bodies[1], "bad_time"),
        (2, "junk", "not_json"),
    ]


def test_output_directory_belongs_to_one_consumer_group(spark, tmp_path, settings):
    source = api_source(tmp_path, ["t=1&err_no=500"])
    monitoring.alert_on_api_errors(spark, source, settings)
    with pytest.raises(ValueError, match="belongs to the reader group 'default'"):
        monitoring.alert_on_api_errors(
            spark, source, JobSettings(settings.output, "other")
        )
    with pytest.raises(ValueError, match="not a valid name"):
        JobSettings(settings.output, "../other")


def test_failed_query_stops_other_queries_in_job(spark, tmp_path):
    def failing_sink(*_):
        raise OSError("sink is down")

    source = api_source(tmp_path, ["t=1"])
    follow_settings = JobSettings(str(tmp_path / "out"), follow=True)
    with pytest.raises(Exception, match="sink is down"), StreamingJob(
        spark, follow_settings
    ) as job:
        job.to_files(job.read(source, schemas.API_RECORDS), "copy")
        job.each_increment(
            job.read(source, schemas.API_RECORDS), "broken", failing_sink
        )
    assert not [
        query for query in spark.streams.active if follow_settings.output in query.name
    ]


def test_chained_follow_mode_jobs_process_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    topics = TopicFolders(spark, str(tmp_path / "topics"))
    log_source = FolderSource(
        add_parquet_file(tmp_path / "in", schemas.APP_RECORDS, [])
    )
    publish_settings, count_settings = (
        JobSettings(str(tmp_path / name), follow=True, interval=timedelta(seconds=0.2))
        for name in ("publishing", "counting")
    )
    report = FileTable(
        spark,
        f"{count_settings.output}/report",
        as_struct("m string, call_count bigint"),
    )

    source = topics.source("calls")
    with ContinuousJobRunner(session) as runner:
        runner.start(
            calls.publish_app_log_as_json, log_source, publish_settings, topics, "calls"
        )
        count_future = runner.start(
            calls.query_calls, source, count_settings, table="a.b"
        )
        runner.wait_until(lambda: len(session.streams.active) == 3)
        for second in (0, 1, 70):
            record = (second, at(second), f"t={at(second)}&method=get")
            add_parquet_file(tmp_path / "in", schemas.APP_RECORDS, [record])
        runner.wait_until(lambda: report.read().count())
    assert collect_sorted(count_future.result().read()) == [("get", at(0), 2)]


def test_streams_use_one_shuffle_partition_per_core_unless_configured(spark, tmp_path):
    session = spark.newSession()
    source = api_source(tmp_path, ["t=1"])
    partition_counts = []

    def record_partition_count(batch_df, _):
        partition_counts.append(shuffle_partitions(batch_df.sparkSession))

    for output in ("as_set", "unset"):
        with StreamingJob(session, JobSettings(str(tmp_path / output))) as job:
            job.each_increment(
                job.read(source, schemas.API_RECORDS), "probe", record_partition_count
            )
        conf_after_job = session.conf.get("spark.sql.shuffle.partitions", None)
        session.conf.unset("spark.sql.shuffle.partitions")
    assert partition_counts == [
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    ]
    assert conf_after_job is None


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_dir(spark, "test").startswith(f"file:{checkpoint_dir}/")


def test_cluster_requires_checkpoint_dir_and_database_url(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.sparkContext, "master", "spark://cluster.example:7077")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(session, "test")
    with pytest.raises(RuntimeError, match="spark.opslens.database.url"):
        session_database(session)

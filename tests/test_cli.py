"""Tests that every job is exposed through the CLI."""

from __future__ import annotations

import inspect

import pytest

from opslens import cli
from opslens.plans.expected import expected_sql
from opslens.sinks.topics import BrokerSink
from opslens.sources.broker import BrokerSource
from opslens.sources.positions import StartPosition
from opslens.sources.schemas import OFFSET_COMMITS
from tests.support import add_parquet_file, assert_matches_sql, collect_sorted


def run_cli(spark, command: str):
    return cli.run(spark, cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_required_parameter_has_an_option(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty and name != "spark":
            assert (
                "--" + {"settings": "group"}.get(name, name).replace("_", "-") in usage
            )


def test_runs_streaming_job(spark, sample_dir, tmp_path):
    source = f"--source {sample_dir}/app_log.parquet"
    run_cli(
        spark,
        f"monitor-app-log {source} --output {tmp_path} --group ops --thresholds 1,9,9",
    )
    alerts_path, metrics_path = (
        str(tmp_path / name) for name in ("threshold_alerts", "minute_metrics")
    )
    assert (
        spark.read.parquet(alerts_path).count()
        == spark.read.parquet(metrics_path).count()
        > 0
    )


def test_runs_batch_job_on_text_files(spark, tmp_path):
    seasons_path = tmp_path / "seasons.csv"
    seasons_path.write_text(
        "".join(f"90-91,{name},1,1,1,1,1,1,1\n" for name in "babcb") + "header\n"
    )
    top_players = run_cli(
        spark,
        f"rank-players --text-source {seasons_path} --output {tmp_path}/out --places 2",
    )
    assert collect_sorted(top_players.read()) == [(1, "b", 3), (2, "a", 1)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted(quarantine_df) == [
        ("seasons.csv", "header", "too_few_columns")
    ]


def test_saved_model_is_applied_by_another_command(spark, sample_dir, tmp_path):
    common_args = f"--source {sample_dir}/api_log.parquet --model {tmp_path}/model"
    run_cli(spark, f"train-traffic-baseline {common_args} --days 2024-02-28")
    comparison = run_cli(
        spark, f"compare-traffic {common_args} --day 2024-02-29 --output {tmp_path}/out"
    )
    assert comparison.read().select("hour_start").distinct().count() == 24


def test_stream_is_declared_by_one_command_and_queried_by_another(
    spark, sample_dir, tmp_path
):
    source = f"--source {sample_dir}/call_json.parquet"
    table = "command_test.calls"
    run_cli(
        spark,
        f"declare-calls {source} --table {table} --output {tmp_path}/streams --lateness 10",
    )
    progress_df = run_cli(
        spark, f"report-stream-progress --tables {table} --output {tmp_path}/out"
    )
    calls_progress_sql = f"FROM ({expected_sql('catalog_stream_progress_job')}) WHERE stream_name = 'calls'"
    assert_matches_sql(progress_df, sample_dir, calls_progress_sql)


def test_superseded_partitions_are_listed_after_log_maintenance(
    spark, sample_dir, tmp_path, capsys
):
    run_cli(
        spark, f"store-log --source {sample_dir}/api_log.parquet --output {tmp_path}"
    )
    empty_commits_path = add_parquet_file(tmp_path / "commits", OFFSET_COMMITS, [])
    run_cli(
        spark,
        f"maintain-log --output {tmp_path} --commits {empty_commits_path} --cutoff 2024-02-29",
    )
    capsys.readouterr()
    run_cli(spark, f"list-superseded --folder {tmp_path}/log")
    assert capsys.readouterr().out.splitlines()[-1].endswith("period=2024-02-28")


def test_runs_named_query(spark, sample_dir, tmp_path):
    run_cli(
        spark,
        f"query --name line_fingerprints --data-dir {sample_dir} --output {tmp_path}/out",
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(written_df, sample_dir, expected_sql("line_fingerprints"))


def test_parses_kafka_urls_into_source_and_sink(spark):
    options = cli.build_parser().parse_args(
        "relay-topics --source kafka://in.example:9092/a,b --sink kafka://out.example:9092"
        " --output unused --prefix copy. --offsets partition:0,offset:4 --property a=b=c".split()
    )
    options.job = lambda spark, source, sink: (source, sink)
    assert cli.run(spark, options) == (
        BrokerSource(
            "in.example:9092", "a,b", [("a", "b=c")], StartPosition.at([(0, 4)])
        ),
        BrokerSink("out.example:9092", [("a", "b=c")]),
    )

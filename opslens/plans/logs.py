"""Named queries for log parsing, profiling, export and consumer offsets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opslens.formats.logs import API_LOG, APP_LOG
from opslens.jobs import archive, log_tables
from opslens.jobs.readers import parse_start_positions, write_start_settings
from opslens.plans.data import create_output_dir, create_job_settings, table, topic
from opslens.reports import log_content, readers
from opslens.sinks.partitioning import with_partition, write_partitions
from opslens.sources.positions import StartPosition


def api_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the API log into a typed table of calls."""
    return log_tables.parse_api_log(
        spark, topic(data_dir, "api_log"), create_output_dir(spark)
    ).read()


def app_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the application log into a typed table of calls."""
    return log_tables.parse_app_log(
        spark, topic(data_dir, "app_log"), create_output_dir(spark)
    ).read()


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines of both logs that are invalid for event-time windows, with the reason."""
    sources = topic(data_dir, "api_log"), topic(data_dir, "app_log")
    return log_tables.quarantine_log_lines(
        spark, *sources, create_output_dir(spark)
    ).read()


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and cardinality of the fields in both logs."""
    api_profile_df = log_content.field_profile(
        table(spark, data_dir, "api_log"), API_LOG
    )
    app_profile_df = log_content.field_profile(
        table(spark, data_dir, "app_log"), APP_LOG
    )
    return api_profile_df.unionByName(app_profile_df)


def log_epoch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert application log timestamps to epoch and UTC, with each line's ingestion delay."""
    times, _ = log_tables.convert_log_times(
        spark, topic(data_dir, "app_log"), create_output_dir(spark)
    )
    return times.read()


def line_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 hash of every application log line in two formats."""
    return log_content.fingerprints(table(spark, data_dir, "app_log"))


def resent_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API log lines that were delivered more than once."""
    return log_content.find_duplicate_lines(table(spark, data_dir, "api_log"))


def heavy_client_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IPs that account for about 1% or more of the application's calls."""
    return log_content.find_heavy_hitter_clients(
        table(spark, data_dir, "app_log"), share=0.01
    )


def raw_log_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the application log as hourly text files and read it back."""
    return archive.export_raw_log(
        spark, topic(data_dir, "app_log"), create_job_settings(spark)
    ).read()


def sink_partition_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the API log to four partitions by sender and return each strategy's assignments."""
    strategies = {
        "fixed_part": "fixed",
        "round_robin_part": "round-robin",
        "keyed_part": "keyed",
    }
    records_df = table(spark, data_dir, "api_log")
    for name, strategy in strategies.items():
        records_df = with_partition(records_df, strategy, partitions=4, name=name)
    output = write_partitions(
        records_df, f"{create_output_dir(spark)}/records", "keyed", partitions=4
    )
    return output.read().select("record_id", *strategies)


def resume_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API log from the last committed offsets of the ``monitor`` consumer group."""
    source = topic(data_dir, "api_log")
    commits_df = table(spark, data_dir, "offset_commits")
    records, _ = archive.resume_reading(
        spark, source, create_job_settings(spark, "monitor"), commits_df
    )
    return records.read()


def replay_start_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API log deliveries per shard and start mode for an archiver started on 1 March 2024."""
    positions = [
        StartPosition("earliest"),
        StartPosition("latest"),
        StartPosition(),
        StartPosition.at("partition:0,offset:42;partition:1,offset:300"),
    ]
    records_df = table(spark, data_dir, "api_log")
    commits_df = table(spark, data_dir, "offset_commits")
    return readers.delivery_report(
        records_df, commits_df, positions, "archiver", datetime(2024, 3, 1)
    )


def reader_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API log consumer lag per group and shard, and when each backlog began."""
    records_df = table(spark, data_dir, "api_log")
    commits_df = table(spark, data_dir, "offset_commits")
    return readers.consumer_lag(records_df, commits_df)


def offset_rewind_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the API log records that each consumer group replays after an offset rewind."""
    records_df = table(spark, data_dir, "api_log")
    commits_df = table(spark, data_dir, "offset_commits")
    return readers.rewind_replays(records_df, commits_df)


def broker_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a broker consumer's starting offsets per group, with explicit offsets for two shards."""
    source = topic(data_dir, "api_log")
    commits_df = table(spark, data_dir, "offset_commits")
    explicit_offsets = {0: 42, 1: 300}
    settings = write_start_settings(
        spark, source, commits_df, "api_log", create_output_dir(spark), explicit_offsets
    )
    return parse_start_positions(settings.read())

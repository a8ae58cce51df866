"""Jobs that derive starting offsets and log retention from the API log's consumer group offsets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    from_json,
    inline,
    lit,
    map_from_arrays,
    map_values,
    sort_array,
    struct,
    to_json,
    transform,
)

from opslens.functions.clock import time_literal
from opslens.operators.joins import lookup_join
from opslens.reports.readers import start_positions
from opslens.sinks.files import FileTable, repartition_for_write, write_files
from opslens.sinks.parts import Part, PartTable, DatePartitioning
from opslens.sources.positions import latest_commits
from opslens.sources.schemas import API_RECORDS
from opslens.sources.topics import Source
from opslens.storage import materialize
from opslens.streaming.job import JobSettings, StreamingJob

SMALL_FILE_BYTES = 16 * 1024 * 1024

_DAILY_PARTITIONING = DatePartitioning("arrived_at")


def write_start_settings(
    spark: SparkSession,
    source: Source,
    commits: DataFrame,
    topic: str,
    output: str,
    positions: Mapping[int, int] | None = None,
) -> FileTable:
    """Write the starting offsets a broker consumer needs to take over from each consumer group.

    ``starting_offsets`` covers every shard, in the format accepted by ``--offsets`` and Spark's
    Kafka source. ``shards`` records each offset's origin and whether it is still in range.
    Per-shard ``positions`` override the group's committed offsets.
    """
    start_offsets = start_positions(
        source.read(spark, API_RECORDS), commits, positions or {}
    )
    entry = struct("shard", "start_pos", "origin", "in_range")
    groups = start_offsets.groupBy("consumer_group").agg(
        sort_array(collect_list(entry)).alias("all")
    )
    offsets = create_map(lit(topic), map_from_arrays("all.shard", "all.start_pos"))
    settings = groups.select(
        "consumer_group",
        to_json(offsets).alias("starting_offsets"),
        transform("all", lambda shard: shard.dropFields("start_pos")).alias("shards"),
    )
    return write_files(settings, f"{output}/start_settings")


def parse_start_positions(settings: DataFrame) -> DataFrame:
    """Explode saved start settings into one row per consumer group and shard."""
    offsets = map_values(
        from_json("starting_offsets", "map<string, map<string, bigint>>")
    )[0]
    shards = settings.select(
        "consumer_group", offsets.alias("offsets"), inline("shards")
    )
    return shards.selectExpr(
        "consumer_group",
        "shard",
        "offsets[string(shard)] AS start_pos",
        "origin",
        "in_range",
    )


def stored_log(spark: SparkSession, output: str) -> PartTable:
    """Return the table written by :func:`store_log`, partitioned by arrival date."""
    return PartTable(
        spark, f"{output.rstrip('/')}/log", API_RECORDS, _DAILY_PARTITIONING
    )


def store_log(spark: SparkSession, source: Source, settings: JobSettings) -> PartTable:
    """Ingest the raw API log into a table that supports expiring old records."""
    with StreamingJob(spark, settings) as job:
        table = stored_log(spark, settings.output)
        job.each_increment(job.read(source, API_RECORDS), "log", table.append)
    return table


def maintain_log(
    spark: SparkSession, output: str, commits: DataFrame, cutoff: datetime
) -> PartTable:
    """Delete expired records from the stored log and compact small files.

    A record expires if it arrived before ``cutoff`` and every consumer group has consumed it. A
    group with no commit for a shard has consumed nothing from it. If there are no groups, expiry
    depends on age alone. Only date partitions with expired records and parts made of small files
    are rewritten, in a single atomic commit.
    """
    table = stored_log(spark, output)
    latest_offsets = materialize(latest_commits(commits), "commits")
    group_count = len(latest_offsets.select("consumer_group").distinct().collect())
    min_offsets = latest_offsets.groupBy("shard").agg(F.min("next_pos"), count("*"))
    min_offsets = min_offsets.toDF("shard", "read_by_all", "groups").filter(
        col("groups") == group_count
    )
    min_offsets = materialize(min_offsets.drop("groups"), "slowest")

    def flag_expired(records: DataFrame) -> DataFrame:
        is_consumed = coalesce(
            col("shard_pos") < col("read_by_all"), lit(group_count == 0)
        )
        joined = lookup_join(
            records, min_offsets, "shard", "left", spread_by="record_id"
        )
        return joined.withColumn(
            "expired", is_consumed & (col("arrived_at") < time_literal(cutoff))
        )

    def drop_expired(records: DataFrame) -> DataFrame:
        retained = (
            flag_expired(records)
            .filter("NOT expired")
            .withColumn("day", _DAILY_PARTITIONING.name())
        )
        return repartition_for_write(retained, "day").select(*records.columns)

    parts_by_day = table.partitions()
    parts_to_compact = {
        day: _find_parts_to_compact(table, parts) for day, parts in parts_by_day.items()
    }
    old_days = [day for day in parts_by_day if day <= cutoff.date().isoformat()]
    # Compaction also drops expired records, so skip scanning days that will be fully compacted.
    parts_to_scan = [
        part
        for day in old_days
        if parts_to_compact[day] != parts_by_day[day]
        for part in parts_by_day[day]
    ]
    days_with_expired = set()
    if parts_to_scan:
        expired = (
            flag_expired(table.read_parts(parts_to_scan))
            .filter("expired")
            .select(_DAILY_PARTITIONING.name())
        )
        days_with_expired = {day for (day,) in expired.distinct().collect()}
    parts_to_rewrite = [
        part
        for day, parts in parts_by_day.items()
        for part in (parts if day in days_with_expired else parts_to_compact[day])
    ]
    if parts_to_rewrite:
        table.rewrite(parts_to_rewrite, drop_expired)
    return table


def _find_parts_to_compact(table: PartTable, parts: list[Part]) -> list[Part]:
    """Return a day's small-file parts, unless the only one is a single file or already compacted."""
    sizes = {part: (table.folder / part.folder).size() for part in parts}
    small_parts = [
        part
        for part, (num_files, size) in sizes.items()
        if size < num_files * SMALL_FILE_BYTES
    ]
    is_compacted = len(small_parts) == 1 and (
        small_parts[0].level > 0 or sizes[small_parts[0]][0] == 1
    )
    return [] if is_compacted else small_parts

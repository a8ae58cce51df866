"""Consumer lag, start offset and replay reports for a sharded topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_subtract,
    when,
)

from opslens.formats import logs
from opslens.operators.joins import lookup_join
from opslens.operators.ranges import aggregate_overlapping_ranges, range_join
from opslens.operators.running import with_previous_value
from opslens.sources.positions import (
    StartPosition,
    offsets_per_group_and_shard,
    is_at_or_after_start,
    latest_commits,
    resolve_start_offsets,
)
from opslens.storage import materialize


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread count and oldest unread arrival per consumer group and non-empty shard.

    If a group has no commit for a shard, ``next_pos`` is null and the whole shard is unread.
    Records are counted once for all groups, in segments between a shard's committed offsets.
    """
    latest = materialize(latest_commits(commits), "commits")
    committed_offsets = latest.groupBy("shard").agg(
        collect_set("next_pos").alias("marks")
    )
    segment_start = array_max(
        F.filter("marks", lambda offset: offset <= col("shard_pos"))
    )
    shards = (
        lookup_join(records, committed_offsets, "shard", "left", spread_by="record_id")
        .groupBy("shard", segment_start.alias("from_pos"))
        .agg(count("*").alias("record_count"), F.min("arrived_at").alias("oldest"))
        .groupBy("shard")
        .agg(
            collect_list(struct("from_pos", "record_count", "oldest")).alias(
                "stretches"
            )
        )
    )
    unread = expr(
        "filter(stretches, one -> next_pos IS NULL OR one.from_pos >= next_pos)"
    )
    return (
        offsets_per_group_and_shard(shards, latest)
        .withColumn("unread", unread)
        .selectExpr(
            "consumer_group",
            "shard",
            "next_pos",
            "aggregate(unread.record_count, 0L, (total, more) -> total + more) AS unread_count",
            "array_min(unread.oldest) AS oldest_unread",
        )
    )


def start_positions(
    records: DataFrame, commits: DataFrame, overrides: Mapping[int, int]
) -> DataFrame:
    """Resolve ``start_pos``, ``origin`` and ``in_range`` per consumer group and non-empty shard.

    The order of precedence is a ``specific`` offset from ``overrides``, the latest ``commit``,
    then the ``earliest`` record. The valid range is the shard's first offset to one past its last.
    """
    shards = records.groupBy("shard").agg(
        F.min("shard_pos").alias("first_pos"), F.max("shard_pos").alias("last_pos")
    )
    offsets = create_map(
        *(lit(n).cast("bigint") for entry in overrides.items() for n in entry)
    )
    override = offsets.cast("map<bigint, bigint>")[col("shard")]
    start = coalesce(override, "next_pos", "first_pos")
    origin = when(override.isNotNull(), "specific").when(
        isnotnull("next_pos"), "commit"
    )
    is_end_offset = try_subtract(start, col("last_pos")).eqNullSafe(1)
    return offsets_per_group_and_shard(shards, commits).select(
        "consumer_group",
        "shard",
        start.alias("start_pos"),
        origin.otherwise("earliest").alias("origin"),
        (start.between(col("first_pos"), col("last_pos")) | is_end_offset).alias(
            "in_range"
        ),
    )


def rewind_replays(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Find the API log records that a consumer group replays after committing a lower offset.

    Each row has the replay count, the time of the first rewind, whether the replay is still
    pending, and the day whose counters it inflates.

    A group's rewinds are first aggregated into disjoint ranges, so a record matches at most one
    range per group and is parsed once, however often it is replayed. Raw lines are never
    shuffled.
    """
    group_keys = ["consumer_group", "shard"]
    aggs = {"replay_count": F.sum, "first_rewind_at": F.min}
    rewinds = materialize(_rewind_ranges(commits), "rewinds")
    latest = latest_commits(commits).select(*group_keys, "next_pos")
    ranges = materialize(
        aggregate_overlapping_ranges(rewinds, group_keys, aggs).join(
            latest, group_keys
        ),
        "stretches",
    )

    bounds = rewinds.groupBy("shard").agg(
        F.min("from_pos").alias("from_pos"), F.max("until_pos").alias("until_pos")
    )
    candidates = lookup_join(
        records, bounds, "shard", "inner", spread_by="record_id"
    ).filter("shard_pos >= from_pos AND shard_pos < until_pos")
    record_keys = "record_id", "shard", "shard_pos"
    parsed = logs.API_LOG.all_records(
        candidates, *record_keys, counter_day=logs.log_day()
    )
    record_counts = parsed.groupBy(*record_keys, "counter_day").agg(
        count("*").alias("copies")
    )
    return range_join(
        record_counts, ranges, "shard", "shard_pos", places=candidates
    ).select(
        "consumer_group",
        *record_keys,
        (col("replay_count") * col("copies")).alias("replay_count"),
        "first_rewind_at",
        (col("shard_pos") >= col("next_pos")).alias("is_pending"),
        "counter_day",
    )


def delivery_report(
    records: DataFrame,
    commits: DataFrame,
    positions: Sequence[StartPosition],
    group: str,
    started_at: datetime,
) -> DataFrame:
    """Summarize what each shard would deliver from each start position, to size a replay.

    All positions are evaluated in a single pass over the records.
    """
    names = [f"start_{index}" for index in range(len(positions))]
    offset_dfs = (
        resolve_start_offsets(position, records, commits, group, started_at).toDF(
            "shard", name
        )
        for position, name in zip(positions, names)
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), offset_dfs
    )
    start_offsets = unioned.groupBy("shard").agg(
        *(F.max(name).alias(name) for name in names)
    )
    joined = lookup_join(
        records,
        materialize(start_offsets, "starts"),
        "shard",
        "left",
        spread_by="record_id",
    )
    summaries = [
        _delivery_summary(position.mode, col(name))
        for position, name in zip(positions, names)
    ]
    per_shard = joined.groupBy("shard").agg(array(*summaries).alias("summaries"))
    return per_shard.select("shard", inline("summaries")).select(
        "start_mode", "shard", "record_count", "first_pos", "last_pos"
    )


def _delivery_summary(mode: str, start_offset: Column) -> Column:
    delivered_offset = when(is_at_or_after_start(start_offset), col("shard_pos"))
    return struct(
        lit(mode).alias("start_mode"),
        count(delivered_offset).alias("record_count"),
        F.min(delivered_offset).alias("first_pos"),
        F.max(delivered_offset).alias("last_pos"),
    )


def _rewind_ranges(commits: DataFrame) -> DataFrame:
    """Return the offset range replayed by each rewind, with a replay count of 1."""
    group_keys = ["consumer_group", "shard"]
    order_by = ["committed_at", "commit_id"]
    paired = with_previous_value(commits, group_keys, order_by, "next_pos", "until_pos")
    return paired.filter("next_pos < until_pos").selectExpr(
        *group_keys,
        "next_pos AS from_pos",
        "until_pos",
        "1L AS replay_count",
        "committed_at AS first_rewind_at",
    )

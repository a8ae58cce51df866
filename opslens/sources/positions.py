"""Consumer start offsets for each shard of a topic."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, inline, lit, struct

from opslens.functions.clock import time_literal
from opslens.operators.joins import lookup_join
from opslens.operators.per_key import last_per_key

START_MODES = ("earliest", "latest", "group-offsets", "specific-offsets")

Offsets = str | Iterable[tuple[int, int]]
"""``partition:0,offset:42;partition:1,offset:300``, the list ``[(0, 42), (1, 300)]``, or
``startingOffsets`` JSON for a single topic, ``{"log": {"0": 42, "1": 300}}``."""


@dataclass(frozen=True)
class StartPosition:
    """A consumer's start position, using one of the :data:`START_MODES`.

    ``earliest`` reads all records and ``latest`` only those that arrive after the job starts.
    ``group-offsets`` resumes from the consumer group's last commit, reading shards without a
    commit from the beginning. ``specific-offsets`` does the same but overrides the listed shards.
    """

    mode: str = "group-offsets"
    offsets: Mapping[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode not in START_MODES:
            raise ValueError(
                f"unknown start mode {self.mode!r}; use one of {START_MODES}"
            )
        if bool(self.offsets) != (self.mode == "specific-offsets"):
            raise ValueError("the mode specific-offsets, and no other, needs offsets")

    @classmethod
    def at(cls, offsets: Offsets) -> StartPosition:
        """Start from specific offsets."""
        return cls("specific-offsets", parse_offsets(offsets))


GROUP_OFFSETS = StartPosition()


def parse_offsets(offsets: Offsets) -> dict[int, int]:
    """Parse ``offsets`` into a mapping from shard to start offset."""
    if not isinstance(offsets, str):
        return dict(offsets)
    if offsets.startswith("{"):
        [topic_offsets] = json.loads(offsets).values()
        return {int(shard): offset for shard, offset in topic_offsets.items()}
    parsed = {}
    for entry in offsets.split(";"):
        match = re.fullmatch(r"partition:(\d+),offset:(\d+)", entry.replace(" ", ""))
        if not match:
            raise ValueError(f"expected 'partition:<n>,offset:<n>', not {entry!r}")
        parsed[int(match[1])] = int(match[2])
    return parsed


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and shard, even if an earlier one has a higher offset."""
    return last_per_key(
        commits, ["consumer_group", "shard"], ["committed_at", "commit_id"]
    )


def offsets_per_group_and_shard(shards: DataFrame, commits: DataFrame) -> DataFrame:
    """Pair each row of ``shards`` with every consumer group and its latest ``next_pos``, or null.

    A topic has few consumer groups, so the full list is attached to every shard and exploded.
    """
    groups = commits.agg(collect_set("consumer_group")).scalar()
    shards_with_groups = shards.withColumn("consumer_group", groups)
    pairs = shards_with_groups.withColumn("consumer_group", explode("consumer_group"))
    latest_offsets = latest_commits(commits).select(
        "consumer_group", "shard", "next_pos"
    )
    return pairs.join(latest_offsets, ["consumer_group", "shard"], "left")


def resolve_start_offsets(
    position: StartPosition,
    records: DataFrame,
    commits: DataFrame,
    group: str,
    started_at: datetime = datetime.max,
) -> DataFrame:
    """Return the ``start_pos`` for each ``shard``, omitting shards read from the beginning.

    ``latest`` skips records that arrived before ``started_at``; by default, all of ``records``.
    """
    group_commits = latest_commits(commits.filter(col("consumer_group") == group))
    committed_offsets = group_commits.select(
        "shard", col("next_pos").alias("start_pos")
    )
    if position.mode == "earliest":
        return committed_offsets.filter(lit(False))
    if position.mode == "latest":
        backlog = records.filter(col("arrived_at") < time_literal(started_at))
        return backlog.groupBy("shard").agg((F.max("shard_pos") + 1).alias("start_pos"))
    if position.mode == "group-offsets":
        return committed_offsets
    pairs = [
        struct(lit(shard), lit(offset)) for shard, offset in position.offsets.items()
    ]
    overrides = commits.sparkSession.range(0, 1, numPartitions=1).select(
        inline(array(*pairs))
    )
    return committed_offsets.filter(~col("shard").isin(*position.offsets)).union(
        overrides
    )


def filter_from_start_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Filter batch or streaming records to those at or after their shard's start offset."""
    joined_df = lookup_join(
        records, start_offsets, "shard", "left", spread_by="record_id"
    )
    return joined_df.filter(is_at_or_after_start(col("start_pos"))).select(
        *records.columns
    )


def is_at_or_after_start(start_offset: Column) -> Column:
    """Check whether a record is at or after ``start_offset``; null means the start of the shard."""
    return start_offset.isNull() | (col("shard_pos") >= start_offset)

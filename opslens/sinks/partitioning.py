"""Rules for assigning the records of a sharded topic to output partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from opslens.operators.running import running
from opslens.sinks.files import FileTable, write_files

PartitionRule = str | Column
"""The name of a built-in rule, or a custom integer expression evaluated per record."""


def _partition_by_shard(records: DataFrame, name: str) -> DataFrame:
    """Assign all records from a shard to the same partition."""
    return records.withColumn(name, col("shard"))


def _partition_round_robin(records: DataFrame, name: str) -> DataFrame:
    """Distribute each shard's records round-robin, in offset order."""
    unit_counts = records.withColumn(name, lit(1))
    return running(
        unit_counts, ["shard"], ["shard_pos"], {name: F.sum}, strictly_before=True
    )


def _partition_by_sender(records: DataFrame, name: str) -> DataFrame:
    """Hash-partition by sender, so a sender always maps to the same partition."""
    return records.withColumn(name, xxhash64("sender"))


PARTITION_RULES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "fixed": _partition_by_shard,
    "round-robin": _partition_round_robin,
    "keyed": _partition_by_sender,
}


def with_partition(
    records: DataFrame, rule: PartitionRule, partitions: int, name: str = "partition"
) -> DataFrame:
    """Add column ``name`` holding the rule's value modulo ``partitions``. Nulls map to 0."""
    if partitions < 1:
        raise ValueError("an output has at least one partition")
    if isinstance(rule, Column):
        keyed = records.withColumn(name, rule)
    elif rule in PARTITION_RULES:
        keyed = PARTITION_RULES[rule](records, name)
    else:
        raise ValueError(
            f"unknown partitioning rule {rule!r}; use one of {tuple(PARTITION_RULES)}"
        )
    return keyed.withColumn(name, pmod(zeroifnull(name), lit(partitions)).cast("int"))


def write_partitions(
    records: DataFrame, path: str, rule: PartitionRule, partitions: int
) -> FileTable:
    """Write one directory per partition. Many tasks write to each, so skew is not a bottleneck."""
    return write_files(
        with_partition(records, rule, partitions), path, folders=["partition"]
    )
